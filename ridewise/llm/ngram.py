"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word after another mixes three estimates: how often the pair occurred
after that context, how often the word occurred at all, and an even share for every known word
and one unknown.  The weights depend on how often the context was seen, in powers of two.  They are
learned by expectation-maximisation on held-out counts: each training document is scored with its
own words taken out of the counts.

The counts grow with the corpus and are never held in one place:

1. Documents are dealt to blocks of bounded size by a hash of their id.  A block sends its distinct
   words and pairs, with its own training counts, to the task that owns their part of the hash range.
2. Each part adds up the counts and answers every block in the order in which it asked.
3. Blocks meet their answers and score their texts.

A frequent word or pair costs one number for each block, however often it occurs.

Results: a missing or blank text is one end token.  Texts are whole, repeated rows are scored
alike, and an empty table gives an empty result.  With no training text every token gets the even
share of an empty vocabulary.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.words import mix, slices, words
from ridewise.session import run_dir

#: Characters of a block, and of the texts behind one part of the hash range.
BLOCK_CHARS = 12_000_000
#: Contexts are told apart by the power of two of their frequency.
BUCKETS = 48
#: Steps of an octave in which the ratios of estimates are counted for the weights.
STEPS = 4
ITERATIONS = 200

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xD1342543DE82EF95)


class Tokens(NamedTuple):
    """Tokens of a block: distinct words and pairs, where each token finds them, and its document."""

    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    doc: np.ndarray


def tokens(texts: pa.ChunkedArray, pair_mask: int) -> Tokens:
    """Case-folded words of every text and one end token, which also stands before the first word."""
    hashes, docs, done = [], [], 0
    for chunk in texts.chunks:
        for part in slices(chunk):
            found = words(part)
            count = np.diff(found.first)
            own = np.full(len(found.hash) + len(count), _END, np.uint64)
            last = np.cumsum(count + 1) - 1
            inside = np.ones(len(own), bool)
            inside[last] = False
            own[inside] = found.hash
            hashes.append(own)
            docs.append(np.repeat(np.arange(len(count)) + done, count + 1))
            done += len(count)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    doc = np.concatenate(docs) if docs else np.zeros(0, np.int64)
    distinct, word = np.unique(hashes, return_inverse=True)
    # Places take four bytes, and the pairs replace the words they are made of: a block's lists decide a task's memory.
    word, doc = word.astype(np.int32), doc.astype(np.int32)
    joined = np.empty_like(hashes)
    joined[:1], joined[1:] = _END, hashes[:-1]
    joined *= _PAIR
    joined += hashes
    del hashes
    joined = mix(joined)
    joined &= np.uint64(pair_mask)
    pairs, pair = np.unique(joined, return_inverse=True)
    pair = pair.astype(np.int32)
    end = np.searchsorted(distinct, _END)
    context = np.empty_like(word)
    context[:1], context[1:] = end, word[:-1]
    return Tokens(distinct, word, context, pairs, pair, doc)


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte: first all highest bytes, then the next; sorted ones compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _cuts(sorted_hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of the equal parts of the hash range begins in a sorted list."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, edges), [len(sorted_hashes)]])


ASKED = "part int, block int, word binary, word_count binary, pair binary, pair_count binary"
ANSWERED = "part int, block int, word_count binary, pair_count binary, known long, total long"


def _ask(parts: int, pair_mask: int):
    def ask(table: pa.Table) -> pa.Table:
        found = tokens(table.column("text"), pair_mask)
        learn = table.column("train").to_numpy(zero_copy_only=False)[found.doc]
        word_count = np.bincount(found.word[learn], minlength=len(found.words))
        pair_count = np.bincount(found.pair[learn], minlength=len(found.pairs))
        a, b = _cuts(found.words, parts), _cuts(found.pairs, parts)
        filled = [p for p in range(parts) if a[p] < a[p + 1] or b[p] < b[p + 1]]
        block = table.column("block")[0].as_py()
        cut = lambda values, at: pa.array([_planes(values[at[p]:at[p + 1]]) for p in filled], pa.binary())
        return pa.table({"part": pa.array(filled, pa.int32()), "block": pa.array([block] * len(filled), pa.int32()),
                         "word": cut(found.words, a), "word_count": cut(word_count, a),
                         "pair": cut(found.pairs, b), "pair_count": cut(pair_count, b)})
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Add up one part's counts and return them to each block in its own order."""
    out, known, total = {}, 0, 0
    for kind in ("word", "pair"):
        asked = [_numbers(x) for x in table.column(kind).to_pylist()]
        counts = np.concatenate([_numbers(x) for x in table.column(f"{kind}_count").to_pylist()])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        if kind == "word":
            known, total = int(np.count_nonzero(sums)), int(sums.sum())
        ends = np.cumsum([0] + [len(x) for x in asked])
        answers = sums[place]
        out[f"{kind}_count"] = pa.array([_planes(answers[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.binary())
    first = [1] + [0] * (table.num_rows - 1)
    return pa.table({"part": table.column("part"), "block": table.column("block"), **out,
                     "known": pa.array([known * x for x in first], pa.int64()),
                     "total": pa.array([total * x for x in first], pa.int64())})


def _global_counts(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts of a block's distinct words and pairs, in their order."""
    answers = answers.sort_by("part")
    return tuple(np.concatenate([_numbers(x) for x in answers.column(c).to_pylist()]).astype(np.float64)
                 for c in ("word_count", "pair_count"))


def _bucket(frequency: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(frequency)[1] * (frequency > 0), BUCKETS - 1)


def _ratio_steps(estimate: np.ndarray, even: float) -> np.ndarray:
    """The step of an estimate's ratio to the even share; 0 where the estimate is 0."""
    with np.errstate(divide="ignore"):
        step = np.round(STEPS * np.log2(estimate / even))
    return np.where(estimate > 0, np.clip(step, -200, 300) + 201, 0).astype(np.int64)


def _held_out_ratios(pair_mask: int, known: int, total: int):
    """How often each pair of ratios occurs in each bucket, with each document's own counts removed."""
    even = 1 / (known + 1)

    def ratios(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        if not table.num_rows:
            return empty
        found = tokens(table.column("text"), pair_mask)
        word_count, pair_count = _global_counts(answers)

        def others(counts: np.ndarray, place: np.ndarray) -> np.ndarray:
            """Counts of ``place`` without what the token's own document adds to them."""
            _, inverse, own = np.unique(found.doc.astype(np.int64) * (len(counts) + 1) + place, return_inverse=True, return_counts=True)
            return np.maximum(counts[place] - own[inverse], 0)

        learn = table.column("train").to_numpy(zero_copy_only=False)[found.doc]
        context, word = others(word_count, found.context), others(word_count, found.word)
        pair = np.minimum(others(pair_count, found.pair), context)
        cell = (_bucket(context) * 512 + _ratio_steps(pair / np.maximum(context, 1), even)) * 512
        cell, n = np.unique((cell + _ratio_steps(word / max(total, 1), even))[learn], return_counts=True)
        return pa.table({"cell": pa.array(cell, pa.int64()), "n": pa.array(n, pa.int64())})
    return ratios


def learn_weights(cell: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of pair, word and even share for each bucket, by expectation-maximisation.

    One token's worth of even weights and ten of the weights over all buckets keep rare buckets sane.
    """
    steps = np.stack([cell // 512 % 512, cell % 512], axis=1)
    ratio = np.where(steps > 0, np.exp2((steps - 201) / STEPS), 0)
    ratio = np.concatenate([ratio, np.ones((len(cell), 1))], axis=1)

    def fit(rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(ITERATIONS):
            share = weights * ratio[rows]
            share = share / share.sum(axis=1, keepdims=True) * n[rows, None]
            weights = share.sum(axis=0) + prior
            weights /= weights.sum()
        return weights

    every = fit(np.arange(len(cell)), np.full(3, 1 / 3))
    bucket = cell // (512 * 512)
    return np.stack([fit(np.flatnonzero(bucket == b), 10 * every + 1 / 3) for b in range(BUCKETS)])


SCORED = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _score(pair_mask: int, known: int, total: int, weights: np.ndarray):
    def score(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        n = table.num_rows
        found = tokens(table.column("text"), pair_mask)
        word_count, pair_count = _global_counts(answers) if n else (np.zeros(0), np.zeros(0))
        context, word = word_count[found.context], word_count[found.word]
        pair = pair_count[found.pair] / np.maximum(context, 1)
        bucket = _bucket(context)
        chance = weights[bucket, 0] * pair
        chance += weights[bucket, 1] * word / max(total, 1)
        chance += weights[bucket, 2] / (known + 1)
        base = np.log10((word + 0.1) / (total + 0.1 * (known + 1)))
        added = lambda values: np.bincount(found.doc, values, minlength=n)
        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": added(None).astype(np.int64),
            "n_known": added(word > 0).astype(np.int64), "train_tokens": np.full(n, total, np.int64),
            "base_score": added(base), "score": added(np.log10(chance))})
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text, train)`` under a model of the rows marked ``train``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` is that of
    single words with 0.1 added to every count.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngrams")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce("train", F.lit(False)).alias("train"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    # Enough bytes of a pair's hash that a handful of pairs in the whole corpus share one.
    width = min(8, max(5, math.ceil((2 * math.log2(max(chars, 64) / 6) - 6) / 8)))
    mask = (1 << 64) - (1 << 8 * (8 - width))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    (docs.groupBy("block").applyInArrow(_ask(blocks, mask), ASKED)
     .groupBy("part").applyInArrow(_answer, ANSWERED).write.parquet(f"{folder}/answers"))
    answers = spark.read.parquet(f"{folder}/answers")
    known, total = answers.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    answers = answers.select("part", "block", "word_count", "pair_count")

    def met(work, schema: str) -> DataFrame:
        return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)

    cells = (met(_held_out_ratios(mask, known, total), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64))
    return met(_score(mask, known, total, weights), SCORED)
