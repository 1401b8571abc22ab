"""Packing tokenised documents into fixed-length sequences with almost no padding.

Every document becomes its token ids and one end id.  Whole windows are cut off first; what is
left of a document is shorter than a window.  Only the histogram of those remaining lengths (at
most ``CAPACITY`` numbers, whatever the size of the corpus) is planned centrally.  For each
window a subset-sum over a bitset finds the multiset of lengths that fills it best (minimum bin
slack), and the same pattern is repeated while its lengths last.  Documents then find their
place by their rank among those of equal length, as a distributed running total.

Lengths that no longer combine into full windows are cut into powers of two, which always fill
windows exactly.  The last of them form sequences that are themselves a power of two long.

Results: a missing or empty text is its end id alone.  Repeated rows are packed each on its own.
Every id lies in exactly one piece, and the offsets of a sequence have no gaps.  The packing
depends on ids and texts only.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.running import CHUNK_ROWS, with_running_total
from ridewise.llm.words import slices, words
from ridewise.session import run_dir

CAPACITY = 2048
END_ID = 1
#: Padding tokens that a repeated pattern may leave in each window.
SLACK = 4
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


class WordEncoder:
    """Token ids of whole texts from the ids of their words.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    white-space separated words in order.  Each distinct word is encoded once and remembered: ``known`` has the
    sorted hashes, ``place`` their numbers, which take far less memory than a dictionary.  Texts that
    hold one of the tokenizer's special tokens are encoded whole, since those split words and
    have a case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Remembered words ignore case, so among them a special token is plain text.
        self.tokenizer.encode_special_tokens = True
        self._forget()

    @cached_property
    def whole_texts(self):
        """The tokenizer with its special tokens, loaded only where a text holds one."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.start, self.length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, first: int, texts: list[str]) -> None:
        """Encode new words, numbered from ``first``, together and tell them apart by where their tokens start."""
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        at = np.array([a for a, _ in encoded.offsets], np.int64)
        length = np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(texts))[:len(texts)]
        while first + len(texts) > len(self.start):
            self.start, self.length = np.resize(self.start, 2 * len(self.start)), np.resize(self.length, 2 * len(self.length))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.length[first:first + len(texts)] = length
        self.start[first:first + len(texts)] = self.used + np.cumsum(length) - length
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of a column; a missing text has none."""
        for part in slices(texts):
            found = words(part)
            distinct, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > REMEMBERED_WORDS:
                self._forget()
            at = np.searchsorted(self.known, distinct)
            new = np.flatnonzero(np.searchsorted(self.known, distinct, "right") == at)
            raw, count = part.data.tobytes(), len(self.known)
            for i in range(0, len(new), 2000):
                some = first[new[i:i + 2000]]
                self._learn(count + i, [raw[a:b].decode() for a, b in zip(found.start[some], found.end[some])])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], np.arange(count, count + len(new), dtype=np.int32))
            place = self.place[np.searchsorted(self.known, distinct)][inverse]
            length = self.length[place]
            ends = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.repeat(self.start[place] - ends[:-1], length) + np.arange(ends[-1])]
            cuts = ends[found.first]
            marked = any(token in raw for token in self.special)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                text = raw[part.offsets[i]:part.offsets[i + 1]] if marked else b""
                if any(token in text for token in self.special):
                    yield np.array(self.whole_texts.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _pieces(path: str):
    """Cut documents at multiples of the capacity; ids travel as little-endian 32-bit numbers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), CAPACITY):
                    piece = ids[start:start + CAPACITY]
                    rows.append((doc, start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)
    return cut


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])


def fullest(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``capacity``.

    Holds the longest length at least once.  Bit ``s`` of ``reach`` says that sum ``s`` is possible;
    counts enter in powers of two, and the stages are walked back to find how many were used.
    """
    longest = max(counts)
    target, mask = capacity - longest, (1 << (capacity - longest + 1)) - 1
    reach, stages = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), target // length)
        take = 1
        while left > 0 and not reach >> target & 1:
            take = min(take, left)
            stages.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left -= take
            take *= 2
    total = reach.bit_length() - 1
    chosen = {longest: 1}
    for length, take, before in reversed(stages):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY,
                 slack: int = SLACK) -> tuple[list[tuple[int, int, int, int, int, int]], dict[int, int], int]:
    """Patterns for a histogram of lengths.

    Returns rows ``(length, low, high, each, sequence, offset)``: documents of this length ranked
    from ``low`` to below ``high`` go ``each`` to a sequence, starting with ``sequence``, from ``offset``.
    Also how many of each length were placed, and the number of sequences.
    """
    left = {k: n for k, n in counts.items() if n}
    placed = dict.fromkeys(counts, 0)
    rows, sequences = [], 0
    while left:
        pattern = fullest(left, capacity)
        if capacity - sum(k * n for k, n in pattern.items()) > slack:
            del left[max(left)]  # nothing fills up this length; the others may still combine
            continue
        times = min(left[k] // n for k, n in pattern.items())
        offset = 0
        for length, each in pattern.items():
            rows.append((length, placed[length], placed[length] + each * times, each, sequences, offset))
            placed[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
            offset += length * each
        sequences += times
    return rows, placed, sequences


def powers(n: int) -> list[int]:
    """The powers of two that sum to ``n``, largest first."""
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def pack(docs: DataFrame, tokenizer: str | None = None,
         carry: Callable[[Column], Column] | None = None) -> DataFrame:
    """Pack ``docs(doc_id, text)``: ``doc_id, start, length, value, doc_tokens, sequence_id, offset``.

    ``value`` is what ``carry`` makes of a piece's ids (binary, 4 bytes each); by default the ids.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ids_of(part: Column, ids: str) -> Column:
        return F.substring(ids, (part["from"] * 4 + 1).cast("int"), (part["size"] * 4).cast("int"))

    # A remaining piece may have to be cut into powers of two.  Ids can be cut then; what is
    # derived from them is computed for these parts now.
    parts = F.expr("transform(filter(sequence(10, 0, -1), i -> (shiftright(length, i) & 1) = 1), i -> "
                   "named_struct('from', shiftleft(shiftright(length, i + 1), i + 1), 'size', shiftleft(1L, i)))")
    cut = F.transform(parts, lambda p: F.struct(
        p["from"].alias("from"), p["size"].alias("size"),
        (carry(ids_of(p, "ids")) if carry else F.lit(None).cast("binary")).alias("value")))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(
        source.mapInArrow(_pieces(tokenizer or default_tokenizer()),
                          "doc_id long, start long, length long, doc_tokens long, ids binary")
        .select("doc_id", "start", "length", "doc_tokens", (carry(F.col("ids")) if carry else F.col("ids")).alias("value"),
                F.when(F.col("length") < CAPACITY, cut).alias("parts"), F.lit(1).alias("one")), "pieces")

    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows, placed, sequences = plan_windows(counts)
    chunks = max(1, -(-sum(counts.values()) // CHUNK_ROWS))
    chunk = F.pmod(F.xxhash64("doc_id", "start"), F.lit(chunks))
    ranked = with_running_total(pieces, "length", chunk, ["doc_id", "start"], "one", "rank")
    # At most CAPACITY patterns of a few lengths each, so these tables never grow with the corpus.
    plan = spark.createDataFrame(rows, "length long, low long, high long, each long, sequence long, offset long")
    limits = spark.createDataFrame(list(placed.items()), "length long, placed long")
    out = ["doc_id", "start", "length", "value", "doc_tokens", "sequence_id", "offset"]
    turn = F.col("rank") - F.col("low")
    whole = (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.expr("rank >= low and rank < high"))
             .drop(plan["length"])
             .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("each")))
             .withColumn("offset", F.col("offset") + turn % F.col("each") * F.col("length")).select(out))
    rest = {k: n - placed[k] for k, n in counts.items() if n > placed[k]}
    if not rest:
        return whole

    # Powers of two, longest first, never cross a multiple of their own size.
    sizes = {1 << i: sum(n for k, n in rest.items() if k >> i & 1) for i in range(10, -1, -1)}
    total = sum(k * n for k, n in rest.items())
    full = total // CAPACITY * CAPACITY
    base = spark.createDataFrame([(s, sum(k * n for k, n in sizes.items() if k > s)) for s in sizes],
                                 "length long, base long")
    loose = (ranked.join(F.broadcast(limits), "length").filter("rank >= placed").drop("length", "rank")
             .withColumn("p", F.explode("parts"))
             .select("doc_id", (F.col("start") + F.col("p.from")).alias("start"), F.col("p.size").alias("length"),
                     (F.col("p.value") if carry else ids_of(F.col("p"), "value")).alias("value"), "doc_tokens", "one"))
    loose = with_running_total(stored(loose, "loose"), "length", chunk, ["doc_id", "start"], "one", "rank")
    position = F.col("base") + F.col("rank") * F.col("length")
    begins = [full + sum(powers(total - full)[:i]) for i in range(len(powers(total - full)))]
    late = [F.when(F.col("position") >= b, F.lit(b)) for b in reversed(begins)]
    number = sum([(F.col("position") >= b).cast("long") for b in begins[1:]], F.lit(sequences + full // CAPACITY))
    cut_up = (loose.join(F.broadcast(base), "length").withColumn("position", position)
              .withColumn("sequence_id", F.when(F.col("position") < full, sequences + F.floor(F.col("position") / CAPACITY))
                          .otherwise(number))
              .withColumn("offset", F.when(F.col("position") < full, F.col("position") % CAPACITY)
                          .otherwise(F.col("position") - F.coalesce(*late, F.lit(0)))).select(out))
    return whole.union(cut_up)
