"""Language identification by prediction with partial matching over bytes.

Each language gets a context tree of its training text: how often each byte followed every
context of up to two bytes.  A byte's code length comes from the longest context in which it
was seen; each step to a shorter context costs the escape probability (method C, with the
bytes already seen in the longer context excluded).  The statistics are frozen after
training, so the code length of a context and byte is one number, and a text's length in bits
under a language is an exact sum of table entries.  The language with the shortest code wins.

The model holds ``languages * (distinct bytes + 1)**3`` 4-byte numbers, at most 68 MB for each
language whatever the size of the corpus; only that table and the byte counts behind it pass
through the driver.

Results: a missing text or one without any letter is ``und`` with score 0, and so is every
text when nothing was learned.  Rows without a language or text teach nothing.  Ties go to the
language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.words import Slice, slices

UNKNOWN = "und"
#: Byte triples counted at a time in a task.
FLUSH = 1 << 22
#: What stands before the first byte of a text.
_START = 10
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class LanguageModel(NamedTuple):
    """Code lengths in bits: ``bits[language, (before2 * size + before1) * size + byte]``."""

    languages: list[str]
    symbol: np.ndarray
    size: int
    bits: np.ndarray


def _contexts(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of a slice with the two before it, within its text."""
    data = _FOLD[part.data]
    one, two = np.full(len(data), _START, np.uint8), np.full(len(data), _START, np.uint8)
    one[1:], two[2:] = data[:-1], data[:-2]
    starts = part.offsets[:-1][np.diff(part.offsets) > 0]
    one[starts] = two[starts] = _START
    seconds = starts + 1
    two[seconds[seconds < len(data)]] = _START
    return two, one, data


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, triple, n)`` for the byte triples of labelled texts."""
    waiting: dict[str, list[np.ndarray]] = {}
    held = 0

    def flush():
        for lang, codes in waiting.items():
            triple, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(triple)), pa.array(triple.astype(np.int32)), pa.array(n)],
                ["lang", "triple", "n"])
        waiting.clear()

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for part in slices(batch.column("text")):
            two, one, data = _contexts(part)
            codes = (two.astype(np.uint32) << 16) | (one.astype(np.uint32) << 8) | data
            own = np.array(langs[part.first:part.first + len(part.offsets) - 1])
            for lang in np.unique(own):
                waiting.setdefault(str(lang), []).append(codes[np.repeat(own == lang, np.diff(part.offsets))])
            held += len(codes)
            if held >= FLUSH:
                yield from flush()
                held = 0
    yield from flush()


def _refined(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Byte probabilities in longer contexts, escaping to ``shorter`` for bytes not seen there."""
    total, kinds = counts.sum(-1, keepdims=True), np.count_nonzero(counts, axis=-1, keepdims=True)
    seen = counts > 0
    free = np.where(seen, 0, shorter).sum(-1, keepdims=True)
    escape = np.where(free > 0, kinds, 0)
    whole = np.maximum(total + escape, 1)
    unseen = np.where(total > 0, escape / whole / np.maximum(free, 1e-30), 1) * shorter
    return np.where(seen, counts / whole, unseen)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn one context tree for each value of ``lang`` from all texts of ``labelled(text, lang)``."""
    rows = (labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
            .filter("text is not null and lang is not null")
            .mapInArrow(_count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
            .toPandas())
    languages = sorted(rows["lang"].unique())
    triple = rows["triple"].to_numpy(np.int64)
    parts = [triple >> 16, triple >> 8 & 255, triple & 255]
    seen = np.unique(np.concatenate([*parts, [_START]]))
    size = len(seen) + 1  # place 0 stands for every byte that training never met
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, size)
    even = np.full(size, 1 / 256, np.float32)
    even[0] = max(256 - len(seen), 1) / 256
    bits = np.zeros((len(languages), size**3), np.float32)
    for k, lang in enumerate(languages):
        own = (rows["lang"] == lang).to_numpy()
        counts = np.zeros((size, size, size), np.float32)
        counts[tuple(symbol[p[own]] for p in parts)] = rows["n"].to_numpy()[own]
        single = _refined(counts.sum((0, 1)), even)
        double = _refined(counts.sum(0), single)
        bits[k] = -np.log2(_refined(counts, double)).ravel()
    return LanguageModel(languages, symbol, size, bits)


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits of every text under every language."""
    out = np.zeros((len(texts), len(model.languages)))
    for part in slices(texts):
        two, one, data = (model.symbol[x] for x in _contexts(part))
        at = (two * model.size + one) * model.size + data
        filled = np.flatnonzero(np.diff(part.offsets))
        if len(filled):
            for k, bits in enumerate(model.bits):
                out[part.first + filled, k] = np.add.reduceat(bits[at], part.offsets[filled], dtype=np.float64)
    return out


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``; the score is the language's share of the
    probability that all learned languages give the text.  Columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = code_lengths(batch.column("text").cast(pa.string()), shared.value)
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            names = pa.array(shared.value.languages).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(share)],
                                             [*batch.schema.names, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.mapInArrow(predicted, schema)
            .withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                          "score": F.when(lettered, F.col("score")).otherwise(0.0)}))
