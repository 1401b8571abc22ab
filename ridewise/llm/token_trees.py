"""Token counts that follow edits without encoding a text again.

A text is cut into segments of a few hundred characters at places where no token can reach
across: between a visible character and a single space before another one.  A segment tree keeps
the characters and tokens of every segment and their sums.  An edit looks up its segments by
position, encodes only these and one neighbour on each side, and updates the sums above them.

The count after any number of edits equals that of the whole new text.

Results: a missing text is empty and has no tokens.  Edits apply in order, each to the text that
the earlier ones left; positions and lengths beyond the text's end are cut to it, and missing
numbers count as 0.  A document without edits keeps its tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 512
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How a text is split before its parts are merged into tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, removed: int, inserted: string>>"
_CUT = re.compile(r"(?<=\S)(?= \S)")

_encodings: dict = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY_FILE)


def encoding(path: str):
    """This worker's byte-pair encoding for a rank file."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def segments(text: str, size: int = SEGMENT) -> list[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    out, at = [], 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if not cut:
            break
        out.append(text[at:cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class TokenTree:
    """Sums over segments, stored as a heap: node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        self.count = len(chars)
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.chars[self.leaves:self.leaves + len(chars)] = chars
        self.tokens[self.leaves:self.leaves + len(tokens)] = tokens
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds a position, and where it begins."""
        i, before = 1, 0
        while i < self.leaves:
            i *= 2
            if position - before >= self.chars[i] and self.chars[i + 1]:
                before += self.chars[i]
                i += 1
        return i - self.leaves, before

    def set(self, segment: int, chars: int, tokens: int) -> None:
        i = segment + self.leaves
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def edit(self, text: str, start: int, removed: int, inserted: str, count) -> tuple[str, int]:
        """Apply one edit; returns the new text and the number of characters encoded."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        first, left = self.find(start)
        last, right = self.find(stop)
        right += self.chars[last + self.leaves]
        if left > 0:
            first, left = self.find(left - 1)
        if right < len(text):
            last, begin = self.find(right)
            right = begin + self.chars[last + self.leaves]
        region = text[left:start] + inserted + text[stop:right]
        places = last - first + 1
        parts = segments(region, max(SEGMENT, -(-len(region) // places)))
        for k in range(places):
            part = parts[k] if k < len(parts) else ""
            self.set(first + k, len(part), count(part) if part else 0)
        return text[:left] + region + text[right:], len(region)

    def state(self) -> dict[str, list[int]]:
        a, b = self.leaves, self.leaves + self.count
        return {"chars": self.chars[a:b], "tokens": self.tokens[a:b]}


def with_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``tree``, the segment counts, and ``n_tokens`` to ``docs`` with a column ``text``."""
    path = vocabulary or default_vocabulary()
    docs = docs.drop("tree", "n_tokens")
    schema = docs.select("*", F.lit(None).cast(TREE).alias("tree"), F.lit(0).cast("long").alias("n_tokens")).schema
    numbers = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        for batch in batches:
            trees = []
            for text in batch.column("text"):
                parts = segments(text.as_py() or "")
                trees.append({"chars": [len(p) for p in parts], "tokens": [len(encode(p)) for p in parts]})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(trees, numbers), pa.array([sum(t["tokens"]) for t in trees], pa.int64())],
                [*batch.schema.names, "tree", "n_tokens"])

    return docs.mapInArrow(counted, schema)


def apply_edits(counted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to ``text``, ``tree`` and ``n_tokens``; adds ``encoded_chars``."""
    path = vocabulary or default_vocabulary()
    schema = counted.drop("edits").withColumn("encoded_chars", F.lit(0).cast("long")).schema
    kept = [c for c in counted.columns if c not in ("edits", "text", "tree", "n_tokens")]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        for batch in batches:
            out: dict[str, list] = {"text": [], "tree": [], "n_tokens": [], "encoded_chars": []}
            for text, state, edits in zip(*(batch.column(c) for c in ("text", "tree", "edits"))):
                text, state, encoded = text.as_py(), state.as_py(), 0
                edits = edits.as_py()
                if edits:
                    text = text or ""
                    tree = TokenTree(state["chars"], state["tokens"])
                    for e in filter(None, edits):
                        text, more = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "",
                                               lambda part: len(encode(part)))
                        encoded += more
                    state = tree.state()
                out["text"].append(text)
                out["tree"].append(state)
                out["n_tokens"].append(sum(state["tokens"]))
                out["encoded_chars"].append(encoded)
            columns = {c: batch.column(c) for c in kept}
            columns |= {c: pa.array(v, batch.schema.field(c).type if c in batch.schema.names else pa.int64())
                        for c, v in out.items()}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], [f.name for f in schema])

    return counted.mapInArrow(edited, schema)
