"""Encoding texts by their words."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from ridewise.llm import packing


def test_remembered_words_take_little_memory():
    encode = packing.WordEncoder(packing.default_tokenizer()).encode
    # Made-up words, each of them new.
    texts = pa.array([" ".join(f"w{i:x}" for i in range(start, start + 20_000)) for start in range(0, 200_000, 20_000)])
    list(encode(pa.array(["tables of fixed size are made first"])))
    tracemalloc.start()
    try:
        first = [len(ids) for ids in encode(texts)]
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / 200_000 < 120
    assert [len(ids) for ids in encode(texts)] == first
