"""Memory of a language-model block."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from ridewise.llm.ngram import tokens


def test_a_token_takes_few_bytes():
    # Made-up words: numbers drawn at random.
    drawn = np.random.default_rng(3).integers(0, 20_000, (500, 1000))
    texts = pa.chunked_array([pa.array([" ".join(map(str, row)) for row in drawn])])
    tokens(texts.slice(0, 1), 2 ** 64 - 1)
    tracemalloc.start()
    try:
        found = tokens(texts, 2 ** 64 - 1)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 30 * found.word.size and most < 85 * found.word.size
