"""Hashes of words in texts of any length."""

import tracemalloc

import numpy as np
import pyarrow as pa

from seqdock.llm import words


def test_equal_words_have_equal_hashes_anywhere(monkeypatch):
    texts = ["a bb ccc", None, "", " bb  a", "x" * 10_000 + " a", "ccc " * 500]
    found = words.split_words(pa.array(texts))
    plain = [w for t in texts for w in (t or "").split()]
    assert len(found.hashes) == len(plain) and len(set(zip(plain, found.hashes.tolist(), strict=True))) == len(set(plain))
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    assert (words.split_words(pa.array(texts)).hashes == found.hashes).all()


def test_memory_of_a_long_text():
    text = pa.array(["word and another " * 600_000])  # 10 MB
    tracemalloc.start()
    hashes, counts = words.windows(words.split_words(text), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts[0] == 1_800_000 - 4 and len(np.unique(hashes)) == 3
    assert peak < 25 * text.nbytes
