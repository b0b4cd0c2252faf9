"""Statistics of whole documents that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seqdock.llm.batches import byte_lengths
from seqdock.llm.words import Words, mix, split_words, windows

#: Counts of one document.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares and averages of one document, each between 0 and about 3.
FEATURES = (
    "symbols_per_char", "capitals_per_char", "digits_per_char", "shouts_per_word",
    "bars_per_word", "stops_per_word", "repeated_words", "stutters", "repeated_lines",
    "word_length", "line_length", "length",
)


def _set(chars: bytes) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(chars)] = True
    return held


_SYMBOLS = _set(b"#*$%&|<>")
_CAPITALS = _set(bytes(range(65, 91)))
_DIGITS = _set(b"0123456789")
_SHOUTS = _set(b"!?")
_BARS = _set(b"|")
_STOPS = _set(b".,;:")
_NEWLINE = _set(b"\n")
_CHAR = np.ones(256, bool)  # every byte but those that continue a character
_CHAR[0x80:0xC0] = False


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``COUNTS`` by name, and a matrix of ``FEATURES``, for a batch of whole texts. A null text
    counts as empty, and an empty one is 0 throughout.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` the lines with a word that equal an earlier
    line of the text; ``n_repeat_words`` the words inside any run of three words that the text
    holds twice or more. Words are runs of anything but ASCII white space.
    """
    words = split_words(texts)
    lines = split_words(texts, separators=_NEWLINE)
    data = words.data
    ends = np.cumsum(byte_lengths(texts))
    starts = np.concatenate([[0], ends[:-1]])

    def count(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[ends] - total[starts]

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    n_lines, n_dup_lines = _repeated_lines(lines, inside)
    counts = {
        "n_words": words.counts,
        "word_chars": count(_CHAR[data] & inside),
        "n_symbols": count(_SYMBOLS[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(words, 3),
    }
    stutter = np.zeros(len(words.hashes) + 1, np.int64)  # words equal to the one before
    if len(words.hashes) > 1:
        text = words.text
        stutter[2:] = np.cumsum((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
    n, chars = np.maximum(words.counts, 1), np.maximum(counts["word_chars"], 1)
    features = np.stack([
        counts["n_symbols"] / chars,
        count(_CAPITALS[data]) / chars,
        count(_DIGITS[data]) / chars,
        np.minimum(count(_SHOUTS[data]) / n, 3),
        np.minimum(count(_BARS[data]) / n, 3),
        np.minimum(count(_STOPS[data]) / n, 3),
        counts["n_repeat_words"] / n,
        (stutter[words.first + words.counts] - stutter[words.first]) / n,
        n_dup_lines / np.maximum(n_lines, 1),
        np.minimum(counts["word_chars"] / n / 10, 3),
        np.log10(1 + n / np.maximum(n_lines, 1)) * (words.counts > 0),
        np.log10(1 + words.counts) / 2,
    ], axis=1)
    return counts, features


def _text_bytes(texts: pa.Array) -> np.ndarray:
    from seqdock.llm.batches import byte_lengths

    return byte_lengths(texts)


def _distinct(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number per (text, hash)."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_lines(lines: Words, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them that equal an earlier one, per text."""
    n_texts = len(lines.counts)
    total = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    worded = total[lines.ends] > total[lines.starts]
    text = lines.text[worded]
    _, first = np.unique(_distinct(text, lines.hashes[worded]), return_index=True)
    n_lines = np.bincount(text, minlength=n_texts)
    return n_lines, n_lines - np.bincount(text[first], minlength=n_texts)


def _repeated_words(words: Words, size: int) -> np.ndarray:
    """Words inside any run of ``size`` words that its text holds more than once, per text."""
    hashes, counts = windows(words, size, whole_if_short=False)
    keys = _distinct(np.repeat(np.arange(len(counts)), counts), hashes)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = np.zeros(len(words.hashes), bool)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        nth = np.flatnonzero(twice[place] == keys)
        start = nth + np.repeat(words.first - (np.cumsum(counts) - counts), counts)[nth]
        for k in range(size):
            hit[start + k] = True
    total = np.concatenate([[0], np.cumsum(hit)])
    return total[words.first + words.counts] - total[words.first]
