"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

A segment's hash is the sum of its bytes times fixed random odd weights by position, then mixed,
so a whole batch of texts is hashed with a few array operations and equal segments get equal
hashes in every task. Different segments collide with a probability of about 2**-56.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seqdock.llm.batches import utf8

PIECE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit numbers (the finalizer of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weights(n: int, seed: int = 0) -> np.ndarray:
    """The first ``n`` of an endless list of random odd 64-bit numbers."""
    return _weights_at(np.arange(n), seed)


def _weights_at(places: np.ndarray, seed: int = 0) -> np.ndarray:
    steps = places.astype(np.uint64) + np.uint64((seed << 40) + 1)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_NEAR = weights(4096)  # of the places where nearly all bytes of words are


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` per segment. Segments are in order, don't overlap and
    aren't empty; between them lie only bytes that count as nothing.

    The sums are built from ``PIECE_BYTES`` of the segments' bytes at a time, so a long text, or a long
    segment, takes no more memory for them than a short one."""
    lengths = ends - starts
    stops = np.cumsum(lengths)
    total, sums = int(lengths.sum()), np.zeros(len(starts), np.uint64)
    for low in range(0, total, PIECE_BYTES):
        high = min(low + PIECE_BYTES, total)
        first, last = np.searchsorted(stops, [low, high - 1], side="right")
        begun = stops[first : last + 1] - lengths[first : last + 1]  # may lie before this piece
        inner = np.minimum(stops[first : last + 1], high) - np.maximum(begun, low)
        within = np.arange(low, high) - np.repeat(begun, inner)
        terms = data[within + np.repeat(starts[first : last + 1], inner)].astype(np.uint64) + np.uint64(1)
        terms *= _NEAR[within] if within.max() < len(_NEAR) else _weights_at(within)
        sums[first : last + 1] += np.add.reduceat(terms, np.cumsum(inner) - inner)
    return mix(sums)


@dataclass
class Words:
    """The words of a batch of texts, text after text."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words per text

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: np.ndarray = _SPACE, fold: np.ndarray | None = None) -> Words:
    """The maximal runs of bytes that aren't ``separators`` (default: ASCII white space).
    ``fold`` maps each byte first, for example to lower case."""
    data, text_starts, text_ends = utf8(texts)
    if fold is not None:
        data = fold[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    counts = np.searchsorted(starts, text_ends) - np.searchsorted(starts, text_starts)
    return Words(data, starts, ends, hash_segments(data, starts, ends), counts)


def windows(words: Words, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their number per text. A text
    with fewer words, but not none, has one window of all its words, or none."""
    w, n = weights(size, seed=1), len(words.hashes)
    sums = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        sums += words.hashes[k : n - size + 1 + k] * w[k]
    counts = np.maximum(words.counts - size + 1, 0)
    # A window counts where it starts early enough in its text to end there too.
    left = np.repeat(words.first + words.counts, words.counts) - np.arange(n)
    starts = np.flatnonzero(left >= size)
    hashes = sums[starts]
    if whole_if_short and (short := np.flatnonzero((words.counts > 0) & (words.counts < size))).size:
        first, held = words.first[short], words.counts[short]
        total = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = held > k
            total[there] += words.hashes[first[there] + k] * w[k]
        total ^= held.astype(np.uint64)
        at = np.cumsum(counts) - counts
        hashes = np.insert(hashes, at[short], total)
        counts[short] = 1
    return mix(hashes), counts
