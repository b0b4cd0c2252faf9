"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search.

The search works on words. The patterns are the items' windows of 13 consecutive words. A shift
table over blocks of three words says how far the end of the search window may jump without
missing a pattern; where the shift is 0, the patterns that end in the same block are compared
with the document word for word. Clean text is read about one block in eleven.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.batches import add_columns, by_position
from seqdock.llm.words import Words, mix, split_words, weights

WINDOW = 13  # words of a passage that counts
BLOCK = 3  # words that select a shift
STRETCH = 256  # window ends that one search position works off
TABLE_BITS = 20
SLOTS = np.uint64((1 << TABLE_BITS) - 1)
PART_BYTES = 16_000_000  # benchmark text searched for, and sent to the executors, at a time

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def benchmark_words(texts: pa.Array) -> Words:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return split_words(texts, separators=_BREAK, fold=_FOLD)


@dataclass
class Patterns:
    """All patterns of one length, ordered by the hash of their last block."""

    length: int
    block: int
    rows: np.ndarray  # word hashes, one pattern a row
    items: list[list[int]]  # which items hold each pattern
    endings: np.ndarray  # last-block hash of each row, ascending
    shift: np.ndarray  # by the low bits of a block's hash

    @classmethod
    def build(cls, rows: np.ndarray, owners: np.ndarray) -> Patterns:
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        length = rows.shape[1]
        block = min(BLOCK, length)
        items: list[set[int]] = [set() for _ in rows]
        for pattern, item in zip(which.ravel().tolist(), owners.tolist(), strict=True):
            items[pattern].add(item)
        shift = np.full(1 << TABLE_BITS, length - block + 1, np.uint16)
        for end in range(block, length + 1):
            slots = block_hash([rows[:, end - block + k] for k in range(block)]) & SLOTS
            np.minimum.at(shift, slots, np.uint16(length - end))
        endings = block_hash([rows[:, length - block + k] for k in range(block)])
        order = np.argsort(endings, kind="stable")
        return cls(length, block, rows[order], [sorted(items[i]) for i in order], endings[order], shift)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word of each occurrence and the pattern found there."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        first = words.first + self.length - 1  # end of each text's first window
        spans = np.maximum(words.counts - self.length + 1, 0)
        pieces = -(-spans // STRETCH)
        nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(first, pieces) + nth * STRETCH
        until = np.minimum(at + STRETCH, np.repeat(first + spans, pieces))
        while at.size:
            ending = block_hash([words.hashes[at - self.block + 1 + k] for k in range(self.block)])
            step = self.shift[ending & SLOTS].astype(np.int64)
            if (here := np.flatnonzero(step == 0)).size:
                found += self._compare(words, at[here], ending[here])
            at = at + np.maximum(step, 1)
            live = at < until
            at, until = at[live], until[live]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([a for a, _ in found]), np.concatenate([p for _, p in found])

    def _compare(self, words: Words, at: np.ndarray, ending: np.ndarray):
        """Try one pattern of each position's bucket at a time."""
        pattern = np.searchsorted(self.endings, ending, side="left")
        last = np.searchsorted(self.endings, ending, side="right")
        start = at - self.length + 1
        while (live := pattern < last).any():
            start, pattern, last = start[live], pattern[live], last[live]
            same = np.ones(len(start), bool)
            for k in range(self.length):
                same &= words.hashes[start + k] == self.rows[pattern, k]
            yield start[same], pattern[same]
            pattern = pattern + 1


def block_hash(words: list[np.ndarray]) -> np.ndarray:
    return mix(sum(h * w for h, w in zip(words, weights(len(words), seed=2), strict=True)))


def build_patterns(texts: pa.Array) -> list[Patterns]:
    """The windows of all texts by length: ``WINDOW`` words, or all words of a shorter text."""
    words = benchmark_words(texts)
    windows: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, (first, n) in enumerate(zip(words.first.tolist(), words.counts.tolist(), strict=True)):
        size = min(n, WINDOW)
        for start in range(first, first + n - size + 1) if n else ():
            windows.setdefault(size, []).append((words.hashes[start : start + size], item))
    return [
        Patterns.build(np.stack([w for w, _ in found]), np.array([i for _, i in found]))
        for _, found in sorted(windows.items())
    ]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Where documents repeat benchmark items.

    ``docs`` needs ``text`` and ``benchmark`` needs ``item_id`` and ``text``. Adds to the columns
    of ``docs`` named in ``keep`` (default: all):

    * ``n_words``: words of the text;
    * ``n_hit``: words inside any occurrence of a benchmark window;
    * ``items``: the ids, as text, of the items with such windows, sorted;
    * ``spans``: the hit words as a flat list of first word and end (exclusive).

    A null or empty text has no words and no hits. Items without words are never found; an item
    without an id is listed as ``null``, and items that share an id count as one. Columns of
    ``docs`` with the names above are replaced; others don't matter.

    Only ``PART_BYTES`` of benchmark text are on the driver and in the executors' memory at a
    time. A larger benchmark is searched for part after part.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text"
    ).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    found = docs.withColumns(
        {"items": F.array().cast("array<string>"), "spans": F.array().cast("array<int>")}
    )
    kept = docs.columns if keep is None else keep
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _search(spark, found, rows, kept if part == parts - 1 else None)
        if part < parts - 1:
            found = found.checkpoint()
    return found


def _search(spark: SparkSession, docs: DataFrame, rows: list, keep: list[str] | None) -> DataFrame:
    names = [r["item_id"] for r in rows]
    table = spark.sparkContext.broadcast(
        (names, build_patterns(pa.array([r["text"] for r in rows], pa.string())))
    )

    def compute(texts: pa.Array, items: pa.Array, spans: pa.Array) -> list:
        ids, patterns = table.value
        words = benchmark_words(texts)
        known = [set(x) for x in items.to_pylist()]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        earlier = spans.flatten().to_numpy()
        if len(earlier):
            base = np.repeat(words.first, spans.value_lengths().to_numpy())
            np.add.at(edges, (base + earlier)[0::2], 1)
            np.add.at(edges, (base + earlier)[1::2], -1)
        text_of = words.text
        for p in patterns:
            starts, which = p.occurrences(words)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + p.length, -1)
            pairs = np.unique(np.stack([text_of[starts], which]), axis=1) if len(starts) else ()
            for text, pattern in zip(*pairs):
                known[text].update(ids[i] for i in p.items[pattern])
        hit = np.cumsum(edges[:-1]) > 0
        return [words.counts, _per_text(hit, words), [sorted(x) for x in known], _runs(hit, words)]

    return add_columns(
        docs, "text", compute, "n_words long, n_hit long, items array<string>, spans array<int>",
        keep=keep, also=["items", "spans"],
    )


def _per_text(hit: np.ndarray, words: Words) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(hit)])
    return total[words.first + words.counts] - total[words.first]


def _runs(hit: np.ndarray, words: Words) -> list[list[int]]:
    """Each text's runs of hit words: first word, end, first word, end, ..."""
    out: list[list[int]] = [[] for _ in words.counts]
    for text in np.flatnonzero(_per_text(hit, words)):
        first = words.first[text]
        own = np.concatenate([[0], hit[first : first + words.counts[text]].view(np.int8), [0]])
        out[text] = np.flatnonzero(np.diff(own)).tolist()
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how much of it benchmark passages cover, which items they are from
    (as a digest of their sorted ids) and whether it is contaminated: one word in twenty or more
    lies in such a passage."""
    found = find_passages(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    found = find_passages(by_position(docs), benchmark)
    return found.where(~contaminated()).select(*by_position(docs).columns).toDF(*docs.columns)
