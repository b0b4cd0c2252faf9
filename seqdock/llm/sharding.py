"""Shuffle documents into shards of equal size, reproducibly and without moving texts.

Documents are numbered in the order of their ids. A Feistel network over those numbers, a keyed
permutation that needs no table, says where in the shuffled order each number goes; positions are
dealt to the shards in turn. So a document's shard and slot follow from its number alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.operators.ranking import global_row_number

SHARDS = 24
ROUNDS = 4


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 ... ``n`` - 1.

    The network permutes a grid of ``rows`` x ``cols`` cells, the smallest near-square one with
    room for ``n``. A number that lands on one of the few cells beyond ``n`` walks on along its
    cycle, ``walks`` steps at most, until it lands within.
    """

    n: int
    seed: int
    walks: int = 0

    @property
    def rows(self) -> int:
        return max(1, math.isqrt(max(0, self.n - 1)) + 1)

    @property
    def cols(self) -> int:
        return max(1, -(-self.n // self.rows))

    def step(self, x: Column) -> Column:
        """Where the network sends a cell."""
        draw = lambda half, key, size: F.pmod(F.xxhash64(key, F.lit(self.seed), half), F.lit(size))

        def turn(cell: Column, key: Column) -> Column:
            row = F.pmod(cell["row"] + draw(cell["col"], key, self.rows), F.lit(self.rows))
            return F.struct(row.alias("row"), F.pmod(cell["col"] + draw(row, -key, self.cols), F.lit(self.cols)).alias("col"))

        cell = F.struct(F.floor(x / self.cols).alias("row"), F.pmod(x, F.lit(self.cols)).alias("col"))
        keys = F.array(*(F.lit(k) for k in range(1, ROUNDS + 1)))
        return F.aggregate(keys, cell, turn, lambda c: c["row"] * self.cols + c["col"])

    def position(self, number: Column) -> Column:
        """The place of a row number in the shuffled order."""
        if not self.walks:
            return self.step(number)
        walk = lambda p, _: F.when(p < self.n, p).otherwise(self.step(p))
        return F.aggregate(F.sequence(F.lit(1), F.lit(self.walks)), self.step(number), walk)


def permutation(spark: SparkSession, n: int, seed: int = 0) -> Permutation:
    """The permutation of ``n`` numbers, with the longest walk measured on the cells beyond ``n``,
    which are fewer than the square root of ``n`` plus one."""
    found = Permutation(n, seed)
    cells = found.rows * found.cols
    beyond, left, walks = spark.range(n, cells), cells - n, 0
    while left:
        beyond = beyond.select(found.step(F.col("id")).alias("id")).where(F.col("id") >= n)
        before, left = left, beyond.count()
        if left == before:  # only cycles that never come within n are left
            break
        walks += 1
    return Permutation(n, seed, walks)


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and ``slot``.

    Shards differ by one row at most, and slots run from 0 without a gap. Rows are numbered by
    ``doc_id`` (nulls first), text checksum and size, so only rows alike in all three can swap
    places between runs. A null text is an empty one. ``keep`` names the columns to carry along
    (default: all); columns with the new names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    new = ("size", "text_crc32", "shard", "slot")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    rows = docs.select(
        *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)),
        F.col("doc_id").alias("_id"),
        (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # Spreads rows that are alike in everything over several tasks.
        F.xxhash64(F.monotonically_increasing_id()).alias("_spread"),
    )
    order = [F.col(c) for c in ("_id", "text_crc32", "size", "_spread")]
    numbered = global_row_number(rows, order, "_number")
    place = permutation(docs.sparkSession, numbered.count(), seed).position(F.col("_number") - 1)
    placed = numbered.withColumn("_place", place)
    return placed.select(
        *(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)), "size", "text_crc32",
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).alias("slot"),
    )


def shard_plan(docs: DataFrame) -> DataFrame:
    """One row per document: its size, checksum, shard and slot. The law is ``rows``: shards hold
    equal numbers of rows, give or take one. Another number of shards moves rows between all."""
    return assign_shards(docs, keep=["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
