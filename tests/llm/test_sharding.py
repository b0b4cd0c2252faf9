"""Shards against their promises: equal row counts, gapless slots, the same result every time."""

import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from seqdock.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 90, 101, 1000])
def test_permutes_every_number(spark, n):
    p = sharding.permutation(spark, n, seed=3)
    got = [r[0] for r in spark.range(n).select(p.position(F.col("id"))).collect()]
    assert sorted(got) == list(range(n))
    assert n < 50 or sum(a == b for a, b in enumerate(got)) < n / 10


def plain_position(p, number):
    """The same permutation, one number at a time."""

    def draw(half, key, size):
        h = 42
        for value, width in ((key, 4), (p.seed, 4), (half, 8)):
            h = xxhash.xxh64_intdigest(value.to_bytes(width, "little", signed=True), h)
        return (h - (h >> 63 << 64)) % size

    while True:
        row, col = divmod(number, p.cols)
        for key in range(1, sharding.ROUNDS + 1):
            row = (row + draw(col, key, p.rows)) % p.rows
            col = (col + draw(row, -key, p.cols)) % p.cols
        number = row * p.cols + col
        if number < p.n:
            return number


@pytest.mark.parametrize("n", [3, 101, 991])
def test_equals_a_plain_walk(spark, n):
    p = sharding.permutation(spark, n, seed=7)
    got = spark.range(n).select("id", p.position(F.col("id")).alias("place")).collect()
    assert {r.id: r.place for r in got} == {i: plain_position(p, i) for i in range(n)}


def test_shards_hold_equal_rows(spark):
    texts = ["é" * 5, "", None, "long " * 9000]
    rows = [(i if i % 7 else None, texts[i % 4], i) for i in range(500)] + [(5, "same", 0)] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    got = sharding.shard_plan(docs).collect()
    assert len(got) == len(rows)
    by_shard = Counter(r.shard for r in got)
    assert set(by_shard) == set(range(24)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    wanted = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == wanted
    again = sharding.shard_plan(docs.repartition(3, "text")).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_carries_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x", 9)], "doc_id long, text string, `a.b` string, size int")
    row = sharding.assign_shards(docs, shards=3).first()
    assert row.asDict() == {"doc_id": 1, "text": "a", "a.b": "x", "size": 9, "text_crc32": zlib.crc32(b"a"), "shard": 0, "slot": 0}
    assert sharding.shard_plan(docs.where("false")).count() == 0
