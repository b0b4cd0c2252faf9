"""Search results against all pairs."""

import math
import random

from pyspark.sql import functions as F

from seqdock.llm import vector_search as v


def all_pairs(rows, every=5, k=5):
    fit = lambda x: x is not None and all(c is not None and math.isfinite(c) for c in x)
    held = [(i, [math.floor(c * 256) for c in x]) for i, x in rows if i is not None and fit(x)]
    out = []
    for n, (query, x) in enumerate(held):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), i) for m, (i, y) in enumerate(held) if m != n)
            out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def invented(seed, n=400, dims=6):
    """Vectors in a few clusters, with copies, ties and odd values."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    near = lambda: [c + rnd.gauss(0, 0.05) for c in rnd.choice(centres)]
    rows = [(i, near()) for i in range(n)]
    rows += [(n + i, [0.5] * dims) for i in range(150)]
    rows += [(5, rows[5][1]), (5, near()), (None, near()), (995, None), (990, []), (985, [1.0, None]), (980, [math.nan] * dims), (975, [math.inf] * dims), (970, [1.0])]
    rnd.shuffle(rows)
    return rows


def search(spark, rows, kind="double"):
    return v.nearest(spark.createDataFrame(rows, f"id long, vector array<{kind}>"), F.col("id") % 5 == 0)


def test_equals_all_pairs(spark, monkeypatch):
    rows = invented(1)
    assert sorted(map(tuple, search(spark, rows).collect())) == all_pairs(rows)
    for name, size in (("CELL_ROWS", 20), ("QUERY_ROWS", 30), ("PIVOTS", 7), ("CHUNK", 9)):
        monkeypatch.setattr(v, name, size)
    assert sorted(map(tuple, search(spark, rows).collect())) == all_pairs(rows)


def test_leaves_out_rings_that_are_too_far(spark, monkeypatch):
    monkeypatch.setattr(v, "CELL_ROWS", 20)
    docs = spark.createDataFrame(invented(2), "id long, vector array<double>")
    index, rings, dims = v._index(docs)
    queries = index.where("id % 5 = 0").withColumn("block", F.lit(0)).withColumn("least", F.lit(900_000).cast("long"))
    assert v._visits(queries, rings, dims, later=True).count() < queries.count() * int(rings.cells.sum()) / 4


def test_few_rows_and_large_values(spark):
    assert search(spark, []).count() == 0
    assert search(spark, [(5, [1.0])]).count() == 0
    assert [tuple(r) for r in search(spark, [(5, [1.0]), (6, [-2.0])]).collect()] == [(5, 1, 6, -131072)]
    rows = [(i, [100_000.0 + i, -70_000.5]) for i in range(30)]
    assert sorted(map(tuple, search(spark, rows).collect())) == all_pairs(rows)
