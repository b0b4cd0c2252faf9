"""Reports checked against brute-force Python over small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seqdock.operators import (
    approx_daily_distinct_samples,
    genome_size_quantiles,
    global_row_number,
    retry_queue,
    status_counts,
)
from seqdock.schemas import OUTCOME_SCHEMA, REGISTRY_SCHEMA


def test_status_counts_keeps_zero_rows(spark):
    empty = spark.createDataFrame([], REGISTRY_SCHEMA)
    assert [tuple(r) for r in status_counts(empty).collect()] == [("Processed", 0), ("Unprocessed", 0)]


def test_global_row_number_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), f"k{i:04d}") for i in range(997)]
    df = spark.createDataFrame(rows, "a int, k string").repartition(13)
    ranked = global_row_number(df, [F.col("a").desc(), F.col("k").asc()], "n", partitions=6)
    got = [(r["a"], r["k"]) for r in sorted(ranked.collect(), key=lambda r: r["n"])]
    assert got == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r["n"] for r in ranked.collect()) == list(range(1, 998))


def test_retry_queue_order(spark):
    t = dt.datetime(2025, 1, 1)
    registry = spark.createDataFrame(
        [(s, None, None, None, None, None, f, None) for s, f in
         [("a", False), ("b", False), ("c", False), ("d", True), ("e", None), ("f", False)]],
        REGISTRY_SCHEMA,
    )
    outcomes = spark.createDataFrame(
        [("r", "a", False, 1, "x", t, t), ("r", "a", False, 1, "x", t, t),  # one attempt written twice
         ("r", "b", False, 1, "x", t, t), ("r2", "b", False, 1, "x", t + dt.timedelta(1), t),
         ("r", "c", False, 1, "x", t - dt.timedelta(1), t)],
        OUTCOME_SCHEMA,
    )
    q = [(r["sample"], r["n_failed"], r["rank"]) for r in sorted(retry_queue(registry, outcomes).collect(), key=lambda r: r["rank"])]
    assert q == [("f", 0, 1), ("c", 1, 2), ("a", 1, 3), ("b", 2, 4)]


def test_approximations_within_bounds(spark):
    rnd = random.Random(3)
    t = dt.datetime(2025, 1, 1)
    rows = [("r", f"s{rnd.randint(0, 4000)}", True, 0, None, t + dt.timedelta(days=d), t) for d in range(3) for _ in range(5000)]
    out = spark.createDataFrame(rows, OUTCOME_SCHEMA)
    exact = {}
    for r in rows:
        exact.setdefault(r[5].date(), set()).add(r[1])
    for r in approx_daily_distinct_samples(out).collect():
        assert abs(r["n_samples"] - len(exact[r["day"]])) <= 0.05 * len(exact[r["day"]])
    sizes = [rnd.randint(1, 10**7) for _ in range(3000)]
    reg = spark.createDataFrame([(f"x{i}", None, v, "E", None, None, False, None) for i, v in enumerate(sizes)], REGISTRY_SCHEMA)
    q = genome_size_quantiles(reg).first()
    s = sorted(sizes)
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        rank = s.index(q[name])
        assert abs(rank - p * len(s)) <= 0.01 * len(s) + 1
    assert q["n"] == 3000 and q["q25"] <= q["q50"] <= q["q75"]


@pytest.mark.parametrize("threshold", [1, 2])
def test_chronic_failures_threshold(spark, threshold):
    from seqdock.operators import chronic_failures

    t = dt.datetime(2025, 1, 1)
    registry = spark.createDataFrame([("a", None, None, "E", None, None, False, None)], REGISTRY_SCHEMA)
    outcomes = spark.createDataFrame(
        [("r1", "a", False, 1, "old", t, t), ("r2", "a", False, 2, "new\ntail", t + dt.timedelta(1), t)],
        OUTCOME_SCHEMA,
    )
    rows = chronic_failures(registry, outcomes, threshold).collect()
    assert len(rows) == 1 and rows[0]["last_error"] == "new\ntail" and rows[0]["n_failed"] == 2


def test_species_size_outliers_fences(spark):
    from seqdock.operators import species_size_outliers

    rows = [(f"e{i}", None, 5_000_000, "E", None, None, False, None) for i in range(8)]
    rows += [("e_big", None, 5_000_000_000 // 1000, "E", None, None, False, None),
             ("e_small", None, 5_000, "E", None, None, True, None),
             ("s1", None, 2_800_000, "S", None, None, False, None),
             ("s2", None, 280_000_000, "S", None, None, False, None),
             ("nosize", None, None, "E", None, None, False, None),
             ("nospecies", None, 1, None, None, None, False, None)]
    reg = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    got = {(r["sample"], r["side"]) for r in species_size_outliers(reg).collect()}
    # E's quartiles are all 5 Mb, so any other size is outside; S's two lie within their own fences.
    assert got == {("e_small", "low")}


def test_species_size_outliers_match_brute_force(spark):
    from seqdock.operators import genome_size_quantiles, species_size_outliers

    rnd = random.Random(11)
    rows = []
    for sp, centre in [("E", 5_000_000), ("S", 2_800_000), ("K", 5_500_000)]:
        for i in range(200):
            size = int(rnd.gauss(centre, centre * 0.05))
            if i % 40 == 0:
                size = size * 100 if i % 80 == 0 else size // 1000
            rows.append((f"{sp}{i}", None, size, sp, None, None, False, None))
    reg = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    q = {r["species"]: r for r in genome_size_quantiles(reg).collect()}
    expected = set()
    for name, _, size, sp, *_ in rows:
        iqr = q[sp]["q75"] - q[sp]["q25"]
        if size < q[sp]["q25"] - 1.5 * iqr:
            expected.add((name, "low"))
        elif size > q[sp]["q75"] + 1.5 * iqr:
            expected.add((name, "high"))
    got = {(r["sample"], r["side"]) for r in species_size_outliers(reg).collect()}
    assert got == expected
    assert len(got) >= 15


def test_turnaround_by_species_within_rank_bounds(spark):
    from seqdock.operators import turnaround_by_species
    from seqdock.schemas import FILE_SCHEMA
    from seqdock.sources import list_read_files

    rnd = random.Random(5)
    t = dt.datetime(2025, 1, 1)
    registry, files, outcomes, hours = [], [], [], {"E": [], None: []}
    for i in range(400):
        sp = "E" if i % 4 else None
        name = f"s{i}"
        r1, r2 = f"/in/{name}_R1.fastq.gz", f"/in/{name}_R2.fastq.gz"
        landed = t + dt.timedelta(hours=rnd.randint(0, 500))
        registry.append((name, None, None, sp, r1, r2, False, None))
        files += [("file:" + r1, 5, landed - dt.timedelta(hours=2)), ("file:" + r2, 5, landed)]
        if i % 10 == 0:
            continue  # never succeeded
        done = landed + dt.timedelta(hours=rnd.randint(-3, 200))
        outcomes += [("r", name, False, 1, "x", done - dt.timedelta(days=1), done - dt.timedelta(days=1)),
                     ("r", name, True, 0, None, done, done),
                     ("r2", name, True, 0, None, done, done + dt.timedelta(days=3))]
        hours[sp].append((done - landed).total_seconds() / 3600)

    out = {r["species"]: r for r in turnaround_by_species(
        spark.createDataFrame(registry, REGISTRY_SCHEMA),
        spark.createDataFrame(outcomes, OUTCOME_SCHEMA),
        list_read_files(spark.createDataFrame(files, FILE_SCHEMA)),
    ).collect()}
    assert set(out) == {"E", None}
    for sp, values in hours.items():
        s = sorted(values)
        assert out[sp]["n_samples"] == len(s)
        for col, p in [("p50_hours", 0.5), ("p90_hours", 0.9)]:
            v = out[sp][col]
            lo, hi = s.index(v), len(s) - 1 - s[::-1].index(v)
            assert lo - 1 <= p * len(s) <= hi + 1 + 0.01 * len(s)


def test_first_success_ignores_unknown_times_and_backlog_age_takes_a_datetime(spark):
    from seqdock.operators import backlog_age, daily_successes, unmarked_successes

    t = dt.datetime(2025, 1, 1)
    registry = spark.createDataFrame(
        [("a", None, None, None, "/in/a_R1.fq.gz", None, False, None)], REGISTRY_SCHEMA)
    outcomes = spark.createDataFrame(
        [("r2", "a", True, 0, None, t + dt.timedelta(days=5), None),
         ("r1", "a", True, 0, None, t, t + dt.timedelta(hours=1))],
        OUTCOME_SCHEMA,
    )
    first = unmarked_successes(registry, outcomes).first()
    assert (first["first_success"], first["run_id"]) == (t + dt.timedelta(hours=1), "r1")
    by_day = {r["day"]: r["n_first_successes"] for r in daily_successes(outcomes).collect()}
    assert by_day.get(t.date()) == 1 and not by_day.get((t + dt.timedelta(days=5)).date())
    from seqdock.schemas import FILE_SCHEMA
    from seqdock.sources import list_read_files

    listed = list_read_files(spark.createDataFrame([("file:/in/a_R1.fq.gz", 5, t)], FILE_SCHEMA))
    rows = {r["bucket"]: r["n_samples"] for r in backlog_age(registry, listed, t + dt.timedelta(days=2)).collect()}
    assert rows == {"1-7d": 1}
