"""Faulty input fails however the result is read, and a stop never loses a sample."""

import pytest

from seqdock import jobs
from seqdock.operators.registry import require_unique_keys
from seqdock.plans import registration
from seqdock.schemas import REGISTRY_SCHEMA


def registered(spark, names):
    return spark.createDataFrame([(n, None, None, "E", None, None, False, None) for n in names], REGISTRY_SCHEMA)


def test_a_bad_size_fails_a_count_but_not_for_registered_names(spark):
    lines = spark.createDataFrame([("a", "4.8e6"), ("b", "5")], "sample string, genome_size string")
    for check in (registration.pending_after_delivery, registration.intake_counts):
        with pytest.raises(Exception, match="genome_size is not a 32-bit integer: '4.8e6'"):
            check(registered(spark, ["c"]), lines).count()
        assert check(registered(spark, ["a"]), lines).count() > 0


def test_all_refused_names_are_listed(spark):
    rows = spark.createDataFrame([(f"s{i % 50:02d}",) for i in range(100)], "sample string")
    with pytest.raises(ValueError, match=r"50 in all, listed in (\S+)\)") as error:
        require_unique_keys(rows)
    path = str(error.value).rsplit(" ", 1)[1].rstrip(")")
    assert spark.read.parquet(path).count() == 50


def test_status_without_a_registry(spark, tmp_path):
    assert [r[1] for r in jobs.status_report(spark, str(tmp_path)).collect()] == [0, 0]
