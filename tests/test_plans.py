"""Physical plans of the table jobs: everything stays in the JVM, and no job moves its rows
into one partition (global aggregates of a few counts excepted)."""

import os

import pytest

import seqdock.jobs as jobs
from seqdock.sql import oracle_queries

TABLE_JOBS = sorted(
    set(oracle_queries())
    | {"approx_daily_distinct_samples", "genome_size_quantiles", "species_size_outliers", "turnaround_by_species"}
)
# Jobs whose result is a handful of global totals; their final aggregate is one small task.
GLOBAL_TOTALS = {"status_counts", "status_report", "intake_counts"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_plan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = executed_plan(df)
    assert not any(node in plan for node in PYTHON_NODES), name
    if name not in GLOBAL_TOTALS:
        assert "SinglePartition" not in plan, name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
