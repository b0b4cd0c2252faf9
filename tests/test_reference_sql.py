"""Each table job against its reference SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

import seqdock.jobs as jobs
from seqdock.sql import oracle_queries

from .compare import canon, duckdb_rows, spark_rows

QUERIES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    try:
        ref_cols, ref_rows = duckdb_rows(tables, QUERIES[name])
    except duckdb.Error:
        # The input breaks a rule that must fail the query; the job must fail too.
        with pytest.raises(Exception):
            spark_rows(getattr(jobs, name)(spark, tables))
        return
    cols, rows = spark_rows(getattr(jobs, name)(spark, tables))
    assert cols == ref_cols
    assert canon(rows) == canon(ref_rows)
