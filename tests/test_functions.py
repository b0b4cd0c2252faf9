"""Column rules: integer text, paths, names, error lines and UTC days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqdock.functions import (
    first_line,
    fold_name,
    has_blank_edges,
    has_hidden_part,
    is_int_text,
    parse_int_strict,
    read_mate,
    read_sample,
    run_folder,
    utc_day,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("5000000", True), (" 4800000", True), ("4800000 ", True), ("+12", True), ("-1", True),
        ("007", True), ("2147483647", True), ("-2147483648", True), ("2147483648", False),
        ("3000000000", False), ("abc", False), ("4.8e6", False), ("5,000,000", False),
        ("NA", False), ("", False), ("1 2", False), ("99999999999999999999999", False),
        ("0000000000000000000000012", True),
    ],
)
def test_is_int_text(spark, text, ok):
    assert one(spark, is_int_text(F.col("v")), text) is ok


def test_parse_int_strict_values_and_null(spark):
    df = spark.createDataFrame([(" 4800000",), ("+5",), (None,), ("007",)], "v string")
    assert [r[0] for r in df.select(parse_int_strict("v")).collect()] == [4800000, 5, None, 7]


def test_parse_int_strict_fails_the_query(spark):
    df = spark.createDataFrame([("12",), ("4.8e6",)], "v string")
    with pytest.raises(Exception, match="4.8e6"):
        df.select(parse_int_strict("v", "genome_size")).collect()


@pytest.mark.parametrize(
    "path,sample,mate",
    [
        ("file:/in/a_R1.fastq.gz", "a", "1"),
        ("file:/in/run 2/x/b_1_R2.fq.gz", "b_1", "2"),
        ("file:/in/007_R1.fastq.gz", "007", "1"),
        ("file:/in/x/efm_1_S36_L001_R2_001.fastq.gz", None, None),
        ("file:/in/a_R1.fastq.gz.md5", None, None),
        ("file:/in/a_r1.fastq.gz", None, None),
        ("file:/in/a_R3.fastq.gz", None, None),
        ("file:/in/Ünï code_R1.fq.gz", "Ünï code", "1"),
    ],
)
def test_read_sample_and_mate(spark, path, sample, mate):
    assert one(spark, read_sample(F.col("v")), path) == sample
    assert one(spark, read_mate(F.col("v")), path) == mate


@pytest.mark.parametrize(
    "path,hidden",
    [
        ("file:/in/a_R1.fastq.gz", False),
        ("file:/in/_tmp/a_R1.fastq.gz", True),
        ("file:/in/.cache/a_R1.fastq.gz", True),
        ("file:/in/_a_R1.fastq.gz", True),
        ("file:/in/x_y/a_R1.fastq.gz", False),
    ],
)
def test_hidden_parts(spark, path, hidden):
    assert one(spark, has_hidden_part(F.col("v")), path) is hidden


def test_run_folder(spark):
    assert one(spark, run_folder(F.col("v")), "file:/data/seq/incoming/R1/p/a_R1.fq.gz") == "R1"
    assert one(spark, run_folder(F.col("v")), "/data/seq/incoming/R2/a_R1.fq.gz") == "R2"
    assert one(spark, run_folder(F.col("v")), "/old/seq/R2/a_R1.fq.gz") is None


def test_text_helpers(spark):
    assert one(spark, first_line(F.col("v")), "  exit status 1: boom \nstderr tail\n") == "exit status 1: boom"
    assert one(spark, first_line(F.col("v")), None) is None
    assert one(spark, fold_name(F.col("v")), "  AbC\t") == "abc"
    assert one(spark, has_blank_edges(F.col("v")), "ab ") is True
    assert one(spark, has_blank_edges(F.col("v")), "a b") is False


def test_utc_day_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_day("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
