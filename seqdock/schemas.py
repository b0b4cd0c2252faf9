"""Schemas of the tables the intake service reads and writes.

The registry is the one durable table: one row per sample, keyed by the bare sample name.
Everything else (file observations, sheet lines, outcomes, work keys) is append-only.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Registry columns, in stored order.
REGISTRY_COLUMNS = ["sample", "runtype", "genome_size", "species", "r1", "r2", "processed", "extra"]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("sample", T.StringType()),
        T.StructField("runtype", T.StringType()),
        T.StructField("genome_size", T.IntegerType()),
        T.StructField("species", T.StringType()),
        T.StructField("r1", T.StringType()),
        T.StructField("r2", T.StringType()),
        T.StructField("processed", T.BooleanType()),
        T.StructField("extra", T.StringType()),
    ]
)

# A manifest row as discovered (typed) and the seven columns of a tab-separated sheet.
MANIFEST_COLUMNS = ["sample", "runtype", "genome_size", "species", "r1", "r2", "extra"]

MANIFEST_SCHEMA = T.StructType([f for f in REGISTRY_SCHEMA.fields if f.name != "processed"])

# A sheet read as text: every field is a string exactly as written.
MANIFEST_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MANIFEST_COLUMNS])

# Sheet lines as ingested, with their provenance.
MANIFEST_LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *MANIFEST_TEXT_SCHEMA.fields,
    ]
)

# One observation of a file in the incoming folder.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)

# One analysis attempt.
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
OUTCOME_COLUMNS = [f.name for f in OUTCOME_SCHEMA.fields]

WORK_KEY_SCHEMA = T.StructType([T.StructField("sample", T.StringType())])

# A run asked for a single sample.
REQUEST_SCHEMA = T.StructType([T.StructField("sample", T.StringType()), T.StructField("run_id", T.StringType())])

# The change of a sample's read files that a repeated analysis answers.
REANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

PAIR_STATUSES = ("paired", "incomplete", "ambiguous")
