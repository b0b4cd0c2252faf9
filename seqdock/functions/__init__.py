"""Column expressions shared by the operators. All of them are built-in Spark functions, so they
stay inside whole-stage code generation."""

from seqdock.functions.paths import (
    INSTRUMENT_PATTERN,
    READ_FILE_PATTERN,
    file_name,
    has_hidden_part,
    is_read_file_name,
    matches_read_pattern,
    read_mate,
    read_sample,
    run_folder,
    strip_scheme,
)
from seqdock.functions.text import (
    fold_name,
    first_line,
    has_blank_edges,
    is_int_text,
    parse_int_strict,
)
from seqdock.functions.time import hours_between, seconds_between, utc_day

__all__ = [
    "INSTRUMENT_PATTERN",
    "READ_FILE_PATTERN",
    "file_name",
    "first_line",
    "fold_name",
    "has_blank_edges",
    "has_hidden_part",
    "hours_between",
    "is_int_text",
    "is_read_file_name",
    "matches_read_pattern",
    "parse_int_strict",
    "read_mate",
    "read_sample",
    "run_folder",
    "seconds_between",
    "strip_scheme",
    "utc_day",
]
