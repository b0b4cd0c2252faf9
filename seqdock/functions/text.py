"""Text rules for sheet fields, sample names and error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as written in a sheet: optional blanks, an optional sign and decimal digits.
INT_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _as_long(text: Column) -> Column:
    # Blanks and a leading '+' removed; more than 18 digits (after leading zeros) cannot be an
    # int, so such values become NULL instead of overflowing.
    digits = F.regexp_replace(F.regexp_replace(text, r"\s", ""), r"^\+", "")
    return F.when(
        F.length(F.regexp_replace(digits, r"^-?0*", "")) <= 18, digits.try_cast("bigint")
    )


def is_int_text(text: Column | str) -> Column:
    """True for non-NULL text that is a decimal integer within the 32-bit range."""
    t = _c(text)
    v = _as_long(t)
    return t.rlike(INT_TEXT_PATTERN) & v.isNotNull() & v.between(_INT_MIN, _INT_MAX)


def parse_int_strict(text: Column | str, what: str = "value") -> Column:
    """Text to int. NULL stays NULL; anything that is not a 32-bit decimal integer raises an
    error that fails the query, naming the offending value."""
    t = _c(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("int"))
        .when(is_int_text(t), _as_long(t).cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a 32-bit integer: '"), t, F.lit("'")))
            .cast("int")
        )
    )


def has_blank_edges(text: Column | str) -> Column:
    """True when the text starts or ends with white space."""
    return _c(text).rlike(r"(?U)^\s|\s$")


def fold_name(name: Column | str) -> Column:
    """Name with white space at both ends removed and letters lower-cased (full Unicode
    mapping), so that names a case-insensitive tool would confuse fold to the same value."""
    return F.lower(F.regexp_replace(_c(name), r"(?U)^\s+|\s+$", ""))


def first_line(text: Column | str) -> Column:
    """The text up to its first line break, blanks at both ends removed; NULL stays NULL."""
    line = F.regexp_extract(_c(text), r"^([^\n]*)", 1)
    return F.when(_c(text).isNotNull(), F.regexp_replace(line, r"^\s+|\s+$", ""))
