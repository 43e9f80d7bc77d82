"""Format and parse results as parenthesized pairs, such as `(1.0,0.0)` or `(7,1.0)`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

_VALID_PAIRS = ("(0.0,0.0)", "(0.0,1.0)", "(1.0,0.0)", "(1.0,1.0)")


def format_pair(first: Column, second: Column) -> Column:
    return concat(
        lit("("), first.cast("string"), lit(","), second.cast("string"), lit(")")
    )


def parse_pair_key(line: Column) -> Column:
    """Parse the id from an `(id,vote)` line."""
    return regexp_extract(line, r"^\((-?\d+),", 1).try_cast("bigint")


def parse_pair_label(line: Column) -> Column:
    """Parse the label from a `(label,prediction)` line; null unless both values are exactly 0.0 or 1.0."""
    return when(line.isin(*_VALID_PAIRS), line.startswith("(1").cast("double"))


def parse_pair_prediction(line: Column) -> Column:
    """Parse the prediction from a `(label,prediction)` line; null unless both values are exactly 0.0 or 1.0."""
    return when(line.isin(*_VALID_PAIRS), line.endswith("1.0)").cast("double"))
