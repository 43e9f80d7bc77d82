"""Column expressions for arrays of zero-based, half-open spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, sort_array, struct

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def covered_length(spans: Column | str) -> Column:
    """Return the number of positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        added_length = stop - greatest(acc["stop"], span["start"])
        return struct((acc["n"] + added_length).alias("n"), stop.alias("stop"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(spans), struct(zero.alias("n"), zero.alias("stop")), merge_span
    )["n"]
