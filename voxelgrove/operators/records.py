"""From lines of text to records: a patch of `voxels` and its `label`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from voxelgrove.errors import InvalidRecordError
from voxelgrove.functions import record_text
from voxelgrove.settings import BACKGROUND, FOREGROUND, STANDARD_PATCH, PatchShape

LINE_KEY = ("file_name", "line_no")

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` by its `fields` and their number, `n_fields`."""
    split = lines.withColumn("fields", record_text.split_fields(col("line"))).drop(
        "line"
    )
    return split.withColumn("n_fields", size("fields"))


def parse_numeric(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `line` by its `numbers`, however many there are.

    A line with a field that is no number is left out or, if `strict`, fails the query.
    """
    line = col("line")
    trimmed = lines.withColumn("line", record_text.strip_trailing_commas(line))
    checked = _with_columns_evaluated_once(
        trimmed, record_text.all_fields_numeric(line).alias("_numeric")
    )
    numbers = record_text.parse_numbers(line)
    if strict:
        failure = raise_error(concat(lit("not a line of numbers: "), line))
        numbers = when(col("_numeric"), numbers).otherwise(failure)
    else:
        checked = checked.filter("_numeric")
    return checked.withColumn("numbers", numbers).drop("line", "_numeric")


def _with_columns_evaluated_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add costly columns behind a generator. Plain ones would be copied into every filter that uses them."""
    return rows.select("*", inline(array(struct(*columns))))


def validate_lines(
    lines: DataFrame, shape: PatchShape = STANDARD_PATCH, labeled: bool = True
) -> DataFrame:
    """Add the `reason` why a line is no record, null if it is one, and a labeled record's `label`."""
    body = record_text.strip_trailing_commas(col("line"))
    if not labeled:
        return _with_columns_evaluated_once(
            lines, record_text.unlabeled_defect(body, shape.size).alias("reason")
        )
    reason = record_text.labeled_defect(body, shape.size)
    return _with_columns_evaluated_once(
        lines,
        reason.alias("reason"),
        record_text.parse_last_number(body).alias("label"),
    )


def with_voxels(
    checked: DataFrame, shape: PatchShape = STANDARD_PATCH, as_text: bool = False
) -> DataFrame:
    """Give the records among checked lines their `voxels`. Only rejected lines keep their `line`.

    With `as_text` the voxels stay comma-separated. That is the cheapest form to hand to a `TreeScorer`.
    """
    line = col("line")
    is_record = col("reason").isNull()
    if "label" in checked.columns:
        text = record_text.drop_last_field(record_text.strip_trailing_commas(line))
    else:
        text = record_text.leading_fields(line, shape.size)
    cut = checked.withColumns(
        {"voxels": when(is_record, text), "line": when(~is_record, line)}
    )
    return (
        cut
        if as_text
        else cut.withColumn("voxels", record_text.parse_numbers(col("voxels")))
    )


def parse_lines(
    lines: DataFrame,
    shape: PatchShape = STANDARD_PATCH,
    labeled: bool = True,
    as_text: bool = False,
) -> DataFrame:
    """One row per line: `voxels` for a record, or else the `line` and the `reason` it was rejected."""
    return with_voxels(validate_lines(lines, shape, labeled), shape, as_text)


def filter_accepted(checked: DataFrame) -> DataFrame:
    """The rows that are records."""
    return checked.filter(col("reason").isNull()).drop("reason", "line")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """The rows that are not records, as `(file_name, line_no, line, reason)`."""
    return checked.filter(col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def with_outcome(checked: DataFrame) -> DataFrame:
    """Add `outcome`, the column by which one write parts records from quarantined lines."""
    return checked.withColumn(
        "outcome", when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    )


def parse_with_quarantine(
    lines: DataFrame, shape: PatchShape = STANDARD_PATCH
) -> DataFrame:
    """Labeled lines parsed and ordered by `outcome`. They are sorted as text, which is a quarter the size."""
    return with_voxels(
        with_outcome(validate_lines(lines, shape)).sortWithinPartitions("outcome"),
        shape,
    )


def parse_valid_records(
    lines: DataFrame, shape: PatchShape = STANDARD_PATCH, as_text: bool = False
) -> DataFrame:
    """The labeled records among `lines`. Voxels are parsed only if a later step uses them."""
    return filter_accepted(parse_lines(lines, shape, as_text=as_text))


def require_no_rejected_lines(checked: DataFrame) -> None:
    """Fail, naming the first rejected line, if there is one."""
    first = filter_rejected(checked).agg(F.min(struct(*LINE_KEY, "reason"))).first()[0]
    if first is not None:
        raise InvalidRecordError(
            f"line {first.line_no} of {first.file_name} is no record: {first.reason}"
        )


def count_defects(checked: DataFrame, by: Sequence[str] = ("file_name",)) -> DataFrame:
    """Count the lines of each group by defect, and find the group's first bad line."""
    reason = col("reason")
    return checked.groupBy(*by).agg(
        count("*").alias("n_lines"),
        count_if(reason.isNull()).alias("n_valid"),
        *(
            count_if(reason == defect).alias(f"n_{defect}")
            for defect in record_text.DEFECTS
        ),
        F.min(when(reason.isNotNull(), col("line_no"))).alias("first_bad_line"),
    )


def count_labels(checked: DataFrame, by: Sequence[str] = ("file_name",)) -> DataFrame:
    """Per file, the numbers of background records, foreground records and rejected lines."""
    is_record = col("reason").isNull()
    return checked.groupBy(*by).agg(
        count_if(is_record & (col("label") == BACKGROUND)).alias("n_background"),
        count_if(is_record & (col("label") == FOREGROUND)).alias("n_foreground"),
        count_if(~is_record).alias("n_rejected"),
    )
