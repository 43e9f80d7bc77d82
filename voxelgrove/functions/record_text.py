"""Parse, validate and format record lines: comma-separated intensities followed by a label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    left,
    lit,
    octet_length,
    regexp_count,
    rtrim,
    split,
    substring_index,
    to_json,
    when,
)

from voxelgrove.settings import BACKGROUND, FOREGROUND

BLANK = "blank"
WRONG_LENGTH = "wrong_length"
NOT_NUMBER = "not_number"
BAD_LABEL = "bad_label"
DEFECTS = (BLANK, WRONG_LENGTH, NOT_NUMBER, BAD_LABEL)

# Matches NaN or an ASCII decimal with optional sign, point and exponent, allowing surrounding spaces. Possessive
# quantifiers never backtrack, so a line of any length is matched in one pass and without recursion.
_NUMBER_PATTERN = r" *+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN) *+"

# Most intensities are 0, and most of the rest are integers. Trying these fast paths on a group of fields
# before falling back to the full pattern makes validation three times as fast.
_FIELDS_PER_GROUP = 7
_FIELD_GROUP_PATTERN = (
    "(?:"
    + "0," * _FIELDS_PER_GROUP
    + "|"
    + r"\d+," * _FIELDS_PER_GROUP
    + f"|(?:{_NUMBER_PATTERN},){{{_FIELDS_PER_GROUP}}}+)"
)


def _numbers_pattern(n_fields: int) -> str:
    n_groups, remainder = divmod(n_fields - 1, _FIELDS_PER_GROUP)
    return f"{_FIELD_GROUP_PATTERN}{{{n_groups}}}+(?:{_NUMBER_PATTERN},){{{remainder}}}+{_NUMBER_PATTERN}"


def strip_trailing_commas(line: Column) -> Column:
    return when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line on commas, dropping trailing empty fields. An empty line yields one empty field."""
    stripped_line = strip_trailing_commas(line)
    only_commas = (stripped_line == "") & (line != "")
    return when(only_commas, array().cast("array<string>")).otherwise(
        split(stripped_line, ",")
    )


def all_fields_numeric(stripped_line: Column) -> Column:
    """Check whether every field is numeric. Trailing commas must already be stripped."""
    return stripped_line.rlike(
        rf"^{_FIELD_GROUP_PATTERN}*+(?:{_NUMBER_PATTERN},)*+{_NUMBER_PATTERN}\z"
    )


def parse_numbers(text: Column) -> Column:
    """Parse an already validated string of comma-separated numbers into an array of doubles.

    Nearly all records contain only integers, which `from_json` parses without allocating a string per
    field. It returns null for other input, such as `20.5` or `021`, which falls back to split and cast.
    """
    integers = from_json(concat(lit("["), text, lit("]")), "array<int>")
    return coalesce(
        integers.cast("array<double>"), split(text, ",").cast("array<double>")
    )


def leading_fields(line: Column, n_fields: int) -> Column:
    """Return the first `n_fields` fields of a line as a single string."""
    return substring_index(line, ",", n_fields)


def drop_last_field(stripped_line: Column) -> Column:
    """Return the text before the last comma. Truncating by byte length avoids scanning every field."""
    n_bytes = (
        octet_length(stripped_line)
        - octet_length(substring_index(stripped_line, ",", -1))
        - 1
    )
    return left(stripped_line.cast("binary"), n_bytes).cast("string")


def parse_last_number(stripped_line: Column) -> Column:
    """Parse the last field as a double, normalizing `-0` to 0."""
    return substring_index(stripped_line, ",", -1).try_cast("double") + 0.0


def labeled_defect(stripped_line: Column, n_voxels: int) -> Column:
    """Return the rejection reason, or null if the line has `n_voxels` numbers and a label of 0 or 1."""
    well_formed = stripped_line.rlike(rf"^{_numbers_pattern(n_voxels + 1)}\z")
    label_defect = when(
        ~parse_last_number(stripped_line).isin(BACKGROUND, FOREGROUND), BAD_LABEL
    )
    return when(well_formed, label_defect).otherwise(
        _classify_malformed_line(stripped_line, [n_voxels + 1])
    )


def unlabeled_defect(stripped_line: Column, n_voxels: int) -> Column:
    """Return the rejection reason, or null if the line has `n_voxels` numbers and at most one extra field."""
    well_formed = stripped_line.rlike(rf"^{_numbers_pattern(n_voxels)}(?:,[^,]*+)?+\z")
    return when(
        ~well_formed, _classify_malformed_line(stripped_line, [n_voxels, n_voxels + 1])
    )


def _classify_malformed_line(
    stripped_line: Column, allowed_field_counts: list[int]
) -> Column:
    n_fields = regexp_count(stripped_line, lit(",")) + 1
    return (
        when(stripped_line.rlike(r"^ *+\z"), BLANK)
        .when(~n_fields.isin(allowed_field_counts), WRONG_LENGTH)
        .otherwise(NOT_NUMBER)
    )


def format_integers(voxels: Column) -> Column:
    """Format an integer array as comma-separated text. `to_json` avoids allocating a string per element."""
    return btrim(to_json(voxels), lit("[]"))


def format_record(fields: Column, label: Column) -> Column:
    """Format a patch and its label as a record line. `fields` may be a string or an array of strings."""
    return concat_ws(",", fields, label.cast("int").cast("string"))
