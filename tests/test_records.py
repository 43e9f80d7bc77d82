"""Tests for splitting, validating and parsing record lines. The malformed lines are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import NAN, create_df, physical_plan, collect_sorted
from voxelgrove.kernels.patches import parse_csv_numbers
from voxelgrove.operators import features, records
from voxelgrove.settings import PatchShape

NUMBER_PATTERN = re.compile(
    r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *"
)
VALID_NUMBERS = [
    "0",
    "0",
    "0",
    "0",
    "7",
    "255",
    "021",
    "+7",
    "-3",
    "20.5",
    ".5",
    "5.",
    "2.1e1",
    "1E-2",
    "NaN",
]
VALID_NUMBERS += [" 9 ", "1e999", "99999999999", "-0", "0.0", "1.0"]
INVALID_NUMBERS = [
    "",
    " ",
    "nan",
    "n/a",
    "1 7",
    "４２",
    "\ufeff1",
    "1d",
    "0x1F",
    "Infinity",
    "-NaN",
    ".",
    "e5",
    "1e",
    "\t1",
    "?",
]
INVALID_NUMBERS += ["1\u0085", "null", "[1]", '"1"', "1;2"]


def create_lines_df(spark, lines):
    return create_df(
        spark,
        [("a.csv", line_no, None, line) for line_no, line in enumerate(lines)],
        "train_lines",
    )


def generate_lines(patch_size: int, count: int = 1500) -> list[str]:
    rng = random.Random(patch_size)
    lines = ["", "  ", ",,,", " ,"]
    for _ in range(count):
        candidates = rng.choice([VALID_NUMBERS, VALID_NUMBERS[:6], ["0"]])
        fields = [
            rng.choice(candidates)
            for _ in range(patch_size + rng.choice([-1, 0, 0, 0, 0, 1]))
        ]
        fields += rng.choice(
            [
                ["0"],
                ["1"],
                ["1"],
                [rng.choice(VALID_NUMBERS)],
                [rng.choice(INVALID_NUMBERS)],
                [],
            ]
        )
        if fields and rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(INVALID_NUMBERS)
        lines.append(",".join(fields) + rng.choice(["", "", "", ",", ",,,"]))
    return lines


def reference_defect(line: str, patch_size: int, labeled: bool) -> str | None:
    stripped = line.rstrip(",")
    fields = stripped.split(",")
    if not stripped.strip(" "):
        return "blank"
    if len(fields) not in (
        [patch_size + 1] if labeled else [patch_size, patch_size + 1]
    ):
        return "wrong_length"
    if not all(
        map(NUMBER_PATTERN.fullmatch, fields if labeled else fields[:patch_size])
    ):
        return "not_number"
    return "bad_label" if labeled and float(fields[-1]) not in (0, 1) else None


@pytest.mark.parametrize("labeled", [True, False])
@pytest.mark.parametrize(
    "shape", [PatchShape(1, 1), PatchShape(7, 1), PatchShape(2, 3)]
)
def test_validation_and_parsing_match_python_reference(spark, shape, labeled):
    lines = generate_lines(shape.size)
    parsed_rows = (
        records.parse_lines(create_lines_df(spark, lines), shape, labeled)
        .orderBy("line_no")
        .collect()
    )
    assert [row.reason for row in parsed_rows] == [
        reference_defect(line, shape.size, labeled) for line in lines
    ]
    assert len({row.reason for row in parsed_rows}) == (5 if labeled else 4)
    for row, line in zip(parsed_rows, lines):
        if row.reason:
            assert (row.line, row.voxels) == (line, None)
        else:
            np.testing.assert_array_equal(
                row.voxels, [float(field) for field in line.split(",")[: shape.size]]
            )
            assert not labeled or repr(row.label) == repr(
                abs(float(line.split(",")[shape.size]))
            )


@given(
    st.lists(
        st.lists(
            st.from_regex(NUMBER_PATTERN, fullmatch=True)
            | st.sampled_from(VALID_NUMBERS),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_parse_csv_numbers_matches_python_float_on_valid_input(lines):
    csv_lines = pa.array(["not read", *(",".join(fields) for fields in lines)]).slice(1)
    np.testing.assert_array_equal(
        parse_csv_numbers(csv_lines),
        [float(field) for fields in lines for field in fields],
    )


def test_split_drops_only_trailing_empty_fields(spark):
    split_df = records.split_lines(
        create_lines_df(spark, ["30,40,1,,", "30,,1", ",a, B ", ",,,", "", '"x,y"'])
    )
    assert collect_sorted(split_df, "line_no", "n_fields", "fields") == [
        (0, 3, ["30", "40", "1"]),
        (1, 3, ["30", "", "1"]),
        (2, 3, ["", "a", " B "]),
        (3, 0, []),
        (4, 1, [""]),
        (5, 2, ['"x', 'y"']),
    ]


def test_very_long_lines_are_parsed_without_truncation(spark):
    fields = ["0", "12.5", " 7", "300"] * 50_000
    parsed_df = records.parse_numeric(
        create_lines_df(spark, [",".join(fields), ",".join([*fields, "x"])])
    )
    assert collect_sorted(parsed_df, "line_no", "numbers") == [
        (0, [float(field) for field in fields])
    ]


@pytest.mark.parametrize("bad", ["30,,1", "30,40,?", "v0,v1,label", ""])
def test_strict_parsing_fails_on_invalid_field(spark, bad):
    with pytest.raises(SparkRuntimeException, match="not a line of numbers"):
        records.parse_numeric(
            create_lines_df(spark, ["1,2", bad]), strict=True
        ).collect()


def test_dense_features_accept_any_length_and_label(spark):
    numeric_df = records.parse_numeric(
        create_lines_df(spark, ["30,40,1,,", "5", "1,2,3,4,2", "7,NaN", "1,x"])
    )
    dense_df = features.dense_features(numeric_df)
    expected = [
        (0, 1.0, 2, [30.0, 40.0]),
        (2, 2.0, 4, [1.0, 2.0, 3.0, 4.0]),
        (3, NAN, 1, [7.0]),
    ]
    assert repr(
        collect_sorted(dense_df, "line_no", "label", "n_features", "features")
    ) == repr(expected)


def test_invalid_lines_are_counted_and_first_is_reported(spark):
    validated_df = records.validate_lines(
        create_lines_df(spark, ["1,0", "1,1", " ", "1", "x,1", "1,2", "1,2"]),
        PatchShape(1, 1),
    )
    assert collect_sorted(records.count_defects(validated_df)) == [
        ("a.csv", 7, 2, 1, 1, 1, 2, 2)
    ]
    assert collect_sorted(records.count_labels(validated_df)) == [("a.csv", 1, 1, 5)]
    with pytest.raises(
        records.InvalidRecordError, match="line 2 of a.csv is no record: blank"
    ):
        records.require_no_rejected_lines(validated_df)


def test_lines_are_validated_once_and_parsed_only_when_needed(spark):
    valid_df = records.parse_valid_records(
        create_lines_df(spark, ["1,0"]).repartition(2), PatchShape(1, 1)
    )
    assert physical_plan(valid_df).count("bad_label") == 1
    assert physical_plan(valid_df).count("from_json") == 1
    assert "from_json" not in physical_plan(valid_df.select("label"))
