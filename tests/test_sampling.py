"""Tests for splitting and undersampling records and writing the resulting datasets."""

from __future__ import annotations

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.comparison import get_data_dir
from tests.support import (
    NAN,
    SMALL_PATCH,
    create_df,
    read_output_lines,
    format_record_line,
    collect_sorted,
    generate_small_records,
)
from voxelgrove.operators import sampling
from voxelgrove.operators.records import parse_valid_records
from voxelgrove.plans.record_sets import write_partitioned_by_class, write_training_sets
from voxelgrove.queries import patches as patch_queries
from voxelgrove.queries import records as record_queries
from voxelgrove.sources.text import read_lines

KEY_COLUMNS = ["row_id"]


@pytest.fixture
def records(spark):
    label = (col("id") % 10 == 0).cast("double")
    return spark.range(30_000).select(
        (col("id") * 3 + 2**33).alias("row_id"), label.alias("label")
    )


def test_splits_are_complete_balanced_and_independent_of_label(records):
    sizes = Counter(
        collect_sorted(sampling.random_split(records, KEY_COLUMNS), "label", "split_no")
    )
    assert sum(sizes.values()) == 30_000 and len(sizes) == 6
    for (label, _), size in sizes.items():
        class_size = 3_000 if label else 27_000
        assert abs(size - class_size / 3) <= 2.5 * sqrt(class_size)


def test_split_sizes_are_proportional_to_weights(records):
    sizes = Counter(
        split_no
        for (split_no,) in collect_sorted(
            sampling.random_split(records, KEY_COLUMNS, [3, 0, 1]), "split_no"
        )
    )
    assert set(sizes) == {0, 2} and abs(sizes[2] - 7_500) < 400


def test_sampling_depends_only_on_key_and_seed(records):
    shuffled_df = records.orderBy(desc("row_id")).repartition(13)
    for sample in (sampling.random_split, sampling.undersample_background):
        assert (
            collect_sorted(sample(records, KEY_COLUMNS))
            == collect_sorted(sample(shuffled_df, KEY_COLUMNS))
            != collect_sorted(sample(records, KEY_COLUMNS, seed=12))
        )


def test_undersampling_is_independent_of_split_assignment(records):
    sizes = Counter(
        collect_sorted(
            sampling.split_training_sets(records, KEY_COLUMNS, 0.125),
            "label",
            "split_no",
        )
    )
    assert sum(size for (label, _), size in sizes.items() if label) == 3_000
    assert abs(sizes[0.0, 1] - 9_000) <= 2.5 * sqrt(27_000)
    assert abs(sizes[0.0, 2] - 27_000 / 24) <= sqrt(27_000)


def test_undersampling_drops_invalid_labels(spark):
    labeled_df = create_df(
        spark,
        enumerate([0.0, 0.0, 1.0, 2.0, None, NAN, -1.0]),
        "row_id bigint, label double",
    )
    assert collect_sorted(
        sampling.undersample_background(labeled_df, KEY_COLUMNS, 1.0)
    ) == [(0, 0.0), (1, 0.0), (2, 1.0)]
    assert collect_sorted(
        sampling.undersample_background(labeled_df, KEY_COLUMNS, 0.0)
    ) == [(2, 1.0)]


def test_rejects_invalid_weights_and_fractions(records):
    for weights in ([], [0, 0], [1, -1, 1]):
        with pytest.raises(ValueError):
            sampling.random_split(records, KEY_COLUMNS, weights)
    with pytest.raises(ValueError):
        sampling.undersample_background(records, KEY_COLUMNS, 1.5)


def test_union_sources_keeps_duplicates(spark):
    duplicates_df = create_df(spark, [(1,), (1,)], "x int")
    assert collect_sorted(
        sampling.union_sources({"a": duplicates_df, "b": duplicates_df})
    ) == [("a", 1), ("a", 1), ("b", 1), ("b", 1)]


def test_class_partitions_can_be_read_independently(spark, tmp_path):
    labeled_df = create_df(
        spark, enumerate([0.0, 1.0, 1.0, 2.0, None, NAN]), "row_id bigint, label double"
    )
    written_df = write_partitioned_by_class(labeled_df, str(tmp_path / "sets"))
    assert collect_sorted(written_df, "row_id", "class_name") == [
        (0, "background"),
        (1, "foreground"),
        (2, "foreground"),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "sets/class_name=foreground")), "row_id"
    ) == [(1,), (2,)]


def test_written_training_sets_match_manifest(spark, tmp_path):
    synthetic_records = [
        *generate_small_records(300, seed=1),
        (["NaN", " 30.5", "+99", "1e999", *[0] * 23], 1),
    ]
    lines = [
        format_record_line(voxels, label) for voxels, label in synthetic_records
    ] + ["", "1,2,3"]
    lines_df = create_df(
        spark,
        [("a.csv", line_no, None, line) for line_no, line in enumerate(lines)],
        "train_lines",
    )
    manifest = write_training_sets(
        lines_df, str(tmp_path / "sets"), SMALL_PATCH
    ).collect()

    variant_counts = Counter((row.line_no, row.split_no) for row in manifest)
    assert len({line_no for line_no, _ in variant_counts}) == len(variant_counts)
    assert all(
        count == (8 if synthetic_records[line_no][1] else 1)
        for (line_no, _), count in variant_counts.items()
    )
    assert sum(row.label for row in manifest) == 8 * sum(
        label for _, label in synthetic_records
    )
    for split_no in range(3):
        expected = []
        for row in (row for row in manifest if row.split_no == split_no):
            voxels, label = synthetic_records[row.line_no]
            assert row.n_bright == sum(float(value) > 20 for value in voxels)
            patch = np.array(voxels, str).reshape(3, 3, 3)
            patch = patch[:, ::-1] if row.variant.startswith("mirror") else patch
            n_rotations = int(row.variant.partition("rot")[2] or 0) // 90
            expected.append(
                format_record_line(np.rot90(patch, -n_rotations, (1, 2)).ravel(), label)
            )
        split_dir = tmp_path / "sets" / f"split_no={split_no}"
        assert sorted(read_output_lines(split_dir)) == sorted(expected)
        assert parse_valid_records(
            read_lines(spark, str(split_dir)), SMALL_PATCH
        ).count() == len(expected)


def test_patch_table_samples_have_expected_sizes(spark):
    data_dir = get_data_dir("sf0.1")
    split_rows = patch_queries.random_split(spark, data_dir).collect()
    assert (
        len({row.row_id for row in split_rows})
        == spark.read.parquet(f"{data_dir}/patches.parquet").count()
    )
    for size in Counter(row.split_no for row in split_rows).values():
        assert abs(size - len(split_rows) / 3) <= 2.5 * sqrt(len(split_rows))
    label_counts = Counter(row.label for row in split_rows)
    sampled_counts = Counter(
        label
        for (label,) in collect_sorted(
            patch_queries.undersample_background(spark, data_dir), "label"
        )
    )
    assert set(sampled_counts) == {0, 1} and sampled_counts[1] == label_counts[1]
    assert (
        abs(sampled_counts[0] - label_counts[0] / 8) <= 1.7 * sqrt(label_counts[0]) + 1
    )


def test_prepared_training_sets_have_expected_sizes(spark):
    data_dir = get_data_dir("sf0.01")
    label_counts = dict(
        collect_sorted(
            record_queries.class_balance(spark, data_dir).filter("source = 'train'"),
            "label",
            "n",
        )
    )
    sizes = Counter(
        collect_sorted(
            record_queries.prepare_training_sets(spark, data_dir), "label", "split_no"
        )
    )
    assert sum(sizes[1, split_no] for split_no in range(3)) == 8 * label_counts[1]
    assert all(
        abs(sizes[1, split_no] / 8 - label_counts[1] / 3) <= 2.5 * sqrt(label_counts[1])
        for split_no in range(3)
    )
    assert all(
        abs(sizes[0, split_no] - label_counts[0] / 3) <= 2.5 * sqrt(label_counts[0])
        for split_no in range(2)
    )
    assert abs(sizes[0, 2] - label_counts[0] / 24) <= sqrt(label_counts[0]) + 2
