"""Tests for order-preserving text file I/O and row numbering."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    create_df,
    read_output_lines,
    physical_plan,
    collect_sorted,
    session_settings,
    list_visible_files,
    write_files,
)
from voxelgrove.operators.numbering import number_rows, number_rows_within_group
from voxelgrove.runtime import get_scratch_root
from voxelgrove.sources.storage import Location
from voxelgrove.sources.text import (
    get_entry_file_name,
    list_files,
    read_lines,
    write_named_files,
    write_ordered_parts,
    write_single_file,
)

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "64",
}
LINES_SCHEMA = "file_name string, line_no bigint, line string"

# Synthetic files with edge-case names and contents.
FILES = {
    "a.csv": [f"first {number}" for number in range(3000)],
    "B redo 6.CSV": [f"\ufeff{number}" if number else "" for number in range(9000)],
    "c+d%20e=#.csv": ["", " ", ",,", '"quoted', "back\\slash", "ünï code"],
    "odd[1]{x}*?.csv": [""],
    "007": ["same", "same"],
}
NUMBERED_LINES = sorted(
    (name, line_no, line)
    for name, lines in FILES.items()
    for line_no, line in enumerate(lines)
)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    folder = write_files(tmp_path / "in put+", FILES)
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            collect_sorted(read_lines(spark, folder), "file_name", "line_no", "line")
            == NUMBERED_LINES
        )


def test_line_numbering_survives_split_size_change_without_shuffle_or_materialization(
    spark, tmp_path
):
    scratch_before = get_scratch_root(spark).names()
    with session_settings(spark, SMALL_PARTITION_CONF):
        lines = read_lines(spark, write_files(tmp_path, FILES))
    assert collect_sorted(lines, "file_name", "line_no", "line") == NUMBERED_LINES
    assert collect_sorted(lines.filter("line = 'first 2500'"), "line_no") == [(2500,)]
    assert get_scratch_root(
        spark
    ).names() == scratch_before and "hashpartitioning" not in physical_plan(lines)


def test_files_can_be_selected_by_name(spark, tmp_path):
    names = ["odd[1]{x}*?.csv", "c+d%20e=#.csv"]
    uris_by_name = dict(
        collect_sorted(
            list_files(spark, write_files(tmp_path, FILES | {"empty": []})),
            "file_name",
            "uris",
        )
    )
    assert set(uris_by_name) == {*FILES, "empty"}
    lines = read_lines(
        spark, str(tmp_path), uris=[uri for name in names for uri in uris_by_name[name]]
    )
    assert collect_sorted(lines, "file_name", "line_no", "line") == [
        row for row in NUMBERED_LINES if row[0] in names
    ]


def test_glob_matches_are_named_by_relative_path(spark, tmp_path):
    write_files(tmp_path, {"day1/part-0": ["a"], "day2/part-0": ["b", "c"]})
    expected = [
        ("day1/part-0", 0, "a"),
        ("day2/part-0", 0, "b"),
        ("day2/part-0", 1, "c"),
    ]
    assert (
        collect_sorted(
            read_lines(spark, f"{tmp_path}/day*"), "file_name", "line_no", "line"
        )
        == expected
    )
    assert collect_sorted(
        read_lines(spark, f"file://{tmp_path}/day1/part-0"), "file_name", "line"
    ) == [("part-0", "a")]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"1,0\r\n2,1\r\n3,0"))
    assert collect_sorted(read_lines(spark, str(tmp_path)), "line_no", "line") == [
        (0, "1,0"),
        (1, "2,1"),
        (2, "3,0"),
    ]


def test_named_files_contain_all_lines_in_order(spark, tmp_path):
    shuffled = [(name, 5 * line_no - 7, line) for name, line_no, line in NUMBERED_LINES]
    random.Random(1).shuffle(shuffled)
    write_named_files(create_df(spark, shuffled, LINES_SCHEMA), str(tmp_path / "out"))
    written = {
        path.name: path.read_bytes().decode().split("\n")[:-1]
        for path in list_visible_files(tmp_path / "out")
    }
    assert written == FILES
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    with pytest.raises(FileExistsError):
        write_named_files(
            create_df(spark, shuffled, LINES_SCHEMA), str(tmp_path / "out")
        )


def test_unsafe_file_names_round_trip(spark, tmp_path):
    names = [
        "a.csv",
        "_hidden",
        ".dot",
        "a._COPYING_",
        "../outside",
        "plain.gz",
        "",
        "12:30 a+b%41",
        "file_name=x",
    ]
    lines = sorted(
        (name, line_no, f"{name}{line_no}") for name in names for line_no in range(2)
    )
    write_named_files(create_df(spark, lines, LINES_SCHEMA), str(tmp_path / "out"))
    assert (
        collect_sorted(
            read_lines(spark, str(tmp_path / "out")), "file_name", "line_no", "line"
        )
        == lines
    )
    assert sorted(
        get_entry_file_name(path.name) for path in list_visible_files(tmp_path / "out")
    ) == sorted(names)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_large_file_is_written_in_parts_and_read_as_one(spark, tmp_path):
    write_named_files(
        create_df(spark, NUMBERED_LINES, LINES_SCHEMA),
        str(tmp_path / "out"),
        max_lines=3000,
    )
    assert len(list_visible_files(tmp_path / "out" / "file_name=B redo 6.CSV")) >= 8
    assert (tmp_path / "out" / "a.csv").is_file()
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            collect_sorted(
                read_lines(spark, str(tmp_path / "out")), "file_name", "line_no", "line"
            )
            == NUMBERED_LINES
        )


def test_part_files_are_globally_sorted(spark, tmp_path):
    lines = spark.range(5000).select(
        (-col("id")).alias("key"), col("id").cast("string").alias("line")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_ordered_parts(lines, ["key"], str(tmp_path / "out"))
        write_single_file(lines, ["key"], str(tmp_path / "joined"), "all.txt")
    assert len(list_visible_files(tmp_path / "out")) > 1
    assert read_output_lines(tmp_path / "out") == [
        str(number) for number in reversed(range(5000))
    ]
    assert [path.name for path in list_visible_files(tmp_path / "joined")] == [
        "all.txt"
    ]
    assert read_output_lines(tmp_path / "joined") == read_output_lines(tmp_path / "out")


def test_concatenate_uses_native_concat_when_supported(spark, tmp_path):
    folder = Location(spark, write_files(tmp_path, {"one": ["1"], "two": ["2", "3"]}))
    target = folder / "whole"
    target._fs = target._fs.getRawFileSystem()
    assert target._fs.hasPathCapability(target._path, "fs.capability.paths.concat")
    target.concatenate([folder / "one", folder / "two"])
    assert (tmp_path / "whole").read_text() == "1\n2\n3\n"


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_rows_are_numbered_by_code_point_without_gaps(spark, coalesce):
    rng = random.Random(2)
    names = ["hot"] * 5 + ["Zebra", "a b", "a", "é", "\uffff", "😀"]
    keys = list(
        {(rng.choice(names), rng.randrange(-(2**40), 2**40)) for _ in range(4000)}
    )
    df = create_df(spark, keys, "name string, line_no bigint").repartition(7)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    ):
        global_df = number_rows(df, ["name", "line_no"], "at")
        per_group_df = number_rows_within_group(df, ["name"], ["line_no"], "at")
        assert collect_sorted(global_df) == [
            (*key, index) for index, key in enumerate(sorted(keys))
        ]
        assert collect_sorted(per_group_df, "name", "line_no", "at") == [
            (*key, index)
            for name in sorted(set(names))
            for index, key in enumerate(sorted(k for k in keys if k[0] == name))
        ]
    assert "Window" not in physical_plan(global_df) + physical_plan(per_group_df)
