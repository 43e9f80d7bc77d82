"""Readers and writers for headerless text files, whose lines are identified only by position.

A file may also be stored using Spark's partition layout, as ordered part files in a directory named
`file_name=<escaped name>`. Such a directory is read as a single logical file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from voxelgrove.operators.numbering import (
    BLOCK_COLUMN,
    block_index_columns,
    number_rows_from_blocks,
    row_index_in_partition,
)
from voxelgrove.operators.records import LINE_KEY
from voxelgrove.runtime import (
    map_concurrently,
    repartition_by_keys,
    create_local_dataframe,
    materialize,
    broadcast_if_small,
    get_task_count,
)
from voxelgrove.sources.storage import Location, require_absent

# Caps a single task's output at about 700 MB of standard records.
MAX_LINES_PER_FILE = 250_000

_FILE_URI = "_file_uri"
_BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHARACTER = re.compile(r"([*?\[\]{}\\])")

# Spark's partition directory prefix, and its placeholder for an empty partition value.
_PARTITION_PREFIX = "file_name="
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Names that Spark cannot store, or would treat as a hidden file, a compressed file or a partition directory.
_UNSAFE_NAME_PATTERN = re.compile(
    rf"^([_.]|{_PARTITION_PREFIX}|$)|[/:]|\.(_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$",
    re.IGNORECASE,
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files that `read_lines` would read, including empty ones, as `(file_path, file_name, uris)`."""
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    uris_df = create_local_dataframe(spark, zip(uris), f"{_FILE_URI} string")
    grouped = uris_df.groupBy(
        _get_relative_file_name(_get_base_folder(Location(spark, path))).alias(
            "file_name"
        )
    )
    return grouped.agg(collect_list(_FILE_URI).alias("uris")).select(
        resolve_file_path(spark, path), "*"
    )


def resolve_file_path(spark: SparkSession, path: str) -> Column:
    """Return the fully qualified `file_path` of a `file_name` read from `path`, regardless of how it was matched."""
    root = Location(spark, path)
    fs_uri = root.qualified().removesuffix(root.absolute())
    return concat(lit(fs_uri + _get_base_folder(root)), "file_name").alias("file_path")


def read_lines(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    uris: Sequence[str] | None = None,
) -> DataFrame:
    """Read a directory, file or glob as `(file_name, line_no, line)`, with lines numbered from 0 per file.

    Large files are read in parallel blocks. A first pass counts the lines in each block without copying the text.
    If a step such as scoring shrinks the rows, pass it as `transform`: its result is materialized, so the text
    is read only once. It must return one row per line and pass through the columns it does not use. `uris`, from
    `list_files`, restricts the read to those files.
    """
    paths = (
        [path]
        if uris is None
        else [_GLOB_CHARACTER.sub(r"\\\1", unquote(uri)) for uri in uris]
    )
    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias(_FILE_URI),
        *block_index_columns(col("_metadata.file_block_start")),
        col("value").alias("line"),
    )
    indexed_df = (
        materialize(transform(lines_df))
        if transform
        else _freeze_input_splits(lines_df)
    )
    file_name = _get_relative_file_name(_get_base_folder(Location(spark, path)))
    # Part file numbers can exceed their zero-padded width, so sort by name length first.
    block_window = Window.partitionBy(file_name).orderBy(
        length(_FILE_URI), _FILE_URI, BLOCK_COLUMN
    )
    numbered_df = number_rows_from_blocks(
        indexed_df, [_FILE_URI], block_window, "line_no", file_name.alias("file_name")
    )
    return numbered_df.drop(_FILE_URI)


def _freeze_input_splits(lines_df: DataFrame) -> DataFrame:
    """Freeze the input splits, which Spark would otherwise recompute per query based on the available cores."""
    spark = lines_df.sparkSession
    binary_jdf = lines_df.withColumn("line", col("line").cast("binary"))._jdf
    frozen_df = DataFrame(
        spark._jsparkSession.createDataFrame(binary_jdf.rdd(), binary_jdf.schema()),
        spark,
    )
    return frozen_df.withColumn("line", col("line").cast("string"))


def get_entry_file_name(entry: str) -> str:
    """Return the logical file name for a directory entry, which is a plain file or a partition directory."""
    if not entry.startswith(_PARTITION_PREFIX):
        return entry
    escaped = entry.removeprefix(_PARTITION_PREFIX)
    return "" if escaped == _DEFAULT_PARTITION_NAME else unquote(escaped)


def _get_base_folder(root: Location) -> str:
    """Return the deepest directory containing everything the path can match, with a trailing slash."""
    absolute_path = root.absolute()
    literal_prefix = _GLOB_CHARACTER.split(absolute_path)[0]
    if literal_prefix != absolute_path or root.is_file():
        return literal_prefix[: literal_prefix.rindex("/") + 1]
    return f"{absolute_path.rstrip('/')}/"


def _get_relative_file_name(base_dir: str) -> Column:
    """Return a row's logical file name: its path relative to `base_dir`, or its partition directory's value."""
    abs_path = _percent_decode(regexp_replace(_FILE_URI, r"^[^:/]+:(//[^/]*)?", ""))
    rel_path = substr(abs_path, lit(len(base_dir) + 1))
    pattern = rf"^{_PARTITION_PREFIX}(?:{_DEFAULT_PARTITION_NAME}|([^/]*))/"
    return when(
        rel_path.rlike(pattern), _percent_decode(regexp_extract(rel_path, pattern, 1))
    ).otherwise(rel_path)


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path without converting `+` to a space."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def write_named_files(
    lines_df: DataFrame, output_dir: str, max_lines: int = MAX_LINES_PER_FILE
) -> None:
    """Write `(file_name, line_no, line)` rows to a new directory, as one text file per name.

    Files exceeding `max_lines` are written by multiple tasks and remain partition directories. Files whose names
    could not be read back also keep that layout. The output is published only after all files are complete.
    """
    spark = lines_df.sparkSession
    target = Location(spark, output_dir)
    require_absent([target])
    large_files_df = broadcast_if_small(
        lines_df.groupBy("file_name").count().filter(col("count") > max_lines)
    )
    single_part_df = repartition_by_keys(
        lines_df.join(large_files_df, "file_name", "left_anti"), "file_name"
    )
    multipart_df = lines_df.join(
        large_files_df, "file_name", "left_semi"
    ).repartitionByRange(get_task_count(spark), *LINE_KEY)
    sorted_df = single_part_df.unionByName(multipart_df).sortWithinPartitions(*LINE_KEY)
    # Readers strip a byte order mark at the start of a part file, so prepend a second one to preserve the original.
    has_leading_bom = (row_index_in_partition() == 0) & col("line").startswith(
        _BYTE_ORDER_MARK
    )
    line = when(has_leading_bom, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(
        col("line")
    )

    with target.staging_folder() as staging_dir:
        parts_dir = staging_dir / "written"
        publish_dir = (staging_dir / "files").make_folder()
        sorted_df.select("file_name", line).write.partitionBy("file_name").text(
            parts_dir.path
        )

        def publish(entry: str) -> None:
            file_name = get_entry_file_name(entry)
            part_files = (parts_dir / entry).names()
            if len(part_files) > 1 or _UNSAFE_NAME_PATTERN.search(file_name):
                # Spark also ignores directories with the in-progress upload suffix, so escape it.
                (parts_dir / entry).move_to(
                    publish_dir / entry.replace("._COPYING_", "%2E_COPYING_")
                )
            else:
                (parts_dir / entry / part_files[0]).move_to(publish_dir / file_name)

        map_concurrently(spark, publish, parts_dir.names())
        publish_dir.move_to(target)


def write_ordered_parts(
    lines_df: DataFrame, sort_columns: Sequence[str], output_dir: str
) -> None:
    """Write the `line` column as part files that are globally sorted by `sort_columns` when read in name order."""
    lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).select("line").write.text(output_dir)


def write_single_file(
    lines_df: DataFrame, sort_columns: Sequence[str], output_dir: str, file_name: str
) -> None:
    """Write the `line` column, sorted by `sort_columns`, to a single file in a new directory.

    Range partitions are sorted and written in parallel. Only the final concatenation is sequential.
    """
    target = Location(lines_df.sparkSession, output_dir)
    require_absent([target])
    with target.staging_folder() as staging_dir:
        parts_dir = staging_dir / "written"
        publish_dir = staging_dir / "finished"
        write_ordered_parts(lines_df, sort_columns, parts_dir.path)
        part_files = sorted(parts_dir.names(), key=lambda part: (len(part), part))
        (parts_dir / file_name).concatenate([parts_dir / part for part in part_files])
        (parts_dir / file_name).move_to(publish_dir / file_name)
        publish_dir.move_to(target)
