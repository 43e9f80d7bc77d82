"""Record jobs: validate files, load the typed record table, partition by class and write training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, split, when

from voxelgrove.functions.intensities import count_bright
from voxelgrove.functions.record_text import format_record, parse_numbers
from voxelgrove.operators.augmentation import augment_foreground
from voxelgrove.operators.records import (
    ACCEPTED,
    LINE_KEY,
    QUARANTINED,
    validate_lines,
    count_defects,
    count_labels,
    parse_with_quarantine,
    parse_valid_records,
)
from voxelgrove.operators.sampling import split_training_sets, with_class_name
from voxelgrove.runtime import write_and_read
from voxelgrove.settings import (
    BACKGROUND_FRACTION,
    FOREGROUND,
    SEED,
    STANDARD_PATCH,
    PatchShape,
)
from voxelgrove.sources.commits import ReloadableTable
from voxelgrove.sources.storage import Location, require_absent
from voxelgrove.sources.text import resolve_file_path, list_files, read_lines


def validate_files(
    spark: SparkSession, path: str, shape: PatchShape = STANDARD_PATCH
) -> DataFrame:
    """Return the line count per defect type and the first invalid line of each labeled record file."""
    return count_defects(
        read_lines(spark, path, lambda lines: validate_lines(lines, shape).drop("line"))
    )


class RecordTable:
    """A table of parsed records and quarantined lines. Every loaded line is in exactly one of the two.

    Files are keyed by `file_path`, so files with the same name from different sources do not overwrite each other.
    """

    def __init__(
        self, spark: SparkSession, path: str, shape: PatchShape = STANDARD_PATCH
    ):
        self._spark = spark
        self._shape = shape
        file_schema = "file_path string, file_name string"
        self._table = ReloadableTable(
            spark,
            path,
            unit="file_path",
            schema=(
                f"{file_schema}, line_no bigint, scan_id bigint, voxels array<double>, label double, "
                "line string, reason string, outcome string"
            ),
            summary_schema=f"{file_schema}, n_background bigint, n_foreground bigint, n_rejected bigint",
            partition_by="outcome",
        )

    def load_files(self, path: str) -> None:
        """Load a folder, file or glob. A previously loaded file is replaced, even if it is now empty."""
        lines = read_lines(self._spark, path).select(
            resolve_file_path(self._spark, path), "*"
        )
        self._load(lines, list_files(self._spark, path))

    def load(self, lines: DataFrame, source: str = "") -> None:
        """Load the lines of complete files, replacing any loaded files with the same name and `source`."""
        lines = lines.withColumn("file_path", concat_ws("/", lit(source), "file_name"))
        self._load(lines, lines.limit(0))

    def records(self) -> DataFrame:
        """Return the valid lines, parsed into `voxels` and `label`."""
        return self._part(ACCEPTED).select(
            "file_path", *LINE_KEY, "scan_id", "voxels", "label"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines, with their raw text and rejection `reason`."""
        return self._part(QUARANTINED).select("file_path", *LINE_KEY, "line", "reason")

    def files(self) -> DataFrame:
        """Return the background, foreground and rejected line counts of each loaded file."""
        return self._table.summary()

    def _load(self, lines: DataFrame, file_listing: DataFrame) -> None:
        def summarize(written: DataFrame) -> DataFrame:
            return count_labels(
                written.unionByName(file_listing, allowMissingColumns=True),
                ["file_path", "file_name"],
            )

        self._table.load(parse_with_quarantine(lines, self._shape), summarize)

    def _part(self, outcome: str) -> DataFrame:
        return self._table.read().filter(col("outcome") == outcome)


def write_partitioned_by_class(records: DataFrame, path: str) -> DataFrame:
    """Write records partitioned by `class_name` (background or foreground) and read them back."""
    return write_and_read(with_class_name(records), path, ["class_name"])


def write_training_sets(
    lines: DataFrame,
    path: str,
    shape: PatchShape = STANDARD_PATCH,
    background_fraction: float = BACKGROUND_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write one `split_no=<n>` partition of record files per model, with the foreground augmented.

    The last split's background is undersampled. Variants are built by permuting a line's text fields, which
    preserves the original number formatting. Returns one row per record written, with its bright voxel count.
    """
    require_absent([Location(lines.sparkSession, path)])
    splits = split_training_sets(
        parse_valid_records(lines, shape, as_text=True),
        LINE_KEY,
        background_fraction,
        seed=seed,
    )
    patches = splits.withColumns(
        {
            # Background is never augmented, so its text does not need to be split.
            "voxels": when(col("label") == FOREGROUND, split("voxels", ",")).otherwise(
                array("voxels")
            ),
            "n_bright": count_bright(parse_numbers(col("voxels"))),
        }
    )
    records = augment_foreground(patches, shape.width)
    output_lines = records.select(
        "split_no", format_record(col("voxels"), col("label"))
    )
    output_lines.write.partitionBy("split_no").text(path)
    return records.select(*LINE_KEY, "variant", "split_no", "label", "n_bright")
