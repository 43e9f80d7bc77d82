"""Readers and writers for job output: predictions, votes, reports and quarantined lines.

Writers never overwrite. Each raises `FileExistsError` if its output directory already exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from voxelgrove.functions.pairs import format_pair, parse_pair_key
from voxelgrove.functions.rates import metric_columns
from voxelgrove.operators.metrics import confusion_cells
from voxelgrove.operators.records import filter_rejected
from voxelgrove.runtime import map_concurrently, union_all
from voxelgrove.settings import REPORTED_MODELS, VOTE, get_prediction_column
from voxelgrove.sources.storage import Location, require_absent
from voxelgrove.sources.text import read_lines, write_ordered_parts, write_single_file

# Subdirectories of the output path, in addition to one per model and one for the vote.
KEYED_VOTES = "MVL"
ACCURACY = "Accuracy"
CONFUSION = "CFMAT"
QUARANTINE = "quarantine"

LABEL_FILE = "labels.txt"


def report_order() -> Column:
    """Return the sort key that orders report rows by `model`: the three models, then the vote."""
    return array_position(lit(list(REPORTED_MODELS)), col("model"))


class ResultFolder:
    """Reads and writes job results under one output path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def require_unwritten(self, names: Iterable[str]) -> None:
        require_absent(self.root / name for name in names)

    def _new(self, name: str) -> str:
        self.require_unwritten([name])
        return (self.root / name).path

    def write_predictions(self, scored_df: DataFrame) -> None:
        """Write `(label,prediction)` lines for each model and the vote. Evaluates `scored_df` once per output."""
        self.require_unwritten(REPORTED_MODELS)

        def write(model: str) -> None:
            scored_df.select(
                format_pair(col("label"), col(get_prediction_column(model)))
            ).write.text(self._new(model))

        map_concurrently(self.spark, write, REPORTED_MODELS)

    def read_predictions(self) -> DataFrame:
        """Read the prediction lines as `(folder, line)`."""
        lines_by_model = {
            model: self.spark.read.text((self.root / model).path)
            for model in REPORTED_MODELS
        }
        return union_all(
            lines_df.select(lit(model).alias("folder"), col("value").alias("line"))
            for model, lines_df in lines_by_model.items()
        )

    def write_keyed_votes(self, votes_df: DataFrame) -> None:
        """Write `(row_id,vote)` lines."""
        votes_df.select(format_pair(col("row_id"), col("vote"))).write.text(
            self._new(KEYED_VOTES)
        )

    def read_keyed_votes(self) -> DataFrame:
        """Read the keyed votes as `(row_id, line)`."""
        lines_df = self.spark.read.text((self.root / KEYED_VOTES).path)
        return lines_df.select(
            parse_pair_key(col("value")).alias("row_id"), col("value").alias("line")
        )

    def write_label_file(
        self, votes_df: DataFrame, sort_columns: Sequence[str], single_file: bool = True
    ) -> None:
        """Write one `0` or `1` per vote, sorted by `sort_columns`, to a single file or part files ordered by name."""
        lines_df = votes_df.select(
            *sort_columns, col("vote").cast("int").cast("string").alias("line")
        )
        if single_file:
            write_single_file(lines_df, sort_columns, self._new(VOTE), LABEL_FILE)
        else:
            write_ordered_parts(lines_df, sort_columns, self._new(VOTE))

    def read_label_file(self) -> DataFrame:
        """Read the single label file as `(line_index, line)`."""
        lines_df = read_lines(self.spark, (self.root / VOTE / LABEL_FILE).path)
        return lines_df.select(col("line_no").alias("line_index"), "line")

    def write_accuracy(self, counts_df: DataFrame) -> None:
        """Compute each model's accuracy from its confusion counts and write it to a single CSV file."""
        self._write_report(
            counts_df.select("model", *metric_columns("n", "n_correct", "accuracy")),
            ACCURACY,
        )

    def read_accuracy(self) -> DataFrame:
        return self._read_report(
            ACCURACY, "model string, n bigint, n_correct bigint, accuracy double"
        )

    def write_confusion(self, counts_df: DataFrame) -> None:
        """Write each model's confusion matrix to a single CSV file, one row per cell."""
        self._write_report(confusion_cells(counts_df), CONFUSION, "label", "prediction")

    def read_confusion(self) -> DataFrame:
        return self._read_report(
            CONFUSION, "model string, label double, prediction double, n bigint"
        )

    def write_reports(self, counts_df: DataFrame) -> None:
        """Write the accuracy and confusion matrix reports. Evaluates `counts_df` once per report."""
        self.require_unwritten([ACCURACY, CONFUSION])
        map_concurrently(
            self.spark,
            lambda write: write(counts_df),
            [self.write_accuracy, self.write_confusion],
        )

    def _write_report(
        self, report_df: DataFrame, name: str, *sort_columns: str
    ) -> None:
        """Write a sorted CSV report. A single partition is safe because a report has at most 16 rows."""
        report_df.repartition(1).sortWithinPartitions(
            report_order(), *sort_columns
        ).write.csv(self._new(name), header=True)

    def _read_report(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.csv((self.root / name).path, schema=schema, header=True)

    def write_quarantine(self, validated_df: DataFrame, source: str) -> None:
        """Quarantine the rejected lines from the input `source`, with their positions and rejection reasons."""
        filter_rejected(validated_df).write.parquet(self._new(f"{QUARANTINE}/{source}"))

    def read_quarantine(self, source: str) -> DataFrame:
        return self.spark.read.parquet((self.root / QUARANTINE / source).path)
