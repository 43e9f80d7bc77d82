"""Model storage: one subdirectory per model, each readable as a table of tree nodes.

Three formats are supported: a model saved by `pyspark.ml`, which is what training writes;
a model saved by the older RDD-based MLlib API; and a plain Parquet table of nodes.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from voxelgrove.errors import ModelError
from voxelgrove.models.packing import ROOT_NODE
from voxelgrove.runtime import map_concurrently, union_all
from voxelgrove.settings import MODELS, PatchShape
from voxelgrove.sources.storage import Location, require_absent
from voxelgrove.sources.tables import SCHEMAS

# Written last, so its presence indicates that the model was saved completely.
_FIT_MARKER_FILE = "_FITTED.json"
_STAGING_DIR = "_unfinished"

TreeModel = RandomForestClassificationModel | GBTClassificationModel

_log = logging.getLogger(__name__)


class ModelStore:
    """Saves and loads models under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def require_unwritten(self, models: Sequence[str] = MODELS) -> None:
        require_absent(self.root / name for name in models)

    def save(
        self, name: str, model: TreeModel, fit_metadata: dict | None = None
    ) -> None:
        """Save a fitted model, then write a completion marker containing its fit metadata."""
        self.require_unwritten([name])
        model.save((self.root / name).path)
        self._write_receipt(name, fit_metadata or {})

    def receipt(self, name: str) -> dict | None:
        """Return a model's fit metadata, or None if its completion marker is missing or partially written."""
        marker_file = self.root / name / _FIT_MARKER_FILE
        try:
            return json.loads(marker_file.read_text()) if marker_file.exists() else None
        except json.JSONDecodeError:
            return None

    def set_aside(self, name: str) -> None:
        """Quarantine a partially written model so its name can be reused. Its files are kept for inspection."""
        if (self.root / name).exists():
            _log.warning(
                "%s was not saved in full and goes to %s",
                name,
                (self.root / _STAGING_DIR).path,
            )
            (self.root / name).move_to(
                self.root / _STAGING_DIR / f"{name}-{uuid.uuid4().hex}"
            )

    def save_nodes(
        self, nodes: DataFrame, shape: PatchShape, models: Sequence[str] = MODELS
    ) -> None:
        """Save each model's nodes as Parquet, recording its tree count and the feature count of `shape`."""
        self.require_unwritten(models)
        tree_counts = _tree_counts(nodes.filter(col("model").isin(*models)))

        def write_model(name: str) -> None:
            nodes.filter(col("model") == name).write.parquet((self.root / name).path)
            self._write_receipt(
                name,
                {"n_trees": tree_counts.get(name, (0, 0))[0], "n_features": shape.size},
            )

        map_concurrently(self.spark, write_model, models)

    def load(
        self, models: Sequence[str] = MODELS, shape: PatchShape | None = None
    ) -> DataFrame:
        """Load the nodes of `models`. Raise if a model is missing, lacks trees or was fitted on a different `shape`.

        External node tables have no fit metadata, so missing trees are only detected by gaps in the tree numbers.
        """
        missing = [name for name in models if not (self.root / name).names()]
        if missing:
            raise FileNotFoundError(
                f"{self.root.path} has no model {', '.join(missing)}"
            )
        tables, declared_counts = zip(*(self._open(name, shape) for name in models))
        nodes = union_all(tables)
        tree_counts = _tree_counts(nodes)
        for name, n_declared in zip(models, declared_counts):
            n_found, n_inferred = tree_counts.get(name, (0, 1))
            if n_found != (n_expected := n_declared or n_inferred):
                raise ModelError(f"{name} has {n_found} of its {n_expected} trees")
        return nodes

    def describe(self, models: Sequence[str] = MODELS) -> DataFrame:
        """Return each model's tree, node and split feature counts, plus `n_train` if its fit metadata has it."""
        n_train = (
            when(col("model") == name, (self.receipt(name) or {}).get("n_train"))
            for name in models
        )
        aggregates = (
            count_if(col("node_no") == ROOT_NODE).alias("n_trees"),
            count("*").alias("n_nodes"),
            count_distinct("feature").alias("n_features_used"),
        )
        summary = self.load(models).groupBy("model").agg(*aggregates)
        return summary.withColumn("n_train", coalesce(*n_train).cast("bigint"))

    def _write_receipt(self, name: str, fit_metadata: dict) -> None:
        (self.root / name / _FIT_MARKER_FILE).write_text(
            json.dumps(fit_metadata, indent=2)
        )

    def _open(
        self, name: str, shape: PatchShape | None
    ) -> tuple[DataFrame, int | None]:
        """Return a model's nodes and the tree count declared in its metadata."""
        try:
            nodes, n_trees, n_features = self._read(name)
        except (AnalysisException, KeyError, json.JSONDecodeError) as exc:
            raise ModelError(f"{name} was not saved in full: {exc}") from exc
        if shape and n_features not in (None, shape.size):
            raise ModelError(
                f"{name} was fitted on {n_features} voxels, not {shape.size}"
            )
        return nodes.select(lit(name).alias("model"), "*"), n_trees

    def _read(self, name: str) -> tuple[DataFrame, int | None, int | None]:
        model_dir = self.root / name
        metadata_dir = model_dir / "metadata"
        if not metadata_dir.exists():
            nodes = (
                self.spark.read.schema(SCHEMAS["model_nodes"])
                .parquet(model_dir.path)
                .drop("model")
            )
            fit_metadata = self.receipt(name) or {}
            return nodes, fit_metadata.get("n_trees"), fit_metadata.get("n_features")
        metadata = json.loads(
            "".join(
                (metadata_dir / part_file).read_text()
                for part_file in metadata_dir.names()
            )
        )
        if metadata["class"].startswith("org.apache.spark.mllib."):
            weights = metadata["metadata"]["treeWeights"]
            return self._rdd_api_nodes(model_dir, weights), len(weights), None
        return (
            self._dataframe_api_nodes(model_dir),
            metadata["numTrees"],
            metadata["numFeatures"],
        )

    def _dataframe_api_nodes(self, model_dir: Location) -> DataFrame:
        weights = self.spark.read.parquet((model_dir / "treesMetadata").path).toDF(
            "treeID", "params", "weight"
        )
        nodes = self.spark.read.parquet((model_dir / "data").path).select(
            "treeID", "nodeData.*"
        )
        return nodes.join(weights, "treeID").selectExpr(
            "bigint(treeID) AS tree_no",
            "id + 1L AS node_no",
            "weight AS tree_weight",
            "prediction",
            "if(leftChild < 0, NULL, split.featureIndex) AS feature",
            "if(leftChild < 0, NULL, split.leftCategoriesOrThreshold[0]) AS threshold",
            "if(leftChild < 0, NULL, leftChild + 1L) AS left_no",
            "if(leftChild < 0, NULL, rightChild + 1L) AS right_no",
            "if(leftChild < 0, NULL, gain) AS gain",
        )

    def _rdd_api_nodes(self, model_dir: Location, weights: list[float]) -> DataFrame:
        nodes = self.spark.read.parquet((model_dir / "data").path)
        return nodes.withColumn(
            "weights", lit([float(weight) for weight in weights])
        ).selectExpr(
            "bigint(treeId) AS tree_no",
            "bigint(nodeId) AS node_no",
            "weights[treeId] AS tree_weight",
            "predict.predict AS prediction",
            "if(isLeaf, NULL, split.feature) AS feature",
            "if(isLeaf, NULL, split.threshold) AS threshold",
            "if(isLeaf, NULL, bigint(leftNodeId)) AS left_no",
            "if(isLeaf, NULL, bigint(rightNodeId)) AS right_no",
            "if(isLeaf, NULL, infoGain) AS gain",
        )


def _tree_counts(nodes: DataFrame) -> dict[str, tuple[int, int]]:
    """Return each model's actual tree count and the count implied by its highest tree number."""
    roots = nodes.filter(col("node_no") == ROOT_NODE).groupBy("model")
    return {
        row[0]: row[1:] for row in roots.agg(count("*"), F.max("tree_no") + 1).collect()
    }
