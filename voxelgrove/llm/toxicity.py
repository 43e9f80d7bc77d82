"""Document toxicity scoring using a bidirectional GRU with attention pooling.

The network is trained in NumPy on a size-limited sample of the labelled documents. The model is always under
5 MB and is broadcast. Each task then scores every overlapping window of its input texts, so toxic
passages are detected regardless of document length, and no text is shuffled.
"""

from __future__ import annotations

import io
import json
import warnings
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from voxelgrove.llm.corpus import utf8_bytes
from voxelgrove.llm.kernels.batches import chunk_by_size, value_lengths
from voxelgrove.llm.kernels.gru import Weights
from voxelgrove.llm.kernels.window_classifier import (
    NetworkSettings,
    train_classifier,
    score_texts,
)
from voxelgrove.llm.shuffles import checkpoint_to_scratch
from voxelgrove.runtime import create_local_dataframe, materialize_summary, union_all

THRESHOLD = 0.7

_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of texts and total bytes in the training sample."""

    texts_per_label: int = 4000
    bytes_per_label: int = 12 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. If `weights` is None, the model is untrained and scores every text 0."""

    weights: Weights | None
    settings: NetworkSettings

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the maximum toxicity over each text's windows, from 0 to 1. Null or wordless text scores 0."""
        if self.weights is None:
            return lit(0.0)
        weights = spark.sparkContext.broadcast(self.weights)
        settings = self.settings

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_size(value_lengths(texts), _BYTES_PER_BATCH)
            scores = [
                score_texts(weights.value, texts[chunk], settings) for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(utf8_bytes(text_column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder for reuse on other corpora."""
        archive = io.BytesIO()
        np.savez(archive, **(self.weights or {}))
        row = (json.dumps(asdict(self.settings)), archive.getvalue())
        create_local_dataframe(
            spark, [row], "settings string, weights binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        row = spark.read.parquet(path).first()
        return cls(
            dict(np.load(io.BytesIO(row.weights))) or None,
            NetworkSettings(**json.loads(row.settings)),
        )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Sample distinct `(draw, toxic, bytes)` rows from all labelled documents by text hash, up to `limits`.

    Labels other than 0 and 1, and rows with a null id, are ignored. A text with both labels is treated as toxic.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select(
        "doc_id", xxhash64(utf8_bytes()).alias("draw"), utf8_bytes().alias("bytes")
    )
    sizes = texts.select("doc_id", "draw", octet_length("bytes").alias("size"))
    by_text = sizes.join(valid_labels, "doc_id").groupBy("draw", "size")
    distinct = checkpoint_to_scratch(
        by_text.agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    eligible = distinct.filter(col("size").between(1, limits.bytes_per_label))

    by_label = (eligible.filter(col("toxic") == label) for label in (0, 1))
    candidates = union_all(
        label_df.orderBy("draw").limit(limits.texts_per_label) for label_df in by_label
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled = materialize_summary(
        candidates.withColumn("so_far", cumulative_bytes).filter(
            col("so_far") <= limits.bytes_per_label
        )
    )
    return (
        texts.join(broadcast(sampled), ["doc_id", "draw"])
        .select("draw", "toxic", "bytes")
        .distinct()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train the classifier on the texts in `docs` and the `(doc_id, toxic)` rows in `labels`.

    The model depends on the rows and the seed, not on partitioning. If the sample lacks either toxic or clean
    examples, as with empty input, a warning is issued and the model scores every text 0.
    """
    sample = sample_training_data(docs, labels, limits).toArrow().sort_by("draw")
    weights = train_classifier(
        sample["bytes"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )
    if weights is None:
        warnings.warn(
            "no toxicity model was fitted: both toxic and clean labelled texts are needed",
            stacklevel=2,
        )
    return ToxicityModel(weights, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the `score` and `predicted` columns, where `predicted` is 1 if `score >= threshold`.

    Only `text` is read, and rows are scored independently, so duplicate rows are kept and get the same score.
    """
    scored = docs.drop("score", "predicted").withColumn(
        "score", model.score(docs.sparkSession)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Rows with null or empty text are kept."""
    return docs.filter(model.score(docs.sparkSession) < threshold)
