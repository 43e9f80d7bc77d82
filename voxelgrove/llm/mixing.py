"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum of expected copy counts assigns each document an interval. The intervals are
shifted by one random offset, and a document is emitted once for each integer in its interval. Every document,
and every run of documents, therefore gets its expected count rounded up or down. Documents are ordered by size,
which keeps a source's word count within one document of its target. All steps are DataFrame operations.

Null text counts as zero words, and a null source is treated as a regular source. Duplicate rows are separate
documents. Rows with equal or null IDs are ordered arbitrarily; otherwise the result is deterministic
for the same rows and settings. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnan,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from voxelgrove.functions.draws import uniform_draw
from voxelgrove.llm.corpus import pack_columns, unpack_columns
from voxelgrove.llm.shuffles import (
    MAX_TIES,
    checkpoint_to_scratch,
    with_random_draws,
    with_prefix_sums,
)
from voxelgrove.operators.joins import salted_join
from voxelgrove.runtime import MAX_BROADCAST_ROWS

MIX_COLUMNS = ("source_size", "target", "copies")

# Sum expected counts as decimals so the result does not depend on aggregation order.
_EXACT = "decimal(28, 12)"
# Number of prefix-sum blocks for each (source, size) group.
_BLOCKS = 1024


@dataclass(frozen=True)
class MixSettings:
    """The mix targets `volume` times the corpus word count, with each source capped at `max_epochs` epochs.

    Rows whose ID occurs more than `max_ties` times are spread across the sampling order to avoid task skew.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0
    max_ties: int = MAX_TIES

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("the volume and the number of epochs must not be negative")


def word_count(name: str = "text") -> Column:
    """Count the words in a column, delimited by ASCII whitespace."""
    return coalesce(regexp_count(name, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def _stratum() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def compute_source_targets(
    sized_docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute `(source, source_size, target)` in words per source, from `(source, size)` and `(source, weight)` rows.

    The word budget is allocated by weight. Any excess over a source's cap is redistributed to the others, until
    none exceeds its cap or all are capped. A source without a positive weight gets a target of 0, and multiple
    weights for the same source are summed.
    """
    source_sizes = sized_docs.groupBy(_stratum()).agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_stratum()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint_to_scratch(
        source_sizes.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    )

    cap = col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        allocation = col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(allocation >= cap, cap)),
            F.sum(when(allocation < cap, col("weight"))),
        ).first()
        next_words_per_weight = (
            (settings.volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "stratum.source", "source_size", least(allocation, cap).alias("target")
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    sized_docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add `source_size`, `target` and the number of `copies` to rows that have `doc_id`, `source` and `size`.

    Other columns are preserved unless they share a name with a new column. `sized_docs` is scanned several
    times, so consider caching or checkpointing it first.
    """
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(_EXACT)
    offset = uniform_draw(["source"], "mix offset", settings.seed).cast(_EXACT) % 1
    sources = compute_source_targets(sized_docs, weights, settings).select(
        _stratum(),
        "source_size",
        "target",
        sampling_rate.alias("expected"),
        offset.alias("offset"),
    )

    rows = pack_columns(
        sized_docs,
        "doc_id",
        _stratum(),
        coalesce("size", lit(0)).alias("size"),
        replacing=MIX_COLUMNS,
    )
    rows = with_random_draws(
        rows, col("doc_id"), "mix order", settings.seed, settings.max_ties
    )
    rows = rows.withColumn("block", floor(col("draw") * _BLOCKS))
    if sources.count() <= MAX_BROADCAST_ROWS:
        rows = rows.join(broadcast(sources), "stratum")
    else:
        rows = salted_join(rows, sources, ["stratum"], spread_by=["draw", "size"])
    prefix_sums = with_prefix_sums(
        rows, ["stratum", "size", "block"], ["draw", "doc_id"], ["expected"]
    )

    start = col("expected_before") + col("offset")
    n_copies = floor(start + col("expected")) - floor(start)
    return unpack_columns(
        prefix_sums, "source_size", "target", n_copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample `docs` to the source weights, emitting each row once per planned copy with all its columns."""
    sized_docs = checkpoint_to_scratch(
        docs.select(
            struct("*").alias("document"),
            "doc_id",
            "source",
            word_count().alias("size"),
        )
    )
    plan = plan_mix(sized_docs, weights, settings)
    return plan.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )
