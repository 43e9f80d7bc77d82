"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables. A stage processes the full output of the previous stage and preserves all input columns,
regardless of their names or null values. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.llm.corpus import read_corpus_table
from voxelgrove.llm.decontamination import drop_contaminated
from voxelgrove.llm.mixing import mix_sources
from voxelgrove.llm.queries import N_SHARDS, cycling_weights, training_labels
from voxelgrove.llm.sharding import assign_shards, build_uniform_tree, write_shards
from voxelgrove.llm.shuffles import checkpoint_step
from voxelgrove.llm.simhash import drop_near_duplicates
from voxelgrove.llm.toxicity import drop_toxic, fit_toxicity
from voxelgrove.session import start_session
from voxelgrove.sources.storage import Location, require_absent


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Null is treated as a separate source."""
    return mix_sources(docs, cycling_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `region`, `rack`, `shard` and `slot` columns. Each copy of a document gets its own slot."""
    return assign_shards(docs, build_uniform_tree(N_SHARDS))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the shards, which must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = start_session()
    require_absent([Location(spark, args.output)])
    write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
