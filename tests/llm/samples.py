"""Helpers for building and checking small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, physical_plan
from voxelgrove.llm.corpus import SCHEMAS

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = "row key bytes digest block draw size rank count root host wrapper stratum fingerprint rows a.b".split()


def words(rng: random.Random, count: int, vocab_size: int = 2000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocab_size: int = 2000) -> str:
    return " ".join(words(rng, count, vocab_size))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` tuples, optionally followed by `source` and `lang`."""
    padded = ((*row, None, None)[:4] for row in rows)
    records = [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text, source, lang in padded
    ]
    return create_df(spark, records, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_keeps_clashing_columns(df: DataFrame) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        tuple(CLASHING_COLUMNS)
    }


def assert_native_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
