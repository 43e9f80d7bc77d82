"""Corpus table schemas and loading, plus the document column helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOC_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which is expected to have at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def doc_key() -> Column:
    """Build the key for joining results back to their documents: the id and a hash of the text.

    The key is never null, sorts by id, and distinguishes different texts with duplicate or null ids.
    """
    return struct("doc_id", xxhash64(utf8_bytes())).cast(DOC_KEY_TYPE)


def pack_columns(
    df: DataFrame, *columns: Column | str, replacing: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` and nest the input columns in a `row` struct to avoid name collisions.

    Columns listed in `replacing` are dropped, since the operator adds its own versions.
    """
    return df.drop(*replacing).select(struct("*").alias("row"), *columns)


def unpack_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Expand the `row` struct back into the input columns and append `columns`."""
    return df.select("row.*", *columns)
