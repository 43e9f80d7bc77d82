"""Extract the main text of web pages using wrapper induction over all pages of each host.

Each task aligns its input pages into one partial wrapper per host. Wrappers can be aligned just like pages,
so the partial wrappers are merged in two stages: first by salted host bucket, then by host. Wrapper size is
bounded, and pages are never grouped by host. Each page is then parsed with its host's wrapper, which
separates boilerplate and link lists from the slots that contain the article.

Null HTML is treated as empty, and malformed markup is repaired as in a browser. If the host has no wrapper,
or the URL is null or has no host, the page serves as its own wrapper. Every row is processed, including
duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)

from voxelgrove.llm.corpus import pack_columns, unpack_columns, utf8_bytes
from voxelgrove.llm.kernels.articles import extract_article_blocks
from voxelgrove.llm.kernels.batches import split_batches
from voxelgrove.llm.kernels.markup import Node, parse_page
from voxelgrove.llm.kernels.wrappers import from_json, infer_wrapper, to_json
from voxelgrove.llm.shuffles import skew_join, checkpoint_to_scratch
from voxelgrove.runtime import repartition_by_keys

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_BATCH = 16 << 20
_BUCKETS_PER_HOST = 1024
_WRAPPERS_PER_BATCH = 128
_WRAPPER_CACHE_SIZE = 128
_WRAPPERS_SCHEMA = "host string, wrapper string"


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return coalesce(lower(host), lit("")).alias("host")


def _infer_host_wrappers(
    samples: Iterable[tuple[str, Node]],
) -> Iterator[pa.RecordBatch]:
    """Infer one wrapper for each group of consecutive samples with the same host."""
    host_groups = groupby(samples, itemgetter(0))
    rows = (
        {"host": host, "wrapper": to_json(infer_wrapper(tree for _, tree in group))}
        for host, group in host_groups
    )
    while chunk := list(islice(rows, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one `(host, wrapper)` row per host in `url`, inferred from the `html` of all its pages.

    The result can be saved and reused for later crawls. Use `kernels.wrappers.describe` to inspect a wrapper.
    """

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _BYTES_PER_BATCH):
            distinct_pages = sorted(
                set(zip(batch["host"].to_pylist(), batch["html"].to_pylist()))
            )
            yield from _infer_host_wrappers(
                (host, parse_page(html.decode(errors="replace")))
                for host, html in distinct_pages
            )

    def align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["host"], batch["wrapper"])
        )
        yield from _infer_host_wrappers(
            (host.as_py(), from_json(wrapper.as_py())) for host, wrapper in rows
        )

    pages_with_host = pages.select(
        _extract_host(), utf8_bytes("html").alias("html")
    ).filter(col("host") != "")
    wrappers = pages_with_host.mapInArrow(align_pages, _WRAPPERS_SCHEMA)
    for keys in (["host", xxhash64("wrapper") % _BUCKETS_PER_HOST], ["host"]):
        wrappers = repartition_by_keys(wrappers, *keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = wrappers.mapInArrow(align_wrappers, _WRAPPERS_SCHEMA)
    return wrappers


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace `html` and any existing `text` with a `text` column of article blocks separated by blank lines.

    The text is empty if no article is found. Other columns are preserved, and empty input produces no rows.
    By default, `wrappers` are inferred from `pages`. They are broadcast if their measured size is at most
    `max_broadcast_bytes`; otherwise a salted join on host is used.
    """
    wrappers = (
        checkpoint_to_scratch(infer_wrappers(pages))
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    rows = pack_columns(
        pages.withColumn("html", utf8_bytes("html")),
        _extract_host(),
        "html",
        replacing=["text"],
    )
    rows = rows.withColumn("row", col("row").dropFields("html"))
    if (
        wrappers.agg(F.sum(octet_length("host") + octet_length("wrapper"))).first()[0]
        or 0
    ) <= max_broadcast_bytes:
        rows = rows.join(broadcast(wrappers), "host", "left")
    else:
        rows = skew_join(rows, wrappers, "host", "html", pages.count())

    @arrow_udf("string")
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(
            lambda wrapper: wrapper and from_json(wrapper)
        )
        for batch in batches:
            texts = []
            for html, wrapper in zip(*batch):
                page = parse_page(html.as_py().decode(errors="replace"))
                texts.append(
                    "\n\n".join(
                        extract_article_blocks(page, parse_wrapper(wrapper.as_py()))
                    )
                )
            yield pa.array(texts, pa.string())

    return unpack_columns(rows, extract_text_udf("html", "wrapper").alias("text"))
