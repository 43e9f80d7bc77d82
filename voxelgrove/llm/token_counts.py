"""Token totals by source, language and tokenizer version, maintained incrementally from batches of changes.

Each batch is converted to signed deltas: the stored counts for its documents are retracted, and the new counts
are added. Only the batch's texts are tokenized, only records in its id ranges are read, and the totals are updated
by the sum of the deltas. Deltas, totals and the batch id are committed atomically, so replaying a batch is
idempotent, even after a crash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, isnull, lit, octet_length

from voxelgrove.llm.corpus import utf8_bytes
from voxelgrove.llm.kernels.batches import iter_text_blocks
from voxelgrove.operators.joins import build_range_predicate
from voxelgrove.runtime import create_local_dataframe, union_all
from voxelgrove.sources.commits import UpsertTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"

# Pre-tokenization pattern for byte-level BPE rank files. Merges never cross pre-token boundaries.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRETOKEN_BOUNDARY_PATTERN = r"(?<=\S)\s"
_WHOLE_TEXT_PATTERN = r"[\s\S]+"
# tiktoken's regex engine overflows on a run of a million whitespace characters, so keep blocks well below that.
_BLOCK_CHARS = 1 << 17


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    pretoken_regex = regex.compile(BYTE_BPE_PATTERN)
    boundary_regex = regex.compile(_PRETOKEN_BOUNDARY_PATTERN)

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_block_tokens(block: str) -> int:
        if len(block) <= 2 * _BLOCK_CHARS:
            return len(get_encoder(BYTE_BPE_PATTERN)(block))
        return sum(
            len(get_encoder(_WHOLE_TEXT_PATTERN)(match[0]))
            for match in pretoken_regex.finditer(block)
        )

    return lambda text: sum(
        map(count_block_tokens, iter_text_blocks(text, boundary_regex, _BLOCK_CHARS))
    )


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}


@dataclass(frozen=True)
class Tokenizer:
    """A versioned vocabulary. Special tokens are never added, and any in the input are encoded as ordinary text."""

    version: str
    kind: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a `.tiktoken`, `.json` or SentencePiece `.model` file, versioned by its name and content hash."""
        path = Path(path)
        if path.suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"{path} is none of the tokenizer formats {', '.join(_COUNTER_FACTORIES)}"
            )
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}",
            path.suffix,
            content,
        )

    def count(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the token count of a text column. Null text counts as 0."""
        content = spark.sparkContext.broadcast(self.content)
        make_counter = _COUNTER_FACTORIES[self.kind]

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = make_counter(content.value)
            for texts in batches:
                yield pa.array(
                    [counter(text.as_py().decode(errors="replace")) for text in texts],
                    pa.int64(),
                )

        return count_tokens(utf8_bytes(text_column))


class TokenLedger:
    """Token count deltas and totals stored under one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = UpsertTable(
            spark,
            path,
            _DELTAS_SCHEMA,
            lambda deltas: _sum_deltas(deltas, "doc_id", *GROUP_COLUMNS),
            ["doc_id"],
        )
        self._commits = self._table.commits

    def commit(
        self,
        batch_id: str,
        tokenizer_versions: Sequence[Tokenizer] = (),
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless `batch_id` is already committed, and return whether it was applied.

        The `doc_id`s in `deletes` are removed for all tokenizers; unknown ids are ignored. Then the
        `(doc_id, text, source, lang)` rows in `upserts` replace the stored counts for their ids under each of
        `tokenizer_versions`. Every row for an id in a batch is counted, including duplicates, and null is a valid
        id, source or language. Other columns are ignored, and an empty batch leaves the counts unchanged.
        """
        if upserts is not None and not tokenizer_versions:
            raise ValueError("upserts need at least one tokenizer")
        batch_marker = f"batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"
        if self._commits.having(batch_marker):
            return False

        tokenizers_by_version = {
            tokenizer.version: tokenizer for tokenizer in tokenizer_versions
        }
        new_counts = (
            []
            if upserts is None
            else [
                self._counted(upserts, tokenizer)
                for tokenizer in tokenizers_by_version.values()
            ]
        )
        self._table.merge(
            union_all(
                [
                    self._taken_back(upserts, list(tokenizers_by_version), deletes),
                    *new_counts,
                ]
            ),
            totals=lambda deltas: _sum_deltas(
                self.totals().unionByName(deltas.drop("doc_id")), *GROUP_COLUMNS
            ),
            **{
                batch_marker: lambda _: create_local_dataframe(
                    self._spark, [(batch_id,)], "batch_id string"
                )
            },
        )
        return True

    def totals(self) -> DataFrame:
        """Return `(source, lang, tokenizer, n_docs, n_bytes, n_tokens)` for each non-empty group."""
        return self._commits.read(
            "totals", self._commits.latest("totals"), _TOTALS_SCHEMA
        ).drop("commit")

    def counts(self) -> DataFrame:
        """Return the stored counts for each `doc_id`. The totals are the sums of these rows."""
        return self._table.read()

    def _counted(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        return docs.select(
            "doc_id",
            "source",
            "lang",
            lit(tokenizer.version).alias("tokenizer"),
            lit(1).alias("n_docs"),
            octet_length(utf8_bytes()).alias("n_bytes"),
            tokenizer.count(self._spark).alias("n_tokens"),
        )

    def _taken_back(
        self, upserts: DataFrame | None, versions: list[str], deletes: DataFrame | None
    ) -> DataFrame:
        """Return retractions by negating the stored deltas that the batch replaces or deletes."""
        id_dfs = [
            create_local_dataframe(
                self._spark, [], "touched_id bigint, is_deleted boolean"
            )
        ]
        for changes, is_deleted in ((upserts, False), (deletes, True)):
            if changes is not None:
                id_dfs.append(
                    changes.select(
                        col("doc_id").alias("touched_id"),
                        lit(is_deleted).alias("is_deleted"),
                    )
                )
        changed_ids = union_all(id_dfs)
        is_replaced = col("is_deleted") | col("tokenizer").isin(versions)
        in_id_range = build_range_predicate(
            changed_ids.withColumnRenamed("touched_id", "doc_id"), "doc_id"
        ) | isnull("doc_id")
        join_condition = col("doc_id").eqNullSafe(col("touched_id")) & is_replaced
        outdated = (
            self._table.versions()
            .filter(in_id_range)
            .join(changed_ids.distinct(), join_condition, "left_semi")
        )
        return outdated.withColumns({name: -col(name) for name in MEASURE_COLUMNS})


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by key, dropping groups where every measure nets to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.filter(greatest(*(F.abs(name) for name in MEASURE_COLUMNS)) > 0)
