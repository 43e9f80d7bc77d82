"""Render chat logs as training text, deduplicating snapshots of the same conversation.

Many services log the full conversation with every request. A rolling hash over each conversation's turns
identifies all its prefixes, and an anti-join drops conversations that are a prefix of a longer one.

Turns are ordered by turn number, nulls last; numbers may have gaps or start at any value. Ties are broken
by digest, and duplicate rows count once. A null role becomes `unknown`, null text is treated as empty, and
all rows with a null `conv_id` form one conversation. Other columns are ignored, and empty input produces
no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from voxelgrove.llm.shuffles import (
    checkpoint_to_scratch,
    checkpoint_step,
    with_prefix_sums,
)
from voxelgrove.llm.spans import SPANS_TYPE
from voxelgrove.operators.numbering import number_rows_within_group
from voxelgrove.runtime import broadcast_if_small

TURNS_PER_PART = 4096

_MAX_TURN = 2**63 - 1
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn, ChatML by default. Loss is computed on turns from `trained_role`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _turn_digest(role: Column, text: Column) -> Column:
    return unhex(sha2(concat_ws(":", length(role), role, text), 256))


def _prepare_turns(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    """Normalize turns and add a content `digest` and a `part` index. Only long conversations are split."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turns = chat_log.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    turns = turns.withColumn("digest", _turn_digest(col("role"), col("text")))
    long_conversations = broadcast_if_small(
        turns.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    if long_conversations.isEmpty():
        return turns.withColumn("part", lit(0))
    single_part_turns = turns.join(
        long_conversations, "conversation", "left_anti"
    ).withColumn("part", lit(0))
    return single_part_turns.unionByName(
        _split_into_parts(
            turns.join(long_conversations, "conversation", "left_semi"), turns_per_part
        )
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each a `part` by position, regardless of gaps or ties in turn numbers."""
    numbered = number_rows_within_group(
        turns.distinct(), ["conversation"], ["turn", "digest"], "position"
    )
    return numbered.select(
        *turns.columns,
        floor(col("position") / turns_per_part).cast("int").alias("part"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's `position` and `prefix`, the conversation's rolling hash through that turn.

    The hash is a sum of one 128-bit term per turn and position, so parts can be summed independently.
    """
    keys = ["conversation", "part"]
    order_by = ["turn", "digest"]
    distinct_turns = checkpoint_to_scratch(
        turns.select(*keys, *order_by).distinct()
    ).withColumn("turns", lit(1).cast("bigint"))
    numbered = with_prefix_sums(
        distinct_turns, keys, order_by, ["turns"]
    ).withColumnRenamed("turns_before", "position")
    hash_terms = {
        half: xxhash64(lit(half), "position", "digest").cast("decimal(32, 0)")
        for half in _HASH_HALVES
    }
    hash_sums = with_prefix_sums(
        numbered.withColumns(hash_terms), keys, order_by, _HASH_HALVES
    )
    prefix = struct(
        *((col(f"{half}_before") + col(half)).alias(half) for half in _HASH_HALVES)
    )
    return checkpoint_to_scratch(
        hash_sums.select(*keys, "position", prefix.alias("prefix"))
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the `(conversation, part)` keys of conversations that are not a prefix of a longer one.

    Among identical conversations, only the one with the smallest id is kept.
    """
    full_hashes = prefixes.groupBy("conversation").agg(
        max_by("prefix", "position").alias("prefix")
    )
    proper_prefixes = (
        prefixes.join(full_hashes, ["conversation", "prefix"], "left_anti")
        .select("prefix")
        .distinct()
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conversation").alias("conversation")
    )
    maximal = deduplicated.join(proper_prefixes, "prefix", "left_anti").select(
        "conversation"
    )
    return (
        prefixes.select("conversation", "part")
        .distinct()
        .join(maximal, "conversation", "left_semi")
    )


def render_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in `(conv_id, turn, role, text)` rows. Duplicates keep the smallest id.

    Returns `(conv_id, part, n_turns, text, loss_spans)`. Spans are code point offsets covering the text and end
    marker of each `trained_role` turn. A conversation with at most `turns_per_part` turns has only part 0, and
    its text is shuffled once. Longer ones are split into parts of that size, which concatenate to the full text.
    """
    turns = _prepare_turns(chat_log, turns_per_part)
    keys = ["conversation", "part"]
    # Free the disk space used by the per-turn hashes before the text shuffle needs it.
    maximal_keys = checkpoint_step(
        chat_log.sparkSession,
        lambda: _find_maximal_conversations(_compute_prefix_hashes(turns)).select(
            struct(*keys).alias("key")
        ),
    )

    # A single join key with exactly the same type on both sides lets the join reuse the groupBy partitioning.
    join_key = struct(*keys).cast(maximal_keys.schema["key"].dataType).alias("key")
    sorted_turns = sort_array(
        array_distinct(
            transform(collect_set(struct("turn", "role", "text")), _with_tiebreaker)
        )
    )
    parts = (
        turns.groupBy(join_key)
        .agg(sorted_turns.alias("turns"))
        .join(maximal_keys.hint("shuffle_hash"), "key")
    )
    return parts.select(
        "key.conversation.conv_id",
        "key.part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(
            transform(
                "turns", lambda turn: concat(*_render_turn_segments(turn, template))
            ),
            "",
        ).alias("text"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )


def _with_tiebreaker(turn: Column) -> Column:
    """Add a turn's digest as a sort tiebreaker. Digests do not compress, so they are computed after the shuffle."""
    role, text = turn["role"], turn["text"]
    return struct(
        turn["turn"],
        _turn_digest(role, text).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _render_turn_segments(
    turn: Column, template: ChatTemplate
) -> tuple[Column, Column, Column]:
    """Render a turn as its header, body (text and end marker) and suffix."""
    header = concat(lit(template.before_role), turn["role"], lit(template.after_role))
    return (
        header,
        concat(turn["text"], lit(template.end_of_turn)),
        lit(template.after_turn),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_len, body_len, suffix_len = (
            length(segment) for segment in _render_turn_segments(turn, template)
        )
        start = acc["at"] + header_len
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), (start + body_len).alias("stop"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct((start + body_len + suffix_len).alias("at"), spans.alias("spans"))

    initial_state = struct(
        lit(0).cast("bigint").alias("at"), array().cast(SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
