"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.samples import with_clashing_columns
from tests.support import create_df, physical_plan, collect_sorted
from voxelgrove.llm.chat import ChatTemplate, render_conversations
from voxelgrove.llm.corpus import SCHEMAS
from voxelgrove.runtime import get_scratch_root


def create_conversations_df(spark, turns):
    return with_clashing_columns(
        create_df(spark, turns, SCHEMAS["conversations"])
    ).repartition(3)


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_drops_conversations_that_are_prefixes_of_others(spark, turns_per_part):
    rng, conversations = random.Random(1), []
    for _ in range(60):
        messages = [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "😀"]))
            for _ in range(rng.randrange(9))
        ]
        all_turns = [("system", "Be brief."), *messages]
        conversations += [all_turns[: rng.randint(1, len(all_turns))] for _ in range(3)]
    rows = [
        (conv_id, conv_id % 5 + position * (1 + conv_id % 3), *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    expected = {
        conversations.index(turns): turns
        for turns in conversations
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    }

    texts, loss_texts = {}, {}
    rendered_df = render_conversations(
        create_conversations_df(spark, rows), turns_per_part=turns_per_part
    )
    for conv_id, _, n_turns, text, spans in collect_sorted(rendered_df):
        assert n_turns <= turns_per_part
        texts[conv_id] = texts.get(conv_id, "") + text
        loss_texts.setdefault(conv_id, []).extend(
            text[start:stop] for start, stop in spans
        )
    assert (
        physical_plan(rendered_df.select("text")).count("Exchange hashpartitioning")
        == 2
    )
    assert texts == {
        conv_id: render_chatml(turns) for conv_id, turns in expected.items()
    }
    assert loss_texts == {
        conv_id: [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
        for conv_id, turns in expected.items()
    }


def test_handles_nulls_duplicates_ties_and_long_turns(spark):
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, "assistant", "last"),
        (1, 7, None, None),
        (None, 0, "user", "x" * 1_000_000),
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((4, "pq"), (5, "qp"))
            for text in texts
        ),
    ]
    actual = dict(
        collect_sorted(
            render_conversations(create_conversations_df(spark, rows)),
            "conv_id",
            "text",
        )
    )
    assert actual.pop(4) in {
        render_chatml(("user", text) for text in texts) for texts in ("pq", "qp")
    }
    assert actual == {
        None: render_chatml([("user", "x" * 1_000_000)]),
        1: render_chatml([("user", "hi"), ("unknown", ""), ("assistant", "last")]),
        2: render_chatml([("ab", "c")]),
        3: render_chatml([("a", "bc")]),
    }


@pytest.mark.parametrize(
    "numbers",
    [[None], [0, 1], range(-(2**62), 2**62, 2**55), range(-70_000, 70_000, 997)],
)
def test_splits_long_conversation_into_full_parts_for_any_turn_numbering(
    spark, numbers
):
    turns = [(1, numbers[i % len(numbers)], "user", f"line {i}") for i in range(250)]
    turns_df = create_conversations_df(
        spark,
        [
            *turns,
            *turns[:60],
            *[(2, 0, "user", "again")] * 150,
            (3, 0, "user", "short"),
        ],
    )
    parts = collect_sorted(render_conversations(turns_df, turns_per_part=100))
    unsplit = collect_sorted(render_conversations(turns_df))
    assert [part[:3] for part in parts] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 1),
        (3, 0, 1),
    ]
    assert "".join(part[3] for part in parts[:3]) == unsplit[0][3]


def test_checkpoints_only_retained_ids_to_scratch(spark):
    rows = [
        (conv_id, turn, "user", f"line {turn} of {conv_id % 3}")
        for conv_id in range(6)
        for turn in range(20)
    ]
    root = get_scratch_root(spark)
    existing_dirs = set(root.names())
    rendered_df = render_conversations(create_conversations_df(spark, rows))
    assert [
        spark.read.parquet((root / name / "rows").path).count()
        for name in set(root.names()) - existing_dirs
    ] == [3]
    assert collect_sorted(rendered_df, "conv_id", "n_turns") == [
        (0, 20),
        (1, 20),
        (2, 20),
    ]


def test_custom_template_shifts_loss_spans(spark):
    turns_df = create_conversations_df(spark, [(1, 0, "me", "hi"), (1, 1, "bot", "yo")])
    template = ChatTemplate("[", "] ", ".", " ", "bot")
    assert collect_sorted(render_conversations(turns_df, template)) == [
        (1, 0, 2, "[me] hi. [bot] yo. ", [(15, 18)])
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(render_conversations(create_conversations_df(spark, []))) == []
    )
