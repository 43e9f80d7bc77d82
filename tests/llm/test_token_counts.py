"""Test the token ledger's incremental totals against a full recount of the current corpus."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from tests.llm.samples import (
    create_documents_df,
    sort_nulls_first,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted
from voxelgrove.llm.token_counts import BYTE_BPE_PATTERN, TokenLedger, Tokenizer
from voxelgrove.sources.storage import Location

EDGE_CASE_TEXTS = [
    "",
    "It's 42  o'clock,\n\n\tsee <|endoftext|> </s>",
    "naïve 😀 日本語\x1f ٣ ",
    "some  words\n" * 100_000,
]


def build_rank_file(*merged_tokens: bytes) -> bytes:
    """Build a synthetic tiktoken vocabulary containing every single byte plus the merged tokens."""
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    return b"\n".join(
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )


def reference_token_counter(content: bytes):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


BYTES = Tokenizer("v1", ".tiktoken", build_rank_file())
MERGED = Tokenizer("v2", ".tiktoken", build_rank_file(b" w", b"12"))


def reference_totals(corpus, tokenizer: Tokenizer) -> list[tuple]:
    count_tokens = reference_token_counter(tokenizer.content)
    totals = {}
    for _, text, source, lang in corpus:
        n_docs, n_bytes, n_tokens = totals.get((source, lang), (0, 0, 0))
        totals[source, lang] = (
            n_docs + 1,
            n_bytes + len((text or "").encode()),
            n_tokens + count_tokens(text),
        )
    return [
        (*group_key, tokenizer.version, *sums) for group_key, sums in totals.items()
    ]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_totals_reflect_upserts_and_deletes(spark, ledger):
    rng, current_rows, doc_ids = random.Random(1), [], [None, *range(25)]
    for batch_no in range(9):
        texts = [
            rng.choice([None, "", random_text(rng, 9), random_text(rng, 30)])
            for _ in range(12)
        ]
        upserts = [
            (
                rng.choice(doc_ids),
                text,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
            )
            for text in texts
        ]
        upserts, deletes = upserts + upserts[:2], [
            (doc_id, None) for doc_id in rng.choices(doc_ids, k=6)
        ]
        change_dfs = (
            with_clashing_columns(create_documents_df(spark, rows))
            for rows in (upserts, deletes)
        )
        assert ledger.commit(f"day/{batch_no}", [BYTES, MERGED], *change_dfs)
        current_rows = [
            row
            for row in current_rows
            if row[0] not in {change[0] for change in upserts + deletes}
        ] + upserts
        assert collect_sorted(ledger.totals()) == sort_nulls_first(
            reference_totals(current_rows, BYTES)
            + reference_totals(current_rows, MERGED)
        )

    assert set(collect_sorted(ledger.counts(), "doc_id")) == {
        row[:1] for row in current_rows
    }
    ledger.commit("wipe", deletes=create_documents_df(spark, current_rows))
    assert collect_sorted(ledger.totals()) == collect_sorted(ledger.counts()) == []


def test_commit_is_idempotent_after_crash_and_replay(
    spark, ledger, tmp_path, monkeypatch
):
    first_batch, second_batch = ([(1, text, "a", "en")] for text in ("one", "one more"))
    ledger.commit("first", [BYTES], create_documents_df(spark, first_batch))
    original_write = Location.write_text
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Location,
            "write_text",
            lambda location, text: (
                1 / 0
                if "/commits/" in location.path
                else original_write(location, text)
            ),
        )
        ledger.commit("second", [BYTES], create_documents_df(spark, second_batch))
    assert collect_sorted(ledger.totals()) == reference_totals(first_batch, BYTES)

    reopened = TokenLedger(spark, str(tmp_path))
    replayed = [
        ("second", second_batch),
        ("second", second_batch),
        ("first", first_batch),
    ]
    assert [
        reopened.commit(batch_id, [BYTES], create_documents_df(spark, docs))
        for batch_id, docs in replayed
    ] == [True, False, False]
    assert collect_sorted(reopened.totals()) == reference_totals(second_batch, BYTES)


def test_new_tokenizer_and_empty_batch_preserve_existing_totals(spark, ledger):
    corpus = [(1, "w12 w12", "a", "en")]
    assert collect_sorted(ledger.totals()) == []
    for batch_id, tokenizer, docs in (
        ("old", BYTES, corpus),
        ("new", MERGED, corpus),
        ("empty", BYTES, []),
    ):
        ledger.commit(batch_id, [tokenizer], create_documents_df(spark, docs))
    assert collect_sorted(ledger.totals()) == [
        ("a", "en", "v1", 1, 7, 7),
        ("a", "en", "v2", 1, 7, 4),
    ]


def test_counts_tokens_in_long_whitespace_run(spark):
    assert collect_sorted(
        create_documents_df(spark, [(1, " " * 1_500_000 + "x")]).select(
            BYTES.count(spark)
        )
    ) == [(1_500_001,)]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of vocabularies",
)
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_libraries(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    if path.suffix == ".model":
        expected = map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
                EDGE_CASE_TEXTS
            ),
        )
    else:
        reference_tokenizer = tokenizers.Tokenizer.from_file(
            str(path.with_suffix(".json"))
        )
        reference_tokenizer.encode_special_tokens = True
        expected = [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in EDGE_CASE_TEXTS
        ]
    counts_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", Tokenizer.from_file(path).count(spark)
    )
    assert collect_sorted(counts_df) == list(enumerate(expected))
