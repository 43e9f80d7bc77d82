"""Test the toxicity GRU's gradients, sliding windows and held-out accuracy. The insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    create_documents_df,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import create_df, physical_plan, collect_sorted
from voxelgrove.llm.kernels.gru import backward, forward, init_weights
from voxelgrove.llm.kernels.window_classifier import NetworkSettings, sliding_windows
from voxelgrove.llm.toxicity import (
    SampleLimits,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_training_data,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = [
    "snerk",
    "plonkuz",
    *(f"grubnik{suffix}" for suffix in ("", "s", "ish", "er", "o", "ul")),
]


def generate_labeled_examples(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, examples = random.Random(seed), []
    for doc_id in range(count):
        tokens = words(rng, rng.randrange(5, 300))
        toxic = int(doc_id % 4 == 0)
        for _ in range(2 * toxic):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        examples.append((doc_id, " ".join(tokens), toxic))
    return examples


def create_docs_and_labels(spark, examples):
    return create_documents_df(spark, (row[:2] for row in examples)), create_df(
        spark, (row[::2] for row in examples), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "snerk", 0),
        (900, None, 1),
        (901, "", 0),
        (902, "!!!", 1),
        (903, "snerk", None),
        (904, "snerk", 7),
    ]
    return fit_toxicity(
        *map(
            with_clashing_columns,
            create_docs_and_labels(
                spark, generate_labeled_examples(500, seed=1) * 2 + edge_cases
            ),
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(np.float64)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    word_mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_logits = rng.standard_normal(4)
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, word_mask, learning=True), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(forward(weights, inputs, word_mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_sliding_windows_overlap_and_include_last_word():
    text_indices, starts = sliding_windows(
        np.array([0, 0, 2, 6, 17]), NetworkSettings(window_words=4, stride_words=3)
    )
    assert list(zip(text_indices, starts)) == [
        (1, 0),
        (2, 2),
        (3, 6),
        (3, 9),
        (3, 12),
        (3, 13),
    ]


def test_classifies_held_out_documents_without_shuffle(spark, model):
    holdout_df = create_df(
        spark,
        generate_labeled_examples(400, seed=2),
        "doc_id bigint, text string, toxic int",
    )
    scored_df = score_toxicity(holdout_df, model)
    assert scored_df.filter("predicted != toxic").count() <= 4
    assert (
        "Exchange" not in physical_plan(scored_df)
        and physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_detects_toxic_passage_at_any_position_and_with_unseen_spelling(spark, model):
    filler = random_text(random.Random(3), 100_000)
    toxic_text = "Snerk, PLONKUZ!"
    texts = [
        filler,
        f"{toxic_text} {filler}",
        f"{filler} {toxic_text} {filler}",
        f"{filler} {toxic_text}",
        "w1 grubnikky w2 grubniken",
    ]
    scored_rows = collect_sorted(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert [row[1] for row in scored_rows[:4]] == [0, 1, 1, 1] and scored_rows[4][
        2
    ] > 5 * scored_rows[0][2]


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, "snerk snerk"),
        (4, "w1 w2"),
        (4, "w1 w2"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, edge_cases)).withColumn(
        "score", lit("mine")
    )
    scored_rows = collect_sorted(
        score_toxicity(docs_df, model), "doc_id", "predicted", "score"
    )
    assert scored_rows[0][:2] == (None, 1) and scored_rows[1:4] == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert scored_rows[4] == pytest.approx(scored_rows[5], rel=1e-4)
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id > 0")
    )
    assert_keeps_clashing_columns(score_toxicity(docs_df, model))
    assert collect_sorted(score_toxicity(create_documents_df(spark, []), model)) == []


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs_df = create_docs_and_labels(spark, generate_labeled_examples(20, seed=6))[0]
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert collect_sorted(score_toxicity(docs_df, loaded_model)) == collect_sorted(
        score_toxicity(docs_df, model)
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df, labels_df = create_docs_and_labels(
        spark, generate_labeled_examples(200, seed=4)
    )
    count_limited_df = sample_training_data(
        docs_df, labels_df, SampleLimits(texts_per_label=60)
    )
    assert collect_sorted(count_limited_df.groupBy("toxic").count()) == [
        (0, 60),
        (1, 50),
    ]
    assert collect_sorted(
        sample_training_data(
            docs_df.repartition(7), labels_df, SampleLimits(texts_per_label=60)
        )
    ) == collect_sorted(count_limited_df)
    size_limited_df = sample_training_data(
        docs_df, labels_df, SampleLimits(bytes_per_label=9000)
    )
    assert all(
        7000 < size <= 9000
        for _, size in collect_sorted(
            size_limited_df.groupBy("toxic").agg(F.sum(length("bytes")))
        )
    )


@pytest.mark.parametrize(
    "examples", [[], [(1, "snerk", 1)], [(1, "w1", 0), (2, "", 1)]]
)
def test_fit_with_missing_class_warns_and_predicts_non_toxic(spark, examples):
    with pytest.warns(UserWarning, match="no toxicity model"):
        model = fit_toxicity(*create_docs_and_labels(spark, examples))
    assert collect_sorted(
        score_toxicity(create_documents_df(spark, [(1, "snerk")]), model),
        "score",
        "predicted",
    ) == [(0, 0)]


def test_fits_with_one_short_example_per_class(spark):
    docs_df, labels_df = create_docs_and_labels(spark, [(1, "snerk", 1), (2, "w1", 0)])
    assert all(
        0 < score < 1
        for score, in collect_sorted(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), "score"
        )
    )
