"""Fitting and applying a recurrent network that judges a text by the worst of its overlapping windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from voxelgrove.llm.kernels.batches import segment_ids, concat_ranges
from voxelgrove.llm.kernels.gru import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from voxelgrove.llm.kernels.word_inputs import (
    N_EVIDENCE_FEATURES,
    TokenizedTexts,
    embedded_inputs,
    evidence_inputs,
    fit_evidence,
    init_embeddings,
    tokenize_texts,
    update_embeddings,
)

_N_FOLDS = 4
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class NetworkSettings:
    """Windows have `window_words` and start every `stride_words`. Each training step sees `texts_per_step`."""

    window_words: int = 64
    stride_words: int = 48
    embedding_size: int = 3
    units: int = 8
    steps: int = 160
    texts_per_step: int = 64
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("windows must advance, and must not skip words")


def sliding_windows(
    bounds: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Each window's text and first word. A text's last window is moved back to end with the text."""
    overhang = np.maximum(np.diff(bounds) - settings.window_words, 0)
    counts = np.where(
        np.diff(bounds) > 0,
        1 + (overhang + settings.stride_words - 1) // settings.stride_words,
        0,
    )
    text = segment_ids(counts)
    offsets = concat_ranges(np.zeros_like(counts), counts) * settings.stride_words
    return text, bounds[text] + np.minimum(offsets, overhang[text])


def _window_words(
    texts: TokenizedTexts, text: np.ndarray, firsts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The words (step, window), and which of them are not just padding after a short text."""
    at = firsts + np.arange(size)[:, None]
    is_word = at < texts.bounds[text + 1]
    return texts.words[np.where(is_word, at, firsts)], is_word


def score_texts(
    weights: Weights, raw_texts: pa.Array, settings: NetworkSettings
) -> np.ndarray:
    """For each text, the greatest probability that the network gives to one of its windows. Without words, 0."""
    texts = tokenize_texts(raw_texts)
    scores = np.zeros(len(raw_texts))
    per_word = np.concatenate(
        [
            inputs(weights, texts.vocabulary)
            for inputs in (evidence_inputs, embedded_inputs)
        ]
    )
    text, firsts = sliding_windows(texts.bounds, settings)
    for start in range(0, len(text), _WINDOWS_PER_BATCH):
        part = slice(start, start + _WINDOWS_PER_BATCH)
        words, is_word = _window_words(
            texts, text[part], firsts[part], settings.window_words
        )
        logits = forward(
            weights, (per_word.take(words, axis=1) * is_word).swapaxes(0, 1), is_word
        ).logits
        np.maximum.at(scores, text[part], sigmoid(logits.astype(np.float64)))
    return scores


def _max_evidence_window_starts(
    texts: TokenizedTexts, evidence: np.ndarray, folds: np.ndarray, size: int
) -> np.ndarray:
    """For each text, the start of a window that has its word with the most evidence, at a varying place."""
    starts = texts.bounds[:-1].copy()
    suspicion = evidence.sum(axis=0)
    for text, words in enumerate(np.split(texts.words, texts.bounds[1:-1])):
        if len(words) > size:
            starts[text] += np.clip(
                suspicion[folds[text], words].argmax() - text % size,
                0,
                len(words) - size,
            )
    return starts


def train_classifier(
    raw_texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> Weights | None:
    """Learn from texts labelled 0 or 1. None unless both labels have a text with words.

    A text's loss is that of its higher-scoring window among two: a random one and the one with most evidence.
    Its evidence comes from the other folds, so that the network learns how far to trust it on unseen texts.
    """
    texts = tokenize_texts(raw_texts)
    random = np.random.default_rng(settings.seed)
    size = settings.window_words
    by_label = [
        np.flatnonzero((labels == label) & (np.diff(texts.bounds) > 0))
        for label in (0, 1)
    ]
    if not all(map(len, by_label)):
        return None
    folds = np.zeros(len(labels), np.int64)
    for members in by_label:
        folds[members] = np.arange(len(members)) % _N_FOLDS
    evidence_tables, evidence = fit_evidence(texts, labels, folds)
    suspect_starts = _max_evidence_window_starts(texts, evidence, folds, size)
    last_starts = np.maximum(texts.bounds[:-1], texts.bounds[1:] - size)

    network = init_weights(
        N_EVIDENCE_FEATURES + 2 * settings.embedding_size, settings.units, random
    )
    embeddings = init_embeddings(settings.embedding_size)
    optimizer = Adam(network)
    for step in range(settings.steps):
        chosen = np.concatenate(
            [
                random.choice(members, settings.texts_per_step // 2)
                for members in by_label
            ]
        )
        anywhere = random.integers(texts.bounds[chosen], last_starts[chosen] + 1)
        text = np.tile(chosen, 2)
        words, is_word = _window_words(
            texts, text, np.concatenate([suspect_starts[chosen], anywhere]), size
        )
        seen = texts.vocabulary.take(words.ravel())
        learned = embedded_inputs(embeddings, seen).reshape(-1, *words.shape)
        inputs = np.concatenate([evidence[:, folds[text], words], learned]) * is_word
        run = forward(network, inputs.swapaxes(0, 1), is_word, learning=True)

        logits = run.logits.reshape(2, -1)
        errors = (
            (sigmoid(logits) - labels[chosen])
            * (np.arange(2)[:, None] == logits.argmax(axis=0))
            / len(chosen)
        )
        gradients, d_inputs = backward(network, run, errors.ravel().astype(np.float32))
        d_learned = d_inputs.swapaxes(0, 1)[N_EVIDENCE_FEATURES:] * is_word
        rate = settings.learning_rate * min(1.0, 2 * (1 - step / settings.steps))
        optimizer.update(gradients, rate)
        update_embeddings(embeddings, seen, rate * d_learned.reshape(-1, words.size))
    # The steps saw both labels equally often. This makes scores probabilities at the sample's own odds.
    network["output_bias"] += np.log(len(by_label[1]) / len(by_label[0]))
    return network | embeddings | evidence_tables
