"""Per-word input features for a recurrent network.

Each word is represented by a learned word embedding, the mean embedding of its character trigrams, and two
precomputed *evidence* features: how strongly the word and its most predictive character n-gram are associated
with the label in the training data. Evidence features make it possible to train on only a few hundred labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxelgrove.llm.kernels.batches import (
    sizes_to_offsets,
    flatten_bytes,
    chunk_by_size,
    concat_ranges,
    value_lengths,
    split_words,
)
from voxelgrove.llm.kernels.gru import Weights

N_EVIDENCE_FEATURES = 2

_BYTES_PER_STEP = 1 << 18
_NGRAM_SIZES = (3, 4, 5)
_EMBEDDING_BITS = 16
_MAX_EVIDENCE_KEYS = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Vocabulary(NamedTuple):
    """Word hashes, plus `tails`: up to 8 bytes starting at each byte offset of each space-padded word."""

    hashes: np.ndarray
    tails: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> Vocabulary:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Vocabulary(
            self.hashes[indices],
            self.tails[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def features(self) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Yield (name, feature index, keys, per-word key offsets) for whole words and for each n-gram size."""
        yield "word", 0, self.hashes, np.arange(len(self.bounds))
        for size in _NGRAM_SIZES:
            yield f"{size}-gram", 1, self.tails & _BYTE_PREFIX_MASKS[size], self.bounds

    def embedding_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the words and trigrams in their embedding tables."""
        keys = (self.hashes, self.tails & _BYTE_PREFIX_MASKS[3])
        return tuple(
            (_mix_hash(key * _MULTIPLIER) >> np.uint64(64 - _EMBEDDING_BITS)).view(
                np.int64
            )
            for key in keys
        )


class TokenizedTexts(NamedTuple):
    """Concatenated word IDs for a batch of texts, with text offsets and the batch's vocabulary."""

    words: np.ndarray
    bounds: np.ndarray
    vocabulary: Vocabulary


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _MULTIPLIER


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into dictionary-encoded words. Texts and words are processed in chunks to limit memory use."""
    words = [pa.array([], pa.large_binary())]
    sizes = [np.empty(0, np.int64)]
    for chunk in chunk_by_size(value_lengths(texts), _BYTES_PER_STEP):
        chunk_words, bounds = split_words(texts[chunk])
        words.append(chunk_words)
        sizes.append(np.diff(bounds))
    words = pa.concat_arrays(words).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(sizes)),
        _build_vocabulary(words.dictionary),
    )


def _build_vocabulary(words: pa.Array) -> Vocabulary:
    space, empty = (pa.scalar(value, words.type) for value in (b" ", b""))
    all_bounds = sizes_to_offsets(value_lengths(words) + 2)
    vocabulary = Vocabulary(
        np.empty(len(words), np.uint64), np.empty(all_bounds[-1], np.uint64), all_bounds
    )
    for chunk in chunk_by_size(np.diff(all_bounds), _BYTES_PER_STEP):
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(space, words[chunk], space, empty)
        )
        word_masks = _BYTE_PREFIX_MASKS.take(
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)), mode="clip"
        )
        tails = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)) & word_masks
        vocabulary.tails[all_bounds[chunk.start] : all_bounds[chunk.stop]] = tails
        vocabulary.hashes[chunk] = np.add.reduceat(
            _mix_hash(tails * _MULTIPLIER), bounds[:-1]
        )
    return vocabulary


def init_embeddings(size: int) -> Weights:
    return {
        name: np.zeros((size, 1 << _EMBEDDING_BITS), np.float32)
        for name in ("word embedding", "gram embedding")
    }


def embedded_inputs(tables: Weights, vocabulary: Vocabulary) -> np.ndarray:
    """Return the word embeddings and mean trigram embeddings, stacked with shape (feature, word)."""
    word_rows, trigram_rows = vocabulary.embedding_rows()
    trigram_embeddings = np.add.reduceat(
        tables["gram embedding"].take(trigram_rows, axis=1),
        vocabulary.bounds[:-1],
        axis=1,
    )
    trigram_embeddings /= np.diff(vocabulary.bounds)
    return np.concatenate(
        [tables["word embedding"].take(word_rows, axis=1), trigram_embeddings]
    )


def update_embeddings(
    tables: Weights, vocabulary: Vocabulary, scaled_gradients: np.ndarray
) -> None:
    """Apply a gradient step of shape (feature, word) in place. Plain SGD avoids overfitting to rare words."""
    (word_gradients, trigram_gradients), sizes = np.split(scaled_gradients, 2), np.diff(
        vocabulary.bounds
    )
    updates = {
        "word embedding": word_gradients,
        "gram embedding": np.repeat(trigram_gradients / sizes, sizes, axis=1),
    }
    for name, rows in zip(updates, vocabulary.embedding_rows()):
        for dimension, update in zip(tables[name], updates[name]):
            np.subtract.at(dimension, rows, update.astype(np.float32))


def evidence_inputs(tables: Weights, vocabulary: Vocabulary) -> np.ndarray:
    """Return evidence features with shape (feature, word). Keys not seen in training contribute 0."""
    inputs = np.zeros((N_EVIDENCE_FEATURES, len(vocabulary.hashes)), np.float32)
    for name, feature_index, keys, bounds in vocabulary.features():
        key_indices = (
            pc.index_in(keys, pa.array(tables[f"{name} keys"])).fill_null(-1).to_numpy()
        )
        evidence = np.append(tables[f"{name} evidence"], np.float32(0)).take(
            key_indices
        )
        np.maximum(
            inputs[feature_index],
            np.maximum.reduceat(evidence, bounds[:-1]),
            out=inputs[feature_index],
        )
    return inputs


def fit_evidence(
    texts: TokenizedTexts, labels: np.ndarray, folds: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the lookup tables for `evidence_inputs` and out-of-fold evidence with shape (feature, fold, word).

    Near-duplicates are excluded; otherwise benign words in a heavily duplicated toxic text would score as toxic.
    """
    n_folds = folds.max() + 1
    doc_freqs = _document_frequencies(
        texts,
        np.where(_is_not_near_duplicate(texts), 2 * folds + labels, -1),
        2 * n_folds,
    )
    totals = doc_freqs.sum(axis=1).reshape(n_folds, 2).sum(axis=0) + 1
    class_fractions = (totals / totals.sum()).astype(np.float32)

    tables = {}
    inputs = np.zeros((N_EVIDENCE_FEATURES, n_folds, doc_freqs.shape[1]), np.float32)
    for name, feature_index, keys, bounds in texts.vocabulary.features():
        encoded = pa.array(keys).dictionary_encode()
        key_indices = encoded.indices.to_numpy()
        distinct_keys = encoded.dictionary.to_numpy()
        counts = np.zeros((n_folds, 2, len(distinct_keys)), np.float32)
        for key_counts, word_counts in zip(counts.reshape(2 * n_folds, -1), doc_freqs):
            np.add.at(
                key_counts,
                key_indices,
                np.repeat(word_counts.astype(np.float32), np.diff(bounds)),
            )
        for fold_counts, max_evidence in zip(counts, inputs[feature_index]):
            out_of_fold_evidence = _smoothed_log_odds(
                counts.sum(axis=0) - fold_counts, class_fractions
            )
            np.maximum(
                max_evidence,
                np.maximum.reduceat(out_of_fold_evidence[key_indices], bounds[:-1]),
                out=max_evidence,
            )
        evidence = _smoothed_log_odds(counts.sum(axis=0), class_fractions)
        top_indices = np.argsort(-evidence, kind="stable")[
            : min(np.count_nonzero(evidence), _MAX_EVIDENCE_KEYS)
        ]
        tables |= {
            f"{name} keys": distinct_keys[top_indices],
            f"{name} evidence": evidence[top_indices],
        }
    return tables, inputs


def _smoothed_log_odds(counts: np.ndarray, class_fractions: np.ndarray) -> np.ndarray:
    """Compute log-odds ratios from (label, key) counts, shrunk for rare keys and keys found in negative examples."""
    negative, positive = counts / class_fractions[:, None]
    prior = 2 / class_fractions[1]
    purity = positive / (positive + negative + 1)
    return np.where(
        counts[1] > 1,
        np.maximum(np.log((positive + prior) / (negative + prior)), 0) * purity**4,
        0,
    )


def _is_not_near_duplicate(texts: TokenizedTexts) -> np.ndarray:
    """Return a mask of texts for which at least 25% of word trigrams appear in no earlier text.

    The fraction is estimated from a hash-based sample of 1/8 of the trigrams.
    """
    trigram_hashes = np.zeros(max(len(texts.words) - 2, 0), np.uint64)
    for offset in range(3):
        trigram_hashes += texts.words[offset : offset + len(trigram_hashes)].view(
            np.uint32
        )
        trigram_hashes *= _MULTIPLIER
    sampled_positions = np.flatnonzero(trigram_hashes < 1 << 61)
    text_ids = np.searchsorted(texts.bounds, sampled_positions, "right") - 1
    _, first_indices, inverse = np.unique(
        trigram_hashes[sampled_positions], return_index=True, return_inverse=True
    )
    return (
        np.bincount(
            text_ids,
            (text_ids[first_indices][inverse] == text_ids) - 0.25,
            len(texts.bounds) - 1,
        )
        >= 0
    )


def _document_frequencies(
    texts: TokenizedTexts, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return document frequencies with shape (group, word). Texts in group -1 are skipped."""
    doc_freqs = np.zeros((n_groups, len(texts.vocabulary.hashes)), np.int32)
    for group, words in zip(groups, np.split(texts.words, texts.bounds[1:-1])):
        if group >= 0:
            doc_freqs[group, words] += 1
    return doc_freqs
