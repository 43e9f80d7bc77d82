"""Shingle hashing and a Bloom filter that drops most corpus shingles before a shuffle.

The blocked Bloom filter is an array of 64-bit blocks, and each member sets a few bits in one block; see Putze et
al., "Cache-, hash- and space-efficient Bloom filters", 2007. It has no false negatives, and its false positive
rate grows as it fills.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from voxelgrove.llm.kernels.batches import split_words
from voxelgrove.llm.kernels.containment import PassageIndex, unpack_pairs

# 2**64 divided by the golden ratio, an odd multiplier that mixes well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a hash select four bits within a block, and the remaining bits select the block.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words)
    )


def _extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = ngram_hashes * _MULTIPLIER
    return (mixed ^ mixed >> np.uint64(32)) + word_hashes


def shingle_hashes(passages: PassageIndex) -> np.ndarray:
    """Return the hash of each shingle, indexed by ID. Unlike IDs, hashes are stable across benchmark blocks."""
    hashes = _hash_words(passages.vocabulary)
    for ngram_index in passages.extensions:
        prefix_ids, word_ids = unpack_pairs(ngram_index.to_numpy())
        hashes = np.append(hashes, _extend_hashes(hashes[prefix_ids], hashes[word_ids]))
    return hashes.view(np.int64)


def bloom_filter_masks(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter block index and bit mask for each hash."""
    masks = np.zeros_like(hashes)
    for shift in _BIT_SHIFTS:
        masks |= 1 << (hashes >> shift & 63)
    return (hashes >> _CELL_SHIFT) % n_blocks, masks


def probe_bloom_filter(
    texts: pa.Array, bloom_filter: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, and the row index and hash of each n-gram (n <= `max_words`) passing the filter."""
    raw_words, offsets = split_words(texts)
    encoded = raw_words.dictionary_encode()
    hit_rows = []
    hit_hashes = []
    ngram_hashes = word_hashes = _hash_words(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    for n_words in range(1, max_words + 1):
        hashes = ngram_hashes.view(np.int64)
        block_indices, masks = bloom_filter_masks(hashes, len(bloom_filter))
        positions = np.flatnonzero(bloom_filter[block_indices] & masks == masks)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        is_within_text = positions + n_words <= offsets[row_indices + 1]
        hit_rows.append(row_indices[is_within_text])
        hit_hashes.append(hashes[positions[is_within_text]])
        ngram_hashes = _extend_hashes(ngram_hashes[:-1], word_hashes[n_words:])
    return np.diff(offsets), np.concatenate(hit_rows), np.concatenate(hit_hashes)
