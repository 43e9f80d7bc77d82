"""Compute SimHash fingerprints of texts and link near-duplicates within each bucket."""

from __future__ import annotations

import re
from itertools import count, repeat

import numpy as np
from xxhash import xxh64_intdigest

from voxelgrove.kernels.topology import union_sets
from voxelgrove.llm.kernels.batches import sizes_to_offsets, iter_text_blocks

_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingle hashes."""
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_text_blocks(text, _WHITESPACE_PATTERN):
        words += block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        ).astype(">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not n_shingles:
        return simhash(b" ".join(words), len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def build_spanning_forest(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest connecting same-bucket fingerprints within Hamming distance `max_distance`.

    `fingerprints` holds concatenated buckets of the given `bucket_sizes`. Each has at most one outgoing edge.
    """
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    bucket_stop = np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes)
    positions = np.arange(len(fingerprints))
    for offset in count(1):
        positions = positions[positions + offset < bucket_stop[positions]]
        if not len(positions):
            break
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= max_distance
        ]
        roots = union_sets(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return distinct[non_roots], distinct[roots[non_roots]]
