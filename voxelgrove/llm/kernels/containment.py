"""Prefix-filtered set similarity join between benchmark passages and the windows of a document batch.

If a window contains `needed` of a passage's n shingles, it contains at least one of any n - `needed` + 1 of
them, so only that many of the rarest shingles are probed; see Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008. Words and shingles are dictionary-encoded, not hashed, so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from voxelgrove.llm.kernels.batches import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    group_spans_by_text,
    split_words,
)

_COMPARISONS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a document contains a benchmark passage.

    A passage is any `passage_words` consecutive words of an item, or the whole item if it is shorter or
    `passage_words` is None. It matches a document window of the same size that contains at least the fraction
    `containment` of its distinct shingles. If `verbatim`, the word sequences must also be identical.
    """

    passage_words: int | None = 13
    shingle_words: int = 5
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.containment <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < containment <= 1")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("a passage needs at least one word")


class PassageIndex(NamedTuple):
    """An index of benchmark passages as shingle sets. A passage shorter than a shingle counts as one shingle.

    `extensions[n]` lists the known (n + 2)-grams, each as a packed pair of its prefix ID and last word ID.
    Shingle IDs are sequential across all n-gram lengths. `members` holds the sorted, packed (passage, shingle)
    pairs. All other fields except `vocabulary` and `words` have one element per passage.
    """

    vocabulary: pa.Array
    extensions: list[pd.Index]
    words: np.ndarray
    members: np.ndarray
    item: np.ndarray
    start: np.ndarray
    n_words: np.ndarray
    shingle_words: np.ndarray
    needed: np.ndarray


class Matches(NamedTuple):
    """Matching windows, as word spans over the concatenated documents, and the items they match."""

    start: np.ndarray
    stop: np.ndarray
    item: np.ndarray


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extend_ngrams(
    ngrams: np.ndarray, words: np.ndarray, offsets: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find known `n_words`-grams followed by a known word in the same text; return their positions and packed pairs."""
    next_words = np.append(words, np.full(n_words, -1, words.dtype))
    next_words[offsets] = -1
    positions = np.flatnonzero((ngrams >= 0) & (next_words[n_words:] >= 0))
    return positions, _pack_pairs(ngrams[positions], next_words[positions + n_words])


def _shingles(
    words: np.ndarray, offsets: np.ndarray, vocab_size: int, extensions: list[pd.Index]
) -> np.ndarray:
    """Return shingle IDs indexed by (word count - 1, start position), with -1 for unknown shingles."""
    shingle_ids = np.full((len(extensions) + 1, len(words)), -1, np.int32)
    shingle_ids[0], base_id = words, vocab_size
    for n_words, ngram_index in enumerate(extensions, start=1):
        positions, pairs = _extend_ngrams(
            shingle_ids[n_words - 1], words, offsets, n_words
        )
        local_ids = ngram_index.get_indexer(pairs)
        shingle_ids[n_words, positions[local_ids >= 0]] = (
            base_id + local_ids[local_ids >= 0]
        )
        base_id += len(ngram_index)
    return shingle_ids


def index_passages(items: pa.Array, rule: MatchRule) -> PassageIndex:
    raw_words, offsets = split_words(items)
    encoded = raw_words.dictionary_encode()
    extensions = []
    words = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    for n_words in range(1, rule.shingle_words):
        ngrams = _shingles(words, offsets, len(vocabulary), extensions)[-1]
        extensions.append(
            pd.Index(pd.unique(_extend_ngrams(ngrams, words, offsets, n_words)[1]))
        )

    sizes = (
        np.diff(offsets)
        if rule.passage_words is None
        else np.minimum(np.diff(offsets), rule.passage_words)
    )
    counts = np.where(sizes > 0, np.diff(offsets) - sizes + 1, 0)
    item = segment_ids(counts)
    start = concat_ranges(offsets[:-1], counts)
    shingle_words = np.minimum(sizes[item], rule.shingle_words)
    n_positions = sizes[item] - shingle_words + 1
    passage = segment_ids(n_positions)
    shingles = _shingles(words, offsets, len(vocabulary), extensions)
    members = np.sort(
        pd.unique(
            _pack_pairs(
                passage,
                shingles[shingle_words[passage] - 1, concat_ranges(start, n_positions)],
            )
        )
    )
    n_shingles = np.bincount(unpack_pairs(members)[0], minlength=len(item))
    min_overlap = np.ceil(np.round(rule.containment * n_shingles, 9)).astype(np.int64)
    return PassageIndex(
        vocabulary,
        extensions,
        words,
        members,
        item,
        start,
        sizes[item],
        shingle_words,
        min_overlap,
    )


def build_prefix_filter(
    passages: PassageIndex, observed_shingles: np.ndarray, frequency: np.ndarray
) -> np.ndarray:
    """Return the sorted (shingle, passage) pairs to probe, choosing each passage's rarest shingles by `frequency`."""
    passage, shingle = unpack_pairs(passages.members)
    order = np.lexsort(
        (
            np.append(frequency, 0)[pd.Index(observed_shingles).get_indexer(shingle)],
            passage,
        )
    )
    n_shingles = np.bincount(passage, minlength=len(passages.item))
    prefix = order[
        concat_ranges(
            sizes_to_offsets(n_shingles)[:-1], n_shingles - passages.needed + 1
        )
    ]
    return np.sort(_pack_pairs(shingle[prefix], passage[prefix]))


class DocumentBatch:
    """A batch of documents encoded with the word and shingle IDs of a passage index."""

    def __init__(self, texts: pa.Array, passages: PassageIndex):
        raw_words, self.bounds = split_words(texts)
        words = pc.index_in(raw_words, passages.vocabulary).fill_null(-1).to_numpy()
        self._passages = passages
        self._shingles = _shingles(
            words, self.bounds, len(passages.vocabulary), passages.extensions
        )
        self._lengths = np.flatnonzero(np.bincount(passages.shingle_words)).tolist()

    def shingle_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and counts of the indexed shingles that occur in the batch."""
        shingle_ids = self._shingles[[length - 1 for length in self._lengths]]
        return np.unique(shingle_ids[shingle_ids >= 0], return_counts=True)

    def matches(self, prefixes: np.ndarray, verbatim: bool) -> Iterator[Matches]:
        """Yield all matches in chunks of bounded size. The output may contain duplicates."""
        for length in self._lengths:
            shingles = self._shingles[length - 1]
            known_positions = np.flatnonzero(shingles >= 0)
            starts, stops = (
                np.searchsorted(
                    prefixes, _pack_pairs(shingles[known_positions] + step, 0)
                )
                for step in (0, 1)
            )
            for join_chunk in chunk_by_size(stops - starts, _COMPARISONS_PER_STEP):
                n_candidates = (stops - starts)[join_chunk]
                positions = np.repeat(known_positions[join_chunk], n_candidates)
                _, passage = unpack_pairs(
                    prefixes[concat_ranges(starts[join_chunk], n_candidates)]
                )
                for candidate_chunk in chunk_by_size(
                    self._passages.n_words[passage], _COMPARISONS_PER_STEP
                ):
                    windows = self._windows_around(
                        positions[candidate_chunk],
                        passage[candidate_chunk],
                        known_positions,
                        length,
                    )
                    for window_chunk in chunk_by_size(
                        windows[2] - windows[1], _COMPARISONS_PER_STEP
                    ):
                        yield self._verify(*windows[:, window_chunk], length, verbatim)

    def report(
        self, prefixes: np.ndarray, verbatim: bool, item_ids: pa.Array
    ) -> dict[str, pa.Array]:
        """Return each document's `n_words`, merged match `spans` and matched `item_ids`."""
        offsets = self.bounds
        n_items = max(len(item_ids), 1)
        max_stops = np.zeros(offsets[-1], np.int64)
        doc_item_pairs = np.empty(0, np.int64)
        for matches in self.matches(prefixes, verbatim):
            np.maximum.at(max_stops, matches.start, matches.stop)
            doc_item_pairs = np.union1d(
                doc_item_pairs,
                (np.searchsorted(offsets, matches.start, "right") - 1) * n_items
                + matches.item,
            )
        return {
            "n_words": pa.array(np.diff(offsets)),
            "spans": group_spans_by_text(
                np.flatnonzero(max_stops), max_stops[max_stops > 0], offsets
            ),
            "item_ids": to_list_array(
                item_ids.take(doc_item_pairs % n_items),
                doc_item_pairs // n_items,
                len(offsets) - 1,
            ),
        }

    def _windows_around(
        self,
        positions: np.ndarray,
        passage: np.ndarray,
        known_positions: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Return distinct (passage, start, stop) windows with a prefix shingle that pass the length and positional filters."""
        document = np.searchsorted(self.bounds, positions, "right") - 1
        doc_start = self.bounds[document]
        doc_stop = self.bounds[document + 1]
        size = self._passages.n_words[passage]
        is_long_enough = (
            doc_stop - doc_start - length + 1 >= self._passages.needed[passage]
        )
        min_start = np.maximum(doc_start, positions + length - size)
        max_start = np.minimum(positions, np.maximum(doc_start, doc_stop - size))
        counts = np.where(is_long_enough, max_start - min_start + 1, 0)
        passage, start = unpack_pairs(
            pd.unique(
                _pack_pairs(
                    np.repeat(passage, counts), concat_ranges(min_start, counts)
                )
            )
        )

        doc_stop = self.bounds[np.searchsorted(self.bounds, start, "right")]
        stop = np.minimum(start + self._passages.n_words[passage], doc_stop)
        max_overlap = np.searchsorted(
            known_positions, stop - length, "right"
        ) - np.searchsorted(known_positions, start)
        return np.stack([passage, start, stop])[
            :, max_overlap >= self._passages.needed[passage]
        ]

    def _verify(
        self,
        passage: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        length: int,
        verbatim: bool,
    ) -> Matches:
        passages = self._passages
        n_positions = stop - start - length + 1
        window = segment_ids(n_positions)
        shingles = self._shingles[length - 1, concat_ranges(start, n_positions)]
        window, shingles = unpack_pairs(
            pd.unique(_pack_pairs(window, shingles)[shingles >= 0])
        )
        lookup_keys = _pack_pairs(passage[window], shingles)
        is_shared = (
            passages.members.take(
                np.searchsorted(passages.members, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        is_match = (
            np.bincount(window[is_shared], minlength=len(start))
            >= passages.needed[passage]
        )
        if verbatim:
            sizes = stop - start
            is_same = (
                self._shingles[0, concat_ranges(start, sizes)]
                == passages.words[concat_ranges(passages.start[passage], sizes)]
            )
            is_match &= (
                np.bincount(segment_ids(sizes)[is_same], minlength=len(start))
                == passages.n_words[passage]
            )
        return Matches(
            start[is_match], stop[is_match], passages.item[passage[is_match]]
        )
