"""Split a batch of texts into pieces, search them for duplicate windows, and remove the duplicates.

A *run* of consecutive windows is packed into one integer: its document offset in the high bits and its size in the
low bits. A *piece* is a run's text, with its document `key`, `start` offset, anchor and number of `copies`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxelgrove.llm.kernels.batches import (
    flatten_bytes,
    chunk_by_size,
    concat_ranges,
    value_lengths,
    group_spans_by_text,
)
from voxelgrove.llm.kernels.suffixes import (
    find_anchor_runs,
    longest_previous_factors,
    suffix_array,
)

_RUN_SIZES = 1 << 16
_PIECE_BYTES_PER_BATCH = 2 << 20


def list_anchors(
    texts: pa.RecordBatch, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of the texts `(key, bytes)`, with its anchor and the anchor's count within the run."""
    data, offsets = flatten_bytes(texts["bytes"])
    runs = find_anchor_runs(data, offsets, length, anchor_length)
    packed_runs = (runs.start - offsets[runs.row]) * _RUN_SIZES + runs.n_windows
    columns = [
        runs.anchor,
        runs.n_anchors,
        *texts["key"].take(runs.row).flatten(),
        packed_runs,
    ]
    yield pa.record_batch(columns, ["anchor", "n", "doc_id", "version", "run"])


def _complement_window_spans(
    texts: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans covered by windows outside the texts' `runs`. The spans may overlap."""
    run_offsets, sizes = np.divmod(texts["runs"].flatten().to_numpy(), _RUN_SIZES)
    starts = run_offsets + np.repeat(offsets[:-1], value_lengths(texts["runs"]))
    window_stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    gap_starts = np.sort(np.concatenate([starts + sizes, offsets[:-1]]))
    gap_stops = np.sort(np.concatenate([starts, window_stops]))
    is_gap = gap_starts < gap_stops
    return gap_starts[is_gap], gap_stops[is_gap] + length - 1


def _substrings(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def cut_at_anchors(
    passages: pa.RecordBatch, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split passages `(key, start, copies, bytes)` into one piece per run of windows."""
    data, offsets = flatten_bytes(passages["bytes"])
    runs = find_anchor_runs(data, offsets, length, anchor_length)
    shift = passages["start"].to_numpy() - offsets[:-1]
    sizes = runs.n_windows + length - 1
    for chunk in chunk_by_size(sizes, _PIECE_BYTES_PER_BATCH):
        row_indices = runs.row[chunk]
        starts = runs.start[chunk]
        yield pa.record_batch(
            {
                "key": passages["key"].take(row_indices),
                "start": starts + shift[row_indices],
                "copies": passages["copies"].take(row_indices),
                "bytes": _substrings(data, starts, starts + sizes[chunk]),
                "anchor": runs.anchor[chunk],
                "n_anchors": runs.n_anchors[chunk],
            }
        )


def cut_outside_runs(
    texts: pa.RecordBatch, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split the texts `(key, bytes, runs)` into pieces covering every window outside their `runs`."""
    data, offsets = flatten_bytes(texts["bytes"])
    starts, stops = _complement_window_spans(texts, offsets, length)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    passages = {
        "key": texts["key"].take(row_indices),
        "start": starts - offsets[row_indices],
        "copies": np.ones_like(row_indices),
        "bytes": _substrings(data, starts, stops),
    }
    return cut_at_anchors(pa.record_batch(passages), length, anchor_length)


def _argsort_by_corpus_position(pieces: pa.RecordBatch) -> np.ndarray:
    sort_keys = pa.table(
        [*pieces["key"].flatten(), pieces["start"]], ["doc_id", "version", "start"]
    )
    order = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    return order.to_numpy().astype(np.int64)


def find_non_repeated_runs(
    buckets: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the runs `(key, run)` of non-duplicate windows in the given buckets of pieces."""
    pieces = pa.RecordBatch.from_struct_array(buckets["pieces"].flatten())
    (data, offsets), corpus_order = flatten_bytes(
        pieces["bytes"]
    ), _argsort_by_corpus_position(pieces)

    # Windows are listed in corpus order, so their indices serve as their positions.
    n_windows = (np.diff(offsets) - length + 1)[corpus_order]
    piece_ids = np.repeat(corpus_order, n_windows)
    starts = concat_ranges(offsets[corpus_order], n_windows)
    keep_mask = keep_first | (pieces["copies"].to_numpy()[piece_ids] == 1)
    has_repeated_anchor = np.repeat(
        buckets["n_anchors"].to_numpy() > 1, value_lengths(buckets["pieces"])
    )
    if len(candidates := np.flatnonzero(has_repeated_anchor[piece_ids])):
        suffix_order, lcp = suffix_array(data, starts[candidates], length)
        positions = candidates[suffix_order]
        factors, sources = longest_previous_factors(positions, lcp, at_least=length)
        keep_mask[positions[factors >= length]] = False
        if not keep_first:
            keep_mask[positions[sources[factors >= length]]] = False

    continues_run = np.concatenate(
        [
            [False],
            keep_mask[1:] & keep_mask[:-1] & (piece_ids[1:] == piece_ids[:-1]),
            [False],
        ]
    )
    first_windows = np.flatnonzero(keep_mask & ~continues_run[:-1])
    last_windows = np.flatnonzero(keep_mask & ~continues_run[1:])
    run_offsets = (
        starts[first_windows]
        + (pieces["start"].to_numpy() - offsets[:-1])[piece_ids[first_windows]]
    )
    packed_runs = run_offsets * _RUN_SIZES + (last_windows - first_windows + 1)
    return pa.record_batch(
        {"key": pieces["key"].take(piece_ids[first_windows]), "run": packed_runs}
    )


def remove_outside_runs(texts: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Remove every byte of the texts `(key, bytes, runs)` that is covered by a window outside their `runs`."""
    data, offsets = flatten_bytes(texts["bytes"])
    spans = group_spans_by_text(
        *_complement_window_spans(texts, offsets, length), offsets
    )
    deduped_texts = []
    for text_start, text_stop, removed_spans in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), spans.to_pylist()
    ):
        boundaries = [
            text_start,
            *(
                text_start + offset
                for span in removed_spans
                for offset in span.values()
            ),
            text_stop,
        ]
        deduped_texts.append(
            b"".join(
                data[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    columns = [
        texts["key"].field("doc_id"),
        np.diff(offsets),
        spans,
        pa.array(deduped_texts, pa.binary()),
    ]
    yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
