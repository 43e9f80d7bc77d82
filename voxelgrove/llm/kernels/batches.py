"""Utilities for processing Arrow batches as flat NumPy arrays of bytes, words and spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from re import Pattern
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words consist of ASCII alphanumerics and non-ASCII bytes. This table lowercases A-Z and maps separators to zero.
_WORD_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into chunks whose total size is at most `target_size` plus the size of the chunk's last item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list or byte string."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .to_numpy()
        .astype(np.int64)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `target_size` bytes or elements of `column`, and at least one row."""
    for batch in batches:
        for chunk in chunk_by_size(value_lengths(batch[column]), target_size):
            yield batch[chunk]


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated byte strings and their offsets."""
    single_list = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(single_list, pa.scalar(b"", texts.type))[
        0
    ].as_py(), sizes_to_offsets(value_lengths(texts))


def iter_text_blocks(
    text: AnyStr, boundary: Pattern[AnyStr], size: int = 1 << 20
) -> Iterator[AnyStr]:
    """Yield consecutive blocks of a long text, each ending at the first `boundary` match past `size`."""
    start = 0
    while match := boundary.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of lowercased words and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    data = data.translate(_WORD_BYTE_TABLE)
    in_word = np.frombuffer(b"\0" + data + b"\0", np.uint8) != 0
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    stops = np.flatnonzero(is_boundary & in_word[:-1])
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(data.translate(None, b"\0")),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, offsets)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > stops[:-1]
    return starts[is_first], stops[np.roll(is_first, -1)]


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list for each of `n_rows` rows. The values must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def group_spans_by_text(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert spans over concatenated texts into merged `(start, stop)` spans relative to each text."""
    # Pad each text by one position so that spans from adjacent texts are not merged.
    shift = np.searchsorted(offsets, starts, "right") - 1
    offsets = offsets + np.arange(len(offsets))
    starts, stops = merge_spans(starts + shift, stops + shift)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], stops - offsets[row_indices]], ["start", "stop"]
    )
    return to_list_array(spans, row_indices, len(offsets) - 1)
