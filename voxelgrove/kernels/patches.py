"""Flat feature array representation of a batch of patches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of records decoded per chunk, sized so that intermediate arrays fit in the CPU cache.
_RECORDS_PER_CHUNK = 64


class Patches(NamedTuple):
    """An indexed view of patches: feature `f` of patch `i` is `cells[origins[i] + offsets[f]]`.

    This layout represents record rows, their rotated variants and overlapping scan neighbourhoods
    without copying the data.
    """

    cells: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


def apply_threshold(values: np.ndarray, threshold: float) -> np.ndarray:
    """Keep values above `threshold` and replace the rest, including NaN, with 0."""
    return np.where(values > threshold, values, 0.0)


def decode_patches(
    voxels: pa.Array, size: int, threshold: float
) -> tuple[Patches, np.ndarray]:
    """Decode valid rows into thresholded patch features and return them with a row validity mask.

    A valid row is a list of `size` values, or a string already validated to contain `size` numbers.
    """
    is_list = pa.types.is_list(voxels.type)
    is_valid = (
        pc.equal(pc.list_value_length(voxels), size).fill_null(False)
        if is_list
        else voxels.is_valid()
    )
    records = voxels.filter(is_valid) if is_valid.false_count else voxels
    cells = np.empty(len(records) * size)
    for start in range(0, len(records), _RECORDS_PER_CHUNK):
        chunk = records.slice(start, _RECORDS_PER_CHUNK)
        values = (
            chunk.flatten().to_numpy(zero_copy_only=False)
            if is_list
            else parse_csv_numbers(chunk)
        )
        cells[start * size : start * size + len(values)] = apply_threshold(
            values, threshold
        )
    return Patches(
        cells, np.arange(0, len(cells), size), np.arange(size)
    ), is_valid.to_numpy(zero_copy_only=False)


def parse_csv_numbers(texts: pa.Array) -> np.ndarray:
    """Parse comma-separated strings into one flat array. Most fields are single digits and skip the cast."""
    text = b",".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    characters = np.frombuffer(text, np.uint8)
    offsets = np.flatnonzero(np.concatenate([[True], characters == ord(",")]))
    values = (characters.take(offsets[:-1]) - ord("0")).astype(np.float64)
    multi_char_indices = np.flatnonzero(np.diff(offsets) > 2)
    fields = pa.LargeStringArray.from_buffers(
        len(values), pa.py_buffer(offsets), pa.py_buffer(text)
    )
    values[multi_char_indices] = pc.ascii_trim(
        fields.take(multi_char_indices), " +,"
    ).cast(pa.float64())
    return values
