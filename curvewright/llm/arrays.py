"""Executor-side array helpers: ragged ranges, hashing and Arrow conversion."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + SPLITMIX_GAMMA
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of non-negative 31-bit integers in ascending order."""
    packed = distinct(left.astype(np.int64) << 32 | right.astype(np.int64))
    return packed >> 32, packed & 0xFFFFFFFF


def read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))[positions]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span of ``data``, in 8-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(ends, block_counts) - positions
    blocks = read_uint64_at(data, positions) << (8 * np.maximum(8 - remaining, 0)).view(
        np.uint64
    )
    block_hashes = splitmix64(blocks ^ remaining.view(np.uint64) * SPLITMIX_GAMMA)
    return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def group_by_parent(
    values: np.ndarray | pa.Array, parents: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. Values must be sorted by parent row index."""
    return to_list_array(values, np.bincount(parents, minlength=n_rows))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of Arrow lists, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Zip equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
