"""Helpers for ragged arrays within a task, stored as a flat NumPy array plus the start offset of each item."""

import pickle

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` of all items."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def owner(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    run_starts, lengths = runs(sorted_keys)
    indices = np.empty(len(keys), np.int32)
    indices[order] = np.repeat(np.arange(len(run_starts), dtype=np.int32), lengths)
    return sorted_keys[run_starts], indices


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values using the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise arrays of non-negative integers, compressed to roughly their entropy.

    Values are split into byte planes, least significant first, and each plane is compressed separately.
    """
    packed = []
    for array in arrays:
        planes = np.ascontiguousarray(array, "<u8").view(np.uint8).reshape(-1, 8)
        width = (int(array.max(initial=0)).bit_length() + 7) // 8
        packed.append(
            (
                len(array),
                [
                    pa.compress(planes[:, n].tobytes(), "zstd", asbytes=True)
                    for n in range(width)
                ],
            )
        )
    return pickle.dumps(packed)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialise the output of :func:`pack` into arrays of unsigned 64-bit integers."""
    arrays = []
    for length, compressed in pickle.loads(packed):
        planes = np.zeros((length, 8), np.uint8)
        for n, plane in enumerate(compressed):
            planes[:, n] = np.frombuffer(pa.decompress(plane, length, "zstd"), np.uint8)
        arrays.append(planes.view("<u8").ravel())
    return arrays
