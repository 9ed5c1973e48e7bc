"""Helpers for size-bounded, compressed numeric batches, used when one row per item would be too expensive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_item_count(
    batches: Iterable[pa.RecordBatch], column: str, target_items: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as its lists in ``column`` total at least ``target_items`` items."""
    buffer, n_buffered = [], 0
    for batch in batches:
        offsets = batch[column].offsets.to_numpy().astype(np.int64)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                offsets.searchsorted(offsets[start] + target_items - n_buffered),
            )
            buffer.append(batch.slice(start, stop - start))
            n_buffered = n_buffered + offsets[stop] - offsets[start]
            start = stop
            if n_buffered >= target_items:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def pack_int_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns with zstd, splitting them into byte planes so small values compress well."""
    byte_planes = (
        np.array(columns, "<i8")[..., None]
        .view(np.uint8)
        .transpose(0, 2, 1)
        .copy()
        .tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack_int_columns(packed: bytes, n_columns: int) -> np.ndarray:
    """Decode the columns serialised by :func:`pack_int_columns`."""
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    return np.stack(
        list(byte_planes.reshape(n_columns, 8, -1).transpose(1, 0, 2)), axis=-1
    ).view("<i8")[..., 0]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(group_id, indices)`` in ascending order. Group ids must be non-negative."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, find_run_starts(group_ids[order]))[1:]:
        yield int(group_ids[indices[0]]), indices
