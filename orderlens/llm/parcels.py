"""Batch many rows of 64-bit integers into a parcel: one Spark row of compressed columns.

A shuffle costs far more per row than per byte, so each task range-partitions its rows by hashed key
and emits one parcel per shard. That makes tasks * shards parcels, so encoding and decoding are
vectorized over whole columns. Longer-lived data uses a more compact format.
"""

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from orderlens.llm.arrays import lengths_to_offsets, is_run_start

Columns = Sequence[np.ndarray]

# Value count, bytes per value, whether the values are sorted (delta-encoded), and the delta base.
_HEADER_FORMAT = "<qB?q"
_CODEC = "zstd"

# "short" holds narrow fixed-width values. Overflows have all bits set there and go in "full".
PARCEL_TYPE = pa.struct([("short", pa.binary()), ("full", pa.binary())])
# Byte widths that usually fit the delta between a task's consecutive keys, and a count.
_GAP_BYTES, _COUNT_BYTES = 6, 1


def pack(columns: Columns) -> list[bytes]:
    """Compress each column losslessly. Columns may differ in length."""
    return [_pack_column(np.ascontiguousarray(values, "<i8")) for values in columns]


def unpack(packed_columns: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress columns produced by :func:`pack`."""
    return [_unpack_column(packed) for packed in packed_columns]


def partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted, hashed keys and return the non-empty shards' ids and offsets."""
    shard_ids = ((keys >> 32) + 2**31) * num_shards >> 32
    starts = np.flatnonzero(is_run_start(shard_ids))
    return shard_ids[starts], np.append(starts, len(keys))


def encode_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode sorted keys into parcels split at ``offsets``. No parcel may be empty."""
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return _encode_values(deltas, offsets, _GAP_BYTES)


def decode_keys(parcels: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode parcels from :func:`encode_keys` into concatenated keys and parcel offsets."""
    deltas, offsets = _decode_values(parcels, _GAP_BYTES)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a matrix of mostly small counts into parcels split at the row ``offsets``."""
    return _encode_values(counts.ravel(), offsets * counts.shape[1], _COUNT_BYTES)


def decode_counts(parcels: pa.ChunkedArray, num_rows: int) -> np.ndarray:
    """Decode parcels from :func:`encode_counts` into one matrix with ``num_rows`` rows."""
    return _decode_values(parcels, _COUNT_BYTES)[0].reshape(num_rows, -1)


def _encode_values(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    values = np.ascontiguousarray(values, "<i8").view("<u8")
    sentinel = 256**width - 1
    narrow = np.ndarray(
        len(values), f"V{width}", np.minimum(values, sentinel), strides=8
    ).copy()
    overflow_idx = np.flatnonzero(values >= sentinel)
    field_arrays = [
        _to_binary_array(narrow, offsets),
        _to_binary_array(values[overflow_idx], np.searchsorted(overflow_idx, offsets)),
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=list(PARCEL_TYPE))


def _decode_values(
    parcels: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    narrow, overflow = (field_array.to_numpy() for field_array in parcels.flatten())
    offsets = lengths_to_offsets(np.fromiter(map(len, narrow), np.int64)) // width
    sentinel = 256**width - 1
    values = (
        np.ndarray(offsets[-1], "<i8", b"".join([*narrow, bytes(8)]), strides=width)
        & sentinel
    )
    values[values == sentinel] = np.frombuffer(b"".join(overflow), "<i8")
    return values, offsets


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _pack_column(values: np.ndarray) -> bytes:
    is_sorted = len(values) > 0 and bool((values[1:] >= values[:-1]).all())
    base = values[0] if is_sorted else 0
    if is_sorted:
        values = np.diff(values, prepend=base)
    width = max(int(values.view(np.uint64).max(initial=0)).bit_length() + 7, 8) // 8
    header = struct.pack(_HEADER_FORMAT, len(values), width, is_sorted, base)
    # Small integers compress best when split into byte planes, and hashes when left intact.
    if width < 8:
        values = np.concatenate(
            [values.view(np.uint8)[byte_idx::8] for byte_idx in range(width)]
        )
    return header + pa.compress(values, _CODEC, asbytes=True)


def _unpack_column(packed: bytes) -> np.ndarray:
    num_values, width, is_sorted, base = struct.unpack_from(_HEADER_FORMAT, packed)
    body = packed[struct.calcsize(_HEADER_FORMAT) :]
    data = np.frombuffer(pa.decompress(body, num_values * width, _CODEC), np.uint8)
    if width < 8:
        planes = data.reshape(width, num_values)
        data = np.zeros(8 * num_values, np.uint8)
        for byte_idx, plane in enumerate(planes):
            data[byte_idx::8] = plane
    values = data.view("<i8")
    return np.cumsum(values) + base if is_sorted else values
