"""NumPy helpers for processing ragged arrays in tasks and serializing them compactly for shuffles."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_ARRAY_HEADER = "<3sQ"
_PLANE_HEADER = "<Q"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as a float. Empty segments sum to zero."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(key, indices)` for each distinct key, ascending. Keys must be non-negative."""
    order = np.argsort(downcast_unsigned(keys), kind="stable")
    offsets = run_offsets(keys[order]).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(keys[order[start]]), order[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varint_planes(values: np.ndarray) -> list[np.ndarray]:
    """Varint-encode mostly small integers, 7 bits per plane. Each plane omits values that ended."""
    planes = []
    while len(values):
        has_more = values > 0x7F
        planes.append((values & 0x7F).astype(np.uint8) | has_more.view(np.uint8) << 7)
        values = values.compress(has_more) >> 7
    return planes


def decode_varint_planes(planes: list[np.ndarray]) -> np.ndarray:
    """Decode the integers encoded by `encode_varint_planes`."""
    values = np.zeros(0, np.int64)
    for plane in reversed(planes):
        high_bits = values
        values = (plane & 0x7F).astype(np.int64)
        values[np.flatnonzero(plane > 0x7F)] |= high_bits << 7
    return values


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into one binary value, compressing each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for array in arrays:
        parts.append(struct.pack(_ARRAY_HEADER, array.dtype.str.encode(), len(array)))
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            compressed = compressor.compress(np.ascontiguousarray(plane))
            parts += [struct.pack(_PLANE_HEADER, len(compressed)), compressed]
    return b"".join(parts)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays serialized by `pack_arrays`."""
    decompressor = zstandard.ZstdDecompressor()
    view, offset, arrays = memoryview(packed), 0, []
    while offset < len(view):
        dtype, length = struct.unpack_from(_ARRAY_HEADER, view, offset)
        offset += struct.calcsize(_ARRAY_HEADER)
        array = np.empty(length, dtype.decode())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            (size,) = struct.unpack_from(_PLANE_HEADER, view, offset)
            offset += struct.calcsize(_PLANE_HEADER) + size
            plane[:] = np.frombuffer(
                decompressor.decompress(view[offset - size : offset]), np.uint8
            )
        arrays.append(array)
    return arrays


def unpack_column(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Unpack every value of a non-empty column and concatenate the corresponding arrays."""
    return [
        np.concatenate(parts)
        for parts in zip(*(unpack_arrays(value.as_py()) for value in column))
    ]
