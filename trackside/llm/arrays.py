"""Arrow and NumPy helpers for code that runs on executors."""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HEADER_FORMAT = "<BI"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Split ``data`` at the given byte ``offsets`` without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices_by_size(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` over strings or numeric lists, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = list_lengths(values) * values.type.value_type.byte_width
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes + 1)[:-1] // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def iter_chunks(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split each batch into chunks of about ``max_bytes`` to bound memory usage."""
    return (
        batch[span]
        for batch in batches
        for span in iter_slices_by_size(batch, max_bytes)
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays to bytes, using the smallest dtype that fits each."""
    parts = []
    for array in arrays:
        array = array.astype(np.min_scalar_type(int(array.max(initial=0))), copy=False)
        parts += [
            struct.pack(_HEADER_FORMAT, array.itemsize, len(array)),
            array.tobytes(),
        ]
    return b"".join(parts)


def unpack_arrays(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``."""
    arrays, offset = [], 0
    while offset < len(data):
        itemsize, length = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        arrays.append(np.frombuffer(data, f"u{itemsize}", length, offset).copy())
        offset += itemsize * length
    return arrays


def encode_binary_lists(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into lists of the given lengths, and encode each list as raw bytes."""
    return to_binary_array(values, lengths_to_offsets(lengths) * values.itemsize)


def decode_binary_lists(
    encoded: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_binary_lists`` into flattened values and list lengths."""
    values = np.frombuffer(b"".join(encoded.to_numpy()), dtype)
    return values, pc.binary_length(encoded).to_numpy() // values.itemsize
