"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum, using a bit width that fits most of them. The
high bits of the rest are patched in from a list of exceptions. All numbers are little-endian:

    header       minimum (4 bytes), width in bits, number of exceptions, bytes per exception (1 byte each)
    bit planes   `width` times 16 bytes: the lowest bit of all 128 deltas, then the next, and so on
    exceptions   their positions in the block (1 byte each), then their high bits

A partial final block is padded with its last value.
"""

import math

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the bytes and block offsets. Each block's bit width fits `percentile`% of its values."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype("<u4", copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    percentile_index = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    widths = _bit_length(
        np.partition(deltas, percentile_index, axis=1)[:, percentile_index]
    )

    planes = np.zeros((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for shift in range(0, planes.shape[1], 8):
        byte = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            planes[:, bit] = np.packbits(
                byte & (1 << bit % 8), bitorder="little"
            ).reshape(-1, _PLANE_BYTES)

    high_bits = deltas >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    counts = np.bincount(block_ids, minlength=len(blocks))
    sizes = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    patches = (
        high_bits[block_ids, positions]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[np.arange(4) < sizes[block_ids, None]]
    )

    headers = np.rec.fromarrays([minima, widths, counts, sizes], dtype=_HEADER_DTYPE)
    sections = (
        to_binary_array(
            np.frombuffer(headers.tobytes(), np.uint8),
            np.arange(len(blocks) + 1) * _HEADER_DTYPE.itemsize,
        ),
        to_binary_array(
            planes[np.arange(planes.shape[1]) < widths[:, None]].ravel(),
            lengths_to_offsets(widths * _PLANE_BYTES),
        ),
        to_binary_array(positions.astype(np.uint8), lengths_to_offsets(counts)),
        to_binary_array(patches, lengths_to_offsets(counts * sizes)),
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(*sections, b""))
    return data, offsets[:-1]


def unpack(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at `block_starts`, which may be any subset of the blocks in `data`."""
    headers = (
        data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths, counts, sizes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    plane_starts = block_starts + _HEADER_DTYPE.itemsize

    deltas = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for shift in range(0, widths.max(initial=0), 8):
        byte = np.zeros(deltas.shape, np.uint8)
        planes = sliding_window_view(data, _PLANE_BYTES)
        for bit in range(shift, min(shift + 8, widths.max())):
            has_plane = widths > bit
            plane = (
                planes[(plane_starts + bit * _PLANE_BYTES) * has_plane]
                * has_plane[:, None]
            )
            byte |= np.unpackbits(plane, bitorder="little").reshape(
                -1, BLOCK_SIZE
            ) * np.uint8(1 << bit % 8)
        deltas |= byte.astype(np.uint32) << shift

    exception_starts = plane_starts + widths * _PLANE_BYTES
    block_ids = np.repeat(np.arange(len(headers)), counts)
    patches = np.zeros((len(block_ids), 4), np.uint8)
    patches[np.arange(4) < sizes[block_ids, None]] = data[
        concat_ranges(exception_starts + counts, counts * sizes)
    ]
    high_bits = patches.view("<u4").ravel() << widths[block_ids].astype(np.uint32)
    deltas[block_ids, data[concat_ranges(exception_starts, counts)]] |= high_bits
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
