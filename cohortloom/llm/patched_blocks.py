"""Patched frame-of-reference (PFOR) encoding for blocks of 128 unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (ICDE 2006). Block layout (little-endian):

    minimum     4 bytes, subtracted from every value to give its residual
    width       1 byte, the bit width of the residual at the configured percentile
    exceptions  1 byte, the number of residuals that exceed that width
    high bytes  1 byte, the number of bytes that store each exception's high bits
    the low ``width`` bits of all 128 residuals, least significant bit first
    for each exception, its index in the block (1 byte) and its high bits
"""

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortloom.llm.arrays import sizes_to_offsets, sizes_to_run_ids, ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_LANES = 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's size. The last block is padded with the last value."""
    blocks = (
        np.r_[values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)]
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]

    sorted_blocks = np.sort(blocks, axis=1)
    widths = _bit_lengths(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    )
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(blocks > masks), BLOCK_SIZE)
    patches = (
        blocks[block_ids, positions] >> widths[block_ids] << 8 | positions
    ).astype("<u8")
    headers["width"] = widths
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(sorted_blocks[:, -1]) - widths + 7) // 8
    blocks &= masks

    sizes = _patch_list_starts(headers) + headers["exceptions"] * _patch_sizes(headers)
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    _scatter(
        data, starts[:-1], headers.view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize)
    )
    for width, indices in _group_by_size(widths):
        _scatter(
            data,
            starts[indices] + _HEADER_DTYPE.itemsize,
            _pack_bits(blocks[indices], width),
        )
    patch_starts, patch_sizes = _locate_patches(headers, starts[:-1])
    for size, indices in _group_by_size(patch_sizes):
        _scatter(
            data,
            patch_starts[indices],
            patches[indices].view(np.uint8).reshape(-1, 8)[:, :size],
        )
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, which must not be empty."""
    headers = _gather(data, starts, _HEADER_DTYPE.itemsize).view(_HEADER_DTYPE).ravel()
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width, indices in _group_by_size(headers["width"]):
        blocks[indices] = _unpack_bits(
            _gather(
                data, starts[indices] + _HEADER_DTYPE.itemsize, BLOCK_SIZE * width // 8
            ),
            width,
        )

    block_ids = sizes_to_run_ids(headers["exceptions"])
    patches = np.zeros((len(block_ids), 8), np.uint8)
    patch_starts, patch_sizes = _locate_patches(headers, starts)
    for size, indices in _group_by_size(patch_sizes):
        patches[indices, :size] = _gather(data, patch_starts[indices], size)
    high_bits = patches.view("<u8").ravel() >> 8
    blocks[block_ids, patches[:, 0]] |= (
        high_bits << headers["width"][block_ids]
    ).astype(np.uint32)
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the blocks. Eight values fill exactly ``width`` bytes, so this is vectorized over groups of eight."""
    lanes = blocks.reshape(-1, _LANES)
    words = np.zeros((len(lanes), (width + 7) // 8), "<u8")
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        values = lanes[:, lane].astype(np.uint64)
        words[:, word] |= values << shift
        if shift + width > 64:
            words[:, word + 1] |= values >> (64 - shift)
    return words.view(np.uint8)[:, :width].reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    groups = packed.reshape(-1, width)
    words = np.zeros((len(groups), (width + 7) // 8), "<u8")
    words.view(np.uint8)[:, :width] = groups
    lanes = np.empty((len(groups), _LANES), np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        values = words[:, word] >> shift
        if shift + width > 64:
            values |= words[:, word + 1] << (64 - shift)
        lanes[:, lane] = values & ((1 << width) - 1)
    return lanes.reshape(-1, BLOCK_SIZE)


def _patch_list_starts(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * BLOCK_SIZE // 8


def _patch_sizes(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _locate_patches(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and size of each exception."""
    block_ids = sizes_to_run_ids(headers["exceptions"])
    sizes = _patch_sizes(headers)[block_ids]
    return (starts + _patch_list_starts(headers))[block_ids] + ranges(
        0, headers["exceptions"]
    ) * sizes, sizes


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _group_by_size(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (size, np.flatnonzero(sizes == size))
        for size in np.flatnonzero(np.bincount(sizes)).tolist()
        if size
    )


def _scatter(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    if len(starts):
        sliding_window_view(data, rows.shape[1], writeable=True)[starts] = rows


def _gather(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(sliding_window_view(data, size)[starts])
