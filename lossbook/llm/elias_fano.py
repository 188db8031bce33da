"""Elias-Fano encoding: stores n sorted integers below U in about n * (2 + log2(U / n)) bits."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: value count, first value, low part width in bits, and number of high-bit blocks.
_HEADER = struct.Struct("<IqBI")
_BLOCK_BYTES = 64

# Lookup table of the set bit positions in each byte value, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of 64-bit integers with random access.

    Each value is stored as an offset from the first value and split into high and low parts. The
    low parts are bit-packed. The high part of value ``i`` sets bit ``high + i`` of a bit vector, so
    it can be recovered by finding the i-th set bit. A rank index with one 32-bit count per 512 bits
    speeds up that search and adds less than 0.2 bits per value.
    """

    count: int
    first: int
    low_width: int
    low_bits: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order")
        count = len(values)
        first = int(values[0]) if len(values) else 0
        offsets = (values - first).view(np.uint64)
        low_width = max(
            0, (int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1
        )

        low_bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )[:, :low_width]
        set_bit_positions = (offsets >> np.uint64(low_width)).astype(
            np.int64
        ) + np.arange(count)
        block_bits = 8 * _BLOCK_BYTES
        high_bits = np.zeros(
            (int(set_bit_positions.max(initial=0)) // block_bits + 1, block_bits), bool
        )
        high_bits.flat[set_bit_positions] = True
        block_popcounts = high_bits.sum(axis=1)
        return cls(
            count,
            first,
            low_width,
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4"),
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions`` without decoding the rest of the sequence."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.count)):
            raise IndexError(f"positions must be from 0 to {self.count - 1}")
        offsets = (self._set_bit(positions) - positions).astype(np.uint64)
        for bit in reversed(range(self.low_width)):
            bit_positions = positions * self.low_width + bit
            bit_values = (self.low_bits[bit_positions >> 3] >> (bit_positions & 7)) & 1
            offsets = (offsets << np.uint64(1)) | bit_values.astype(np.uint64)
        return offsets.view(np.int64) + self.first

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            self.count, self.first, self.low_width, len(self.high_blocks)
        )
        parts = (self.low_bits, self.high_blocks, self.ones_before)
        return header + b"".join(part.tobytes() for part in parts)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise the next sequence from a binary stream."""
        count, first, low_width, n_blocks = _HEADER.unpack(stream.read(_HEADER.size))
        low_bits = np.frombuffer(stream.read((count * low_width + 7) // 8), np.uint8)
        high_bits = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8)
        ones_before = np.frombuffer(stream.read(4 * n_blocks), "<u4")
        return cls(
            count,
            first,
            low_width,
            low_bits,
            high_bits.reshape(n_blocks, _BLOCK_BYTES),
            ones_before,
        )

    def _set_bit(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, searching by block, byte, then bit."""
        block_indices = np.searchsorted(self.ones_before, ranks, side="right") - 1
        blocks = self.high_blocks[block_indices]
        cumulative_popcounts = np.cumsum(
            np.bitwise_count(blocks), axis=1, dtype=np.int16
        )
        rank_in_block = ranks - self.ones_before[block_indices]
        byte_indices = (cumulative_popcounts <= rank_in_block[:, None]).sum(axis=1)
        rows = np.arange(len(ranks))
        rank_in_byte = (
            rank_in_block
            - cumulative_popcounts[rows, byte_indices]
            + np.bitwise_count(blocks[rows, byte_indices])
        )
        return (
            8 * (block_indices * _BLOCK_BYTES + byte_indices)
            + _SELECT_IN_BYTE[blocks[rows, byte_indices], rank_in_byte]
        )
