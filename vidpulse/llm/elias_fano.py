"""Elias-Fano coding of rising sequences, for numpy arrays.

Each value is split: its low bits are stored as they are, its high part as a run of
zeros in a bit vector that has a one for each value. That takes about two bits per value
besides the low bits. The position of every ``STRIDE``-th one is kept, so that a
single value is found without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

STRIDE = 512
HEADER = struct.Struct("<QBQ")  # values, low bits of each, bytes of the high part


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative integers that never fall."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").tobytes()
    return (HEADER.pack(n, width, len(high)) + ones[::STRIDE].astype("<u8").tobytes()
            + np.packbits(low.ravel(), bitorder="little").tobytes() + high)


class RisingSequence:
    """A sequence encoded at ``start`` of ``data``; ``end`` is where it ends."""

    def __init__(self, data: memoryview, start: int = 0) -> None:
        self.n, self.width, high = HEADER.unpack_from(data, start)
        at = start + HEADER.size
        samples = -(-self.n // STRIDE)
        self.samples = np.frombuffer(data, "<u8", samples, at)
        at += 8 * samples
        low = -(-self.n * self.width // 8)
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, high, at + low)
        self.end = at + low + high

    def __len__(self) -> int:
        return self.n

    def _lows(self, first: int, count: int) -> np.ndarray:
        begin = first * self.width
        part = self.low[begin // 8:-(-(begin + count * self.width) // 8)]
        bits = np.unpackbits(part, bitorder="little")[begin % 8:][:count * self.width]
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (bits.reshape(count, self.width).astype(np.uint64) * weights).sum(
            axis=1, dtype=np.uint64)

    def __getitem__(self, i: int) -> int:
        """The value at place ``i``, read from the part of the data that holds it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        sample = i // STRIDE
        begin = int(self.samples[sample])
        stop = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8:stop // 8 + 1], bitorder="little")[begin % 8:]
        one = begin + int(np.flatnonzero(bits)[i % STRIDE])
        return (one - i << self.width) | int(self._lows(i, 1)[0])

    def to_array(self) -> np.ndarray:
        """All values as unsigned 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        highs = (ones - np.arange(self.n)).astype(np.uint64)
        return (highs << np.uint64(self.width)) | self._lows(0, self.n)
