"""Non-decreasing whole numbers in little over two bits each plus their low bits, any of them readable on its own.

The low bits of all numbers stand side by side.  The high bits are counted up
in a bit row: number i sets bit (its high part + i).  Every 256th set bit's place is
kept, so that finding the i-th one reads only a few bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SAMPLE = 256
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)
#: Numbers whose low bits are packed at a time; a multiple of 8, so that each step ends with a byte.
_STEP = 1 << 16


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are non-negative and don't decrease."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        most = int(values[-1]) if count else 0
        low_bits = max(0, (most // count).bit_length() - 1) if count else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        if count and places[-1] >> 32:
            raise ValueError("too many numbers for one row of bits; split them")
        high = np.zeros((int(places[-1]) if count else 0) // 8 + 1, np.uint8)
        np.bitwise_or.at(high, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
        shifts = np.arange(low_bits, dtype=np.uint64)
        steps = [values[i : i + _STEP] for i in range(0, count if low_bits else 0, _STEP)]
        packed = [np.packbits((step[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little") for step in steps]
        low = np.concatenate([np.zeros(0, np.uint8), *packed])
        return cls(count, low_bits, low, high, places[::_SAMPLE].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of the numbers from ``first`` up to ``last``."""
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(-1, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, from a few bytes."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(self.samples[i // _SAMPLE])
        stop = int(self.samples[i // _SAMPLE + 1]) if i // _SAMPLE + 1 < len(self.samples) else 8 * len(self.high)
        part = self.high[place // 8 : stop // 8 + 1].copy()
        part[0] &= 0xFF << place % 8 & 0xFF
        wanted, ones = i % _SAMPLE, np.cumsum(_ONES[part])
        byte = int(np.searchsorted(ones, wanted, "right"))
        within = np.flatnonzero(np.unpackbits(part[byte], bitorder="little"))[wanted - (int(ones[byte - 1]) if byte else 0)]
        high = 8 * (place // 8 + byte) + int(within) - i
        return high << self.low_bits | (int(self._low(i, i + 1)[0]) if self.low_bits else 0)

    def values(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        out = high.astype(np.uint64) << np.uint64(self.low_bits)
        for first in range(0, self.count if self.low_bits else 0, _STEP):
            last = min(first + _STEP, self.count)
            out[first:last] |= self._low(first, last)
        return out.astype(np.int64)

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<i8")
        return b"".join([head.tobytes(), self.low.tobytes(), self.high.tobytes(), self.samples.astype("<u4").tobytes()])

    @classmethod
    def from_bytes(cls, raw: bytes) -> tuple[EliasFano, bytes]:
        """The numbers at the start of ``raw``, and what follows them."""
        count, low_bits, low, high = np.frombuffer(raw, "<i8", 4).tolist()
        ends = np.cumsum([32, low, high, 4 * -(-count // _SAMPLE)]).tolist()
        parts = [np.frombuffer(raw[a:b], kind) for a, b, kind in zip(ends, ends[1:], (np.uint8, np.uint8, "<u4"))]
        return cls(count, low_bits, *parts), raw[ends[-1] :]
