"""Bit vectors with rank and select, used by the wavelet matrix and the perfect hash."""

import numpy as np

_ONE = np.uint64(1)


def pack_bits(bits: np.ndarray) -> bytes:
    """Pack booleans into little-endian 64-bit words, with at least one trailing padding bit."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed.ljust((len(bits) // 64 + 1) * 8, b"\0")


class BitVector:
    """A view over ``pack_bits`` output with vectorized access, rank and select queries."""

    def __init__(self, packed: bytes) -> None:
        self._words = np.frombuffer(packed, "<u8")
        self._ones_before = np.zeros(len(self._words) + 1, np.int32)
        np.cumsum(
            np.bitwise_count(self._words), dtype=np.int32, out=self._ones_before[1:]
        )
        self.ones = int(self._ones_before[-1])

    def unpack(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self._words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & _ONE == _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        masked = self._words[positions >> 6] & (
            (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        )
        return self._ones_before[positions >> 6].astype(np.int64) + np.bitwise_count(
            masked
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` value for each zero-based k in ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        positions = word_indices * 64
        ranks = ranks - prefix_counts[word_indices]
        for half in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(words & np.uint64((1 << half) - 1))
            in_upper_half = ranks >= lower_count
            words = np.where(in_upper_half, words >> half, words)
            positions = positions + half * in_upper_half
            ranks = ranks - lower_count * in_upper_half
        return positions
