"""A wavelet matrix over one shard of token IDs.

There is one bit plane per ID bit, most significant first. Between planes, the IDs are stably
partitioned by the current bit, zeros first. Rank queries map a position to the next plane, and
select queries map it back to the previous one.
"""

from collections.abc import Sequence

import numpy as np

from shelfcast.llm.bit_vector import BitVector, pack_bits


def build_bit_planes(ids: np.ndarray) -> list[bytes]:
    """Build the packed bit planes of a sequence, one per bit of its largest ID."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    planes = []
    for shift in reversed(range(max_id.bit_length())):
        bits = ids & (1 << shift) != 0
        planes.append(pack_bits(bits))
        if shift:
            ids = ids.astype(np.min_scalar_type((1 << shift) - 1), copy=False)
            ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))
    return planes


class WaveletMatrix:
    """A sequence of ``length`` token IDs, queried directly from its packed bit planes."""

    def __init__(self, planes: Sequence[bytes], length: int) -> None:
        self._planes = [BitVector(plane) for plane in planes]
        self._length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = self._descend(plane, bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        start, end = self._final_range(token_id)
        return int(end - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token ID in ascending order."""
        positions = np.arange(*self._final_range(token_id))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = bool(token_id >> shift & 1)
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition; faster than ``access``."""
        ids = np.zeros(self._length, np.uint8)
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack(self._length)
            num_zeros = self._zeros(plane)
            reordered = ids.astype(np.min_scalar_type(1 << shift), copy=False)
            ids = np.empty_like(reordered)
            ids[np.flatnonzero(~bits)] = reordered[:num_zeros]
            ids[np.flatnonzero(bits)] = reordered[num_zeros:] | (1 << shift)
        return ids

    def _final_range(self, token_id: int) -> np.ndarray:
        """Return the ``[start, end)`` range that a token ID occupies after the last plane."""
        is_representable = 0 <= token_id < 1 << len(self._planes)
        bounds = np.array([0, self._length if is_representable else 0])
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = self._descend(plane, bool(token_id >> shift & 1), bounds)
        return bounds

    def _descend(
        self, plane: BitVector, bits: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _zeros(self, plane: BitVector) -> int:
        return self._length - plane.ones
