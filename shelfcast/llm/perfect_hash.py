"""Minimal perfect hashing for one shard of distinct digests, based on Limasset et al. (2017).

Each level hashes the unassigned digests into a bit array and assigns those that do not collide.
A digest's slot is the rank of its bit, so ``n`` digests map to slots 0 to ``n - 1``, using about
3.3 bits each. A digest outside the set may also map to a slot, so callers must compare digests.
"""

from collections.abc import Sequence

import numpy as np

from shelfcast.llm.arrays import mix64
from shelfcast.llm.bit_vector import BitVector, pack_bits

NO_SLOT = -1
_BITS_PER_UNPLACED_DIGEST = 2
_MAX_LEVELS = 100


def build_levels(digests: np.ndarray) -> tuple[list[int], bytes]:
    """Return the level sizes and their packed bits. Each digest is a row of 64-bit integers."""
    level_sizes, levels = [], [np.zeros(0, bool)]
    while len(digests):
        if len(level_sizes) == _MAX_LEVELS:
            raise ValueError("The digests are not distinct")
        size = max(64, _BITS_PER_UNPLACED_DIGEST * len(digests))
        positions = _hash_to_positions(digests, len(level_sizes), size)
        is_singleton = np.bincount(positions, minlength=size) == 1
        level_sizes.append(size)
        levels.append(is_singleton)
        digests = digests[~is_singleton[positions]]
    return level_sizes, pack_bits(np.concatenate(levels))


def find_slots(
    level_sizes: Sequence[int], packed_bits: bytes, digests: np.ndarray
) -> np.ndarray:
    """Return the slot for each digest, or ``NO_SLOT`` if it has none."""
    bits = BitVector(packed_bits)
    slots = np.full(len(digests), NO_SLOT)
    pending_indices = np.arange(len(digests))
    level_offset = 0
    for level, size in enumerate(level_sizes):
        positions = level_offset + _hash_to_positions(
            digests[pending_indices], level, size
        )
        is_set = bits.get(positions)
        slots[pending_indices[is_set]] = bits.rank(positions[is_set])
        pending_indices = pending_indices[~is_set]
        level_offset = level_offset + size
    return slots


def _hash_to_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(digests), level + 1, np.uint64))
    for column in digests.T:
        hashes = mix64(hashes + column)
    return (hashes % np.uint64(size)).astype(np.int64)
