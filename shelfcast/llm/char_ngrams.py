"""Hashed character n-gram features for the toxicity and language identification models."""

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np

SEPARATOR = 0
# All letters and digits are in the first four Unicode planes.
_NUM_CODE_POINTS = 0x34000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@functools.cache
def folding_table(categories: str) -> np.ndarray:
    """Build a case-folding lookup table indexed by code point.

    Characters in the given major Unicode categories map to lowercase, and others to ``SEPARATOR``.
    """
    folded = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in categories
            else SEPARATOR
        )
        for char in map(chr, range(_NUM_CODE_POINTS))
    )
    return np.fromiter(folded, np.uint32)


def normalize_code_points(text: str, table: np.ndarray) -> np.ndarray:
    """Pad ``text`` with a space on each side and map its code points through ``table``."""
    return table.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )


def hash_ngrams(
    code_points: np.ndarray, sizes: range, num_bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket in ``[0, 2 ** num_bits)`` at every position."""
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, sizes.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in sizes:
            yield hashes >> (32 - num_bits)
