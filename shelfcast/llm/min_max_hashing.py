"""Min-max hashing of shingle sets (Ji et al., 2013) with LSH banding.

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations per
signature, and their negative correlation reduces variance. Each band contains only minima or only
maxima, so its values remain independent and the standard collision probability applies.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import GOLDEN_RATIO, mix64, slices_by_size, sorted_distinct
from shelfcast.llm.words import hash_windows, hash_words, split_words

_SHINGLE_BATCH_SIZE = 2048


def hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    for chunk in slices_by_size(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        word_hashes = hash_words(words)
        shingle_hashes = hash_windows(word_hashes, shingle_size)
        offsets = words.bounds.tolist()
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= shingle_size:
                yield sorted_distinct(shingle_hashes[start : end - shingle_size + 1])
            else:
                yield hash_windows(word_hashes[start:end], end - start)


class MinMaxHasher:
    """Compute min-max hash signatures and their LSH bucket keys.

    The band count is chosen so that two sets with the given Jaccard similarity share no bucket
    (a false negative) with probability at most ``miss_chance``.
    """

    def __init__(self, similarity: float, band_width: int, miss_chance: float) -> None:
        band_miss_prob = max(1 - similarity**band_width, miss_chance)
        self.band_count = 2 * math.ceil(
            math.log(miss_chance) / math.log(band_miss_prob) / 2
        )
        self._band_width = band_width
        # Multiplying by an odd number permutes the 32-bit integers.
        seeds = np.arange(1, self.band_count * band_width // 2 + 1, dtype=np.uint64)
        self._permutations = mix64(seeds * GOLDEN_RATIO).astype(np.uint32)[
            :, None
        ] | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash for each permutation, followed by the maximum for each."""
        hashes = shingles.astype(np.uint32)
        max_hashes = np.zeros(len(self._permutations), np.uint32)
        min_hashes = ~max_hashes
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * hashes[start : start + _SHINGLE_BATCH_SIZE]
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
            max_hashes = np.maximum(max_hashes, permuted.max(axis=1))
        return np.concatenate((min_hashes, max_hashes))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into a 64-bit bucket key, for every signature."""
        bands = signatures.reshape(-1, self.band_count, self._band_width)
        keys = np.arange(self.band_count, dtype=np.uint64)
        for i in range(self._band_width):
            keys = mix64(keys * GOLDEN_RATIO + bands[:, :, i])
        return keys.view(np.int64)
