"""Column expressions and hash functions for words delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    to_buffer_and_offsets,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Split a text into words. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to a single space. Null input returns an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as byte ranges in a shared buffer.

    Text ``i`` starts at byte offset ``text_starts[i]`` and contains the words with indices in
    ``[bounds[i], bounds[i + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    buffer, text_starts = to_buffer_and_offsets(padded)
    data = np.frombuffer(b"".join((b" ", buffer, b" " * 8)), np.uint8)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    text_starts = text_starts + 1
    return WordSpans(
        data,
        starts,
        boundaries[1::2],
        text_starts,
        np.searchsorted(starts, text_starts),
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    chunk_counts = (words.ends - words.starts + 7) >> 3
    chunk_starts = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = (np.repeat(words.ends, chunk_counts) - chunk_starts).astype(
        np.uint64
    )
    strided_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    chunks = strided_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.concatenate(
        (
            np.zeros(1, np.uint64),
            np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_RATIO)),
        )
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])


def hash_windows(
    word_hashes: np.ndarray, width: int, seed: int = 0, starts: np.ndarray | None = None
) -> np.ndarray:
    """Compute 64-bit hashes of the ``width``-word windows at ``starts`` (default: all windows).

    Uses a polynomial rolling hash computed from prefix sums, so the cost is independent of the
    window width. Each ``seed`` gives an independent hash function.
    """
    if starts is None:
        starts = np.arange(len(word_hashes) - width + 1 if width else 0)
    salt = mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO)
    base = int(salt[0]) & ~7 | 5
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        mix64(word_hashes + salt) * _powers(base, len(word_hashes)), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(word_hashes))[starts]
    return mix64((prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
