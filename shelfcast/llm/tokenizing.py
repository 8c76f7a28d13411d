"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library.

IDs are serialized as little-endian unsigned 32-bit integers. If the tokenizer encodes words
independently, each worker caches the IDs per word, which is several times faster.
"""

import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrays import slices_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")
# Large enough that most words in a batch occur more than once.
TEXT_BATCH_BYTES = 2 << 20

# About 70 MB per worker.
_MAX_CACHED_WORDS = 500_000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Exclude the apostrophe because it can form a token with the letters that follow it.
_PUNCTUATION = string.punctuation.replace("'", "")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_PROBE_TEXTS = [
    " Two  words,\tdon't\r\nSTOP!! 12 3.5\x0bÉté straße. ΟΔΟΣ e\u0301 \u0301 中文 (a) b-c ",
    " ".join(f"a{letter}b{letter}" for letter in _LATIN_LETTERS),
    " ".join(f"it{mark} s{mark}{mark}" for mark in string.punctuation),
]


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file is read on the driver, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probes = pa.array(_PROBE_TEXTS)
        self._by_word = _encode_by_word(tokenizer, {}, probes) == _encode_full_texts(
            tokenizer, probes
        )
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        # Workers reuse their copy of a broadcast, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token IDs of each text. Null or empty texts produce only the end token."""
        tokenizer, cache = self._shared.value
        texts = texts.cast(pa.string()).fill_null("")
        encoded = [
            (
                _encode_by_word(tokenizer, cache, texts[batch_slice])
                if self._by_word
                else _encode_full_texts(tokenizer, texts[batch_slice])
            )
            for batch_slice in slices_by_size(texts, TEXT_BATCH_BYTES)
        ]
        ids = pa.concat_arrays([pa.array([], pa.binary()), *encoded])
        return pc.binary_join_element_wise(ids, self._end, b"")

    def ids_of(self, text: Column | str) -> Column:
        @F.arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return self.encode(texts)

        return token_ids(text)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array(
        [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings], pa.binary()
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict, texts: pa.Array
) -> pa.BinaryArray:
    """Encode texts by tokenizing each distinct word once.

    Most words are Latin letters with optional trailing punctuation. The letters are lowercased and
    passed directly to the tokenizer's model. Punctuation and all other words use the full pipeline.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    occurrences = word_lists.flatten().dictionary_encode()
    words = occurrences.dictionary
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    use_fast_path = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
    for added_token in tokenizer.get_added_tokens_decoder().values():
        if not added_token.content.lstrip(_LATIN_LETTERS).strip(_PUNCTUATION):
            has_added_token = pc.match_substring(
                words, added_token.content, ignore_case=True
            )
            use_fast_path = pc.and_not(use_fast_path, has_added_token)
    stems = pc.utf8_lower(pc.if_else(use_fast_path, stems, "")).dictionary_encode()
    remainders = pc.if_else(use_fast_path, suffixes, words).dictionary_encode()
    word_ids = pc.binary_join_element_wise(
        _encode_stems(tokenizer, cache, stems.dictionary).take(stems.indices),
        _encode_full_texts(tokenizer, remainders.dictionary).take(remainders.indices),
        b"",
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            word_lists.offsets, word_ids.take(occurrences.indices)
        ),
        b"",
    )


def _encode_stems(tokenizer: Tokenizer, cache: dict, stems: pa.Array) -> pa.BinaryArray:
    # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
    while len(cache) > _MAX_CACHED_WORDS:
        cache.popitem()
    tokenize = tokenizer.model.tokenize

    def encode_and_cache(stem: bytes) -> bytes:
        byte_chars = stem.decode("latin-1")
        if not stem.isascii():
            byte_chars = byte_chars.translate(_BYTE_TO_UNICODE)
        ids = cache[stem] = array(
            "I", [token.id for token in tokenize(byte_chars)]
        ).tobytes()
        return ids

    keys = stems.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [cache.get(stem) or encode_and_cache(stem) for stem in keys], pa.binary()
    )
