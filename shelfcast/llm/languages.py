"""Language identification with support for multilingual documents.

Each language is modeled as a character n-gram distribution that assigns a likelihood to every word.
Each document is a mixture of languages, with proportions estimated by expectation-maximization.
Languages are added in descending order of proportion, and the set with the highest penalized
likelihood is selected (based on Lui, Lau and Baldwin, 2014). A uniform background component
accounts for words that fit no known language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.arrays import lengths_to_offsets, slices_by_size
from shelfcast.llm.char_ngrams import (
    SEPARATOR,
    normalize_code_points,
    folding_table,
    hash_ngrams,
)
from shelfcast.llm.mixtures import Samples, select_mixtures

UNDETERMINED = "und"
_NGRAM_SIZES = range(1, 5)
_BUCKET_BITS = 18
# Sentinel bucket for n-grams that cross word boundaries. It does not contribute to scores.
_IGNORED_BUCKET = 1 << _BUCKET_BITS
_LETTERS_AND_MARKS = "LM"
# Number of letters counted as one word in scripts written without spaces.
_LETTERS_PER_WORD = 16
_RESULT_SCHEMA = "lang string, score double, proportions map<string, double>"


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model for language identification.

    ``log_odds`` has one row per language, holding each hash bucket's log-likelihood ratio against
    a uniform distribution.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def identify(
        self, text: Column | str, penalty: float = 2.0, iterations: int = 10
    ) -> Column:
        """Detect languages and return a struct of ``lang``, ``score`` and ``proportions``.

        ``lang`` is the language with the largest proportion of words, with ties broken by name,
        and ``score`` is that proportion. If the selected languages' ``proportions`` sum to less
        than 1, the remainder matches no trained language. Each additional language must improve
        the log-likelihood by ``penalty`` times the log of the word count.

        Returns ``und``, a score of 0 and an empty map if the text is null or has no letters, or if
        the model has no languages. Each row is scored independently on its full text, ignoring
        other columns.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        log_odds = self.log_odds
        fold_table = folding_table(_LETTERS_AND_MARKS)

        def identify_chunk(texts: pa.Array) -> pa.Array:
            proportions = np.zeros((len(texts), len(log_odds)))
            top_lang_indices = np.full(len(texts), len(log_odds))
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            if len(valid_indices) and len(log_odds):
                samples = _compute_word_likelihoods(
                    texts.take(valid_indices), fold_table, log_odds
                )
                mixtures, single_log_likelihoods = select_mixtures(
                    samples, penalty, iterations
                )
                proportions[valid_indices] = mixtures[:-1].T
                top_lang_indices[valid_indices] = np.lexsort(
                    (-single_log_likelihoods[:-1], -mixtures[:-1]), axis=0
                )[0]
            rows, columns = np.nonzero(proportions)
            offsets = lengths_to_offsets(np.count_nonzero(proportions, axis=1)).astype(
                np.int32
            )
            proportion_maps = pa.MapArray.from_arrays(
                offsets, labels[columns], proportions[rows, columns]
            )
            fields = [
                labels[top_lang_indices],
                proportions.max(axis=1, initial=0),
                proportion_maps,
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "proportions"])

        @F.arrow_udf(_RESULT_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            chunks = slices_by_size(texts, (2 << 20) // len(labels))
            return pa.concat_arrays([identify_chunk(texts[chunk]) for chunk in chunks])

        return identify(text)


def train_language_model(
    docs: DataFrame, smoothing: float = 0.05, max_languages: int = 200
) -> LanguageModel:
    """Train a model by counting the n-grams in ``text`` per ``lang`` in a single pass.

    ``smoothing`` is the fraction of probability mass spread uniformly across all buckets. The
    model uses about 1 MB per language, so exceeding ``max_languages`` raises
    ``InvalidParameterError``.

    Rows with a null text or language are skipped, duplicate rows are counted separately, and empty
    input produces a model with no languages.
    """
    labeled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise InvalidParameterError(
            f"There are more than {max_languages} languages to learn"
        )
    fold_table = folding_table(_LETTERS_AND_MARKS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_IGNORED_BUCKET + 1))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slices_by_size(texts, 1 << 20):
                    words, word_counts = pc.value_counts(
                        _split(texts[chunk]).flatten()
                    ).flatten()
                    buckets, offsets, _ = _hash_word_char_ngrams(words, fold_table)
                    weights = np.repeat(
                        word_counts.to_numpy().astype(float), np.diff(offsets)
                    )
                    for bucket_ids in buckets:
                        counts_by_lang[lang.as_py()] += np.bincount(
                            bucket_ids, weights, _IGNORED_BUCKET + 1
                        )
        for lang, bucket_counts in counts_by_lang.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[:_IGNORED_BUCKET])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "count": bucket_counts[nonzero_buckets],
                }
            )

    totals = (
        labeled_df.mapInArrow(count_ngrams, "lang string, bucket bigint, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _IGNORED_BUCKET + 1), np.float32)
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    log_odds = np.log(smoothing + (1 - smoothing) * _IGNORED_BUCKET * probabilities)
    log_odds[:, _IGNORED_BUCKET] = 0
    return LanguageModel(tuple(languages.to_pylist()), log_odds)


def _split(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(texts.cast(pa.string()))


def _hash_word_char_ngrams(
    words: pa.Array, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram size and position, word offsets and per-word letter counts.

    Each word's offset points to the separator before it. N-grams may start or end with a separator.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    code_points = normalize_code_points(joined[0].as_py(), fold_table)
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    is_letter = code_points != SEPARATOR
    buckets = np.full((len(_NGRAM_SIZES), len(code_points)), _IGNORED_BUCKET, np.int32)
    for size, hashes in zip(
        _NGRAM_SIZES, hash_ngrams(code_points, _NGRAM_SIZES, _BUCKET_BITS)
    ):
        letter_masks = [is_letter[i : i + len(hashes)] for i in range(size)]
        is_valid = (
            np.all(letter_masks[1:-1], axis=0)
            if size > 2
            else np.any(letter_masks, axis=0)
        )
        buckets[size - _NGRAM_SIZES.start, : len(hashes)] = np.where(
            is_valid, hashes, _IGNORED_BUCKET
        )
    return buckets[:, :-1], offsets, np.diff(lengths_to_offsets(is_letter)[offsets])


def _compute_word_likelihoods(
    texts: pa.Array, fold_table: np.ndarray, log_odds: np.ndarray
) -> Samples:
    """Compute each word's likelihood under every language and the background component.

    Each distinct word is scored once. N-grams of different sizes are highly correlated, so their
    log-likelihoods are averaged across sizes rather than summed.
    """
    tokenized = _split(texts)
    words = tokenized.flatten().dictionary_encode()
    buckets, offsets, letter_counts = _hash_word_char_ngrams(
        words.dictionary, fold_table
    )
    weights = np.ceil(letter_counts / _LETTERS_PER_WORD).astype(np.float32)
    scores = np.zeros((len(log_odds) + 1, len(weights)), np.float32)
    buckets = buckets.astype(np.intp)
    for lang_scores, lang_log_odds in zip(scores, log_odds):
        lang_scores[:] = np.add.reduceat(
            lang_log_odds.take(buckets).sum(axis=0), offsets[:-1]
        )
    scores /= len(_NGRAM_SIZES) * np.maximum(weights, 1)
    likelihoods = np.exp(np.maximum(scores - scores.max(axis=0), -20))
    word_indices = words.indices.to_numpy().astype(np.intp)
    lengths = tokenized.value_lengths().to_numpy()
    return Samples(
        likelihoods.take(word_indices, axis=1), weights.take(word_indices), lengths
    )
