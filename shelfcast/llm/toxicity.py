"""Toxicity scoring with a linear classifier on naive Bayes-weighted character n-grams.

Following Wang and Manning (2012), each feature is a binary n-gram indicator scaled by its log-count
ratio between toxic and clean texts, and a logistic regression is fitted on those features. Scoring
takes a single pass over the texts, with no shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import sorted_distinct
from shelfcast.llm.char_ngrams import normalize_code_points, folding_table, hash_ngrams
from shelfcast.llm.frames import join_by_id, store

_NGRAM_SIZES = range(3, 9)
_BUCKET_BITS = 22
_COUNT_BATCHES = 64
_LETTERS_MARKS_AND_DIGITS = "LMN"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    ``max_training_rows`` caps the labelled rows, which are sampled by a hash of their ID; ``None``
    uses all rows. Feature selection keeps the ``max_features`` most discriminative n-grams whose
    likelihood-ratio statistic is at least ``min_evidence``.
    """

    max_training_rows: int | None = 50_000
    max_features: int = 20_000
    min_evidence: float = 10.0
    smoothing: float = 1.0
    regularization: float = 3.0
    sparsity: float = 0.3
    max_iterations: int = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: selected n-gram buckets, their log-odds weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating long texts.

        Each row is scored independently, using only its text. Null is treated as an empty string.
        """
        extract_features = _make_feature_extractor(self.buckets)
        weights = self.weights

        @F.arrow_udf("double")
        def sum_weights(texts: pa.Array) -> pa.Array:
            return pa.array(
                [weights[indices].sum() for indices in extract_features(texts)],
                pa.float64(),
            )

        return 1 / (1 + F.exp(-self.intercept - sum_weights(text)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on the ``docs`` that have a ``toxic`` value of 0 or 1 in ``labels``.

    Null IDs and labels are ignored, and null texts are treated as empty. Texts are deduplicated
    and count as toxic if any of their labels is 1. If either class is missing, the model predicts
    a constant: the smoothed toxic rate, which is near 0 if there are no toxic labels.
    """
    examples = _select_training_examples(docs, labels, settings.max_training_rows)
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    prior_log_odds = math.log((num_toxic + 0.01) / (num_examples - num_toxic + 1))
    buckets = np.zeros(0, np.int64)
    ratios = np.zeros(0)
    if 0 < num_toxic < num_examples:
        buckets, ratios = _log_count_ratios(
            examples, num_toxic, num_examples - num_toxic, settings
        )
    if not len(buckets):
        return ToxicityModel(buckets, ratios, prior_log_odds)
    model = LogisticRegression(
        labelCol="toxic",
        regParam=settings.regularization / num_examples,
        elasticNetParam=settings.sparsity,
        maxIter=settings.max_iterations,
        # Standardization would undo the log-count ratio scaling.
        standardization=False,
    ).fit(store(_build_scaled_vectors(examples, buckets, ratios)))
    weights = model.coefficients.toArray() * ratios
    return ToxicityModel(buckets[weights != 0], weights[weights != 0], model.intercept)


def _make_feature_extractor(
    buckets: np.ndarray,
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Return a function that yields each text's active features as indices into ``buckets``."""
    folding = folding_table(_LETTERS_MARKS_AND_DIGITS)

    def extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
        is_feature = np.zeros(1 << _BUCKET_BITS, bool)
        is_feature[buckets] = True
        for text in texts:
            hashes = _hash_text_ngrams(text, folding)
            yield np.searchsorted(
                buckets, sorted_distinct(hashes[is_feature.take(hashes)])
            )

    return extract_features


def _hash_text_ngrams(text: pa.Scalar, folding: np.ndarray) -> np.ndarray:
    code_points = normalize_code_points(text.as_py() or "", folding)
    return np.concatenate(list(hash_ngrams(code_points, _NGRAM_SIZES, _BUCKET_BITS)))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int | None
) -> DataFrame:
    """Return up to ``max_rows`` examples with ``text`` and ``toxic``, deduplicated by text."""
    doc_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    if max_rows is not None:
        doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return store(
        join_by_id(texts, store(doc_labels))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets in ascending order, with their log-count ratios."""
    folding = folding_table(_LETTERS_MARKS_AND_DIGITS)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                counts[label][_hash_text_ngrams(text, folding).astype(np.intp)] += 1
        for buckets in np.array_split(
            np.flatnonzero(counts.any(axis=0)), _COUNT_BATCHES
        ):
            yield pa.record_batch(
                [buckets, *counts[:, buckets]], ["bucket", "clean", "toxic"]
            )

    # Each task emits a bucket at most once, so map-side aggregation would only waste memory.
    counts = store(
        examples.mapInArrow(
            count_doc_frequencies, "bucket bigint, clean int, toxic int"
        )
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    toxic = F.col("toxic") + settings.smoothing
    clean = F.col("clean") + settings.smoothing
    toxic_sum, clean_sum = counts.agg(F.sum(toxic), F.sum(clean)).first()
    selected_features = (
        counts.withColumn("evidence", _likelihood_ratio(num_toxic, num_clean))
        .where(F.col("evidence") >= settings.min_evidence)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(settings.max_features)
        .select(
            "bucket", F.log((toxic / toxic_sum) / (clean / clean_sum)).alias("ratio")
        )
        .toArrow()
        .sort_by("bucket")
    )
    return selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()


def _likelihood_ratio(num_toxic: int, num_clean: int) -> Column:
    """Return the G-test statistic for independence between n-gram presence and the label."""

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        return sum(
            n * F.log(F.greatest(n, F.lit(1)) / num_docs)
            for n in (doc_freq, num_docs - doc_freq)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    per_class_loglik = log_likelihood(toxic, num_toxic) + log_likelihood(
        clean, num_clean
    )
    return 2 * (per_class_loglik - log_likelihood(toxic + clean, num_toxic + num_clean))


def _build_scaled_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return the ``toxic`` label and a sparse ``features`` vector for each example."""
    extract_features = _make_feature_extractor(buckets)
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                {
                    "type": 0,
                    "size": len(ratios),
                    "indices": indices,
                    "values": ratios[indices],
                }
                for indices in map(np.int32, extract_features(batch["text"]))
            ]
            yield pa.record_batch(
                [batch["toxic"], pa.array(vectors, vector_type)], schema.names
            )

    schema = StructType().add("toxic", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
