"""Near-duplicate detection using min-max hashing, verified against the full shingle sets.

1. Exact duplicates are excluded up front and later assigned to their original's component.
2. Documents whose signatures match in an LSH band share a bucket. Each is compared only with the
   bucket's leader, so the work is linear in the bucket size.
3. If a bucket's non-leader members still span several components, it may contain missed matches.
   An exact prefix filter finds them by joining documents across components on their rarest shingles.

Bucket sizes are not capped, and documents in the same component are never paired with each other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import (
    select_texts_by_id,
    join_by_id,
    sha256,
    salted_join,
    store,
    find_duplicates_by_digest,
)
from shelfcast.llm.min_max_hashing import MinMaxHasher, hash_shingles

_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``.

    ``miss_chance`` is the probability that every band misses a pair exactly at the threshold.
    The false negative rate is lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_width: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        sizes_valid = (
            1 <= self.percent <= 100
            and self.shingle_words >= 1
            and self.band_width >= 1
        )
        if not (sizes_valid and 0 < self.miss_chance < 1):
            raise InvalidParameterError(f"A setting is out of range: {self}")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Matching is case-insensitive for ASCII letters. A text shorter than a shingle is one shingle.

    Null texts and texts without words have no shingles and never match. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input returns an
    empty result. Texts are never truncated, the threshold is inclusive, and other columns are
    ignored.
    """
    texts = select_texts_by_id(docs)
    sketches = store(_compute_sketches(texts, similarity))
    exact_duplicates = find_duplicates_by_digest(sketches)
    sketches = join_by_id(sketches, exact_duplicates, "left_anti")
    bucket_members = _assign_bucket_leaders(sketches)

    # Only documents that share a bucket are read a second time.
    candidate_ids = bucket_members.select(
        F.explode(F.array("doc_id", "leader_id")).alias("doc_id")
    ).distinct()
    texts = store(join_by_id(texts, store(candidate_ids)))
    candidate_pairs = bucket_members.select(
        "doc_id", F.col("leader_id").alias("other_id")
    )
    components = connected_components(
        _verify_candidate_pairs(candidate_pairs, texts, similarity)
    )

    unresolved_docs = _find_cross_component_members(bucket_members, components)
    new_edges = _verify_candidate_pairs(
        _find_prefix_candidates(join_by_id(texts, unresolved_docs), similarity),
        texts,
        similarity,
    )
    if not new_edges.isEmpty():
        components = connected_components(components.union(new_edges))

    originals = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    labeled_duplicates = salted_join(
        exact_duplicates,
        originals.withColumnRenamed("doc_id", "original_id"),
        ["original_id"],
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return (
        originals.unionByName(labeled_duplicates.drop("original_id"))
        .withColumn("component_id", component_id)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, ``n_shingles`` and LSH ``buckets`` per document."""
    hasher = MinMaxHasher(
        similarity.percent / 100, similarity.band_width, similarity.miss_chance
    )
    shingle_size = similarity.shingle_words

    @F.arrow_udf("n_shingles bigint, buckets array<bigint>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        shingle_counts, signatures = zip(
            *(
                (len(shingles), hasher.signature(shingles))
                for shingles in hash_shingles(batch, shingle_size)
            )
        )
        buckets = pa.array(list(hasher.buckets(np.array(signatures))))
        return pa.StructArray.from_arrays(
            [shingle_counts, buckets], ["n_shingles", "buckets"]
        )

    sketches = texts.select(
        "doc_id", sha256("text").alias("digest"), compute_sketch("text").alias("sketch")
    )
    return sketches.select("doc_id", "digest", "sketch.*")


def _assign_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``leader_id`` for each non-leader bucket member.

    The leader is the member whose shared buckets have the largest total size. It is the group's
    most representative text, such as the one the others derive from, so it is most likely to match.
    """
    doc_buckets = sketches.filter(F.col("n_shingles") > 0).select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = store(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = store(
        salted_join(
            doc_buckets, shared_buckets, ["bucket"], counts=shared_buckets
        ).select(
            "bucket",
            "doc_id",
            F.sum("count").over(Window.partitionBy("doc_id")).alias("company"),
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("leader_id")
    )
    members_with_leader = salted_join(
        members.drop("company"), leaders, ["bucket"], counts=shared_buckets
    )
    return store(members_with_leader.filter(F.col("doc_id") != F.col("leader_id")))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the distinct (``doc_id``, ``other_id``) pairs that pass an exact Jaccard check."""
    pairs = store(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    shingle_size = similarity.shingle_words
    threshold_pct = similarity.percent

    def build_shingle_set(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        prev_right_text = None
        right_set = set()
        for left_text, right_text in zip(left_texts, right_texts):
            if right_text != prev_right_text:
                prev_right_text = right_text
                right_set = build_shingle_set(right_text)
            left_set = build_shingle_set(left_text)
            overlap = len(left_set & right_set)
            results.append(
                100 * overlap
                >= threshold_pct * (len(left_set) + len(right_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    pairs_with_texts = salted_join(
        salted_join(pairs, texts, ["doc_id"]),
        texts.toDF("other_id", "other_text"),
        ["other_id"],
        counts=pairs.groupBy("other_id").count(),
    )
    return store(
        pairs_with_texts.filter(is_near_duplicate("text", "other_text")).select(
            "doc_id", "other_id"
        )
    )


def _find_cross_component_members(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for non-leaders sharing a bucket across components."""
    labeled_members = store(
        _with_component_id(bucket_members.select("doc_id", "bucket"), components)
    )
    shared_buckets = _find_cross_component_keys(labeled_members, "bucket")
    members = salted_join(
        labeled_members, shared_buckets.drop("count"), ["bucket"], counts=shared_buckets
    )
    return store(members.select("doc_id", "component_id").distinct())


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in multiple components, with their row ``count``."""
    is_shared = F.min("component_id") < F.max("component_id")
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("count"), is_shared.alias("is_shared")
    )
    return store(key_counts.filter("is_shared").drop("is_shared"))


def _find_prefix_candidates(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Two exact bounds prune the pairs. With shingles sorted rarest first, the overlap cannot exceed
    either set's suffix from the first common shingle (Xiao et al., 2008). The symmetric difference
    is also at least as large as the Hamming distance between the two parity bitmaps.
    """
    threshold_pct = similarity.percent

    def meets_threshold(overlap: Column, other_size: Column) -> Column:
        return (100 + threshold_pct) * overlap >= threshold_pct * (
            F.col("size") + other_size
        )

    prefixes = _explode_prefix_shingles(texts, similarity)
    shingle_stats = store(
        prefixes.groupBy("shingle", "component_id")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("count"),
            F.min("size").alias("least_size"),
            F.max_by("component_id", "count").alias("main_component"),
        )
        .filter(F.col("count") > 1)
    )
    candidates = store(
        salted_join(
            prefixes, shingle_stats.drop("count"), ["shingle"], counts=shingle_stats
        ).filter(meets_threshold(F.col("remaining"), F.col("least_size")))
    )
    is_main_component = F.col("component_id") == F.col("main_component")
    other_doc = F.struct("doc_id", "component_id", "size", "remaining", "parity").alias(
        "other"
    )
    non_main_candidates = candidates.filter(~is_main_component).select(
        "shingle", other_doc
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    overlap_bound = F.least(
        "remaining",
        "other.remaining",
        (F.col("size") + F.col("other.size") - hamming_distance) / 2,
    )
    return (
        salted_join(candidates, non_main_candidates, ["shingle"], counts=shingle_stats)
        .filter(
            is_main_component | (F.col("component_id") < F.col("other.component_id"))
        )
        .filter(meets_threshold(overlap_bound, F.col("other.size")))
        .select("doc_id", F.col("other.doc_id").alias("other_id"))
    )


def _explode_prefix_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per shingle that could be the rarest one a document shares with a match.

    ``remaining`` counts that shingle plus the document's more frequent ones. Shingles found in only
    one component cannot add to the overlap, so a text with enough unique words produces no rows.
    """
    shingle_size = similarity.shingle_words

    def compute_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
        n_bits = 64 * _PARITY_WORDS
        counts = np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        return np.packbits(counts & 1).view(np.int64)

    @F.arrow_udf("shingles array<bigint>, parity array<bigint>")
    def extract_features(batch: pa.Array) -> pa.Array:
        shingle_hashes = list(hash_shingles(batch, shingle_size))
        columns = [
            [shingles.view(np.int64) for shingles in shingle_hashes],
            list(map(compute_parity_bitmap, shingle_hashes)),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "parity"])

    features = texts.select(
        "doc_id", "component_id", extract_features("text").alias("set")
    )
    shingle_sets = store(features.select("doc_id", "component_id", "set.*"))
    shingle_sets = shingle_sets.withColumn("size", F.size("shingles").cast("bigint"))
    doc_shingles = shingle_sets.select(
        "doc_id", "component_id", F.explode("shingles").alias("shingle")
    )
    shared_shingles = _find_cross_component_keys(doc_shingles, "shingle")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    return store(
        salted_join(
            doc_shingles.drop("component_id"),
            shared_shingles,
            ["shingle"],
            counts=shared_shingles,
        )
        .select(
            "doc_id",
            "shingle",
            F.row_number().over(frequency_window).alias("remaining"),
        )
        .withColumn("remaining", F.col("remaining").cast("bigint"))
        .join(shingle_sets.drop("shingles"), "doc_id")
        .filter(100 * F.col("remaining") >= similarity.percent * F.col("size"))
    )
