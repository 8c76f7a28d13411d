"""Exact deduplication against a historical corpus indexed by minimal perfect hashing.

Texts are compared after collapsing each run of whitespace to a single space. The index has one row
per digest shard, containing a perfect hash and slots with the full digest and canonical document
id. Only digests and the texts needed to verify candidate duplicates are shuffled.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_buffer_and_offsets
from shelfcast.llm.frames import (
    select_texts_by_id,
    join_by_id,
    sha256,
    get_shuffle_partitions,
    salted_join,
    store,
)
from shelfcast.llm.perfect_hash import NO_SLOT, build_levels, find_slots
from shelfcast.llm.words import normalize_whitespace

# Hashes text to a fixed-length binary value. The length must be a multiple of eight bytes.
Digest = Callable[[Column], Column]

INDEX_SCHEMA = (
    "shard int, shard_count int, level_sizes array<bigint>, levels binary, "
    "slot_digests binary, slot_winners binary"
)
_DIGESTS_PER_SHARD = 200_000


def build_index(
    history: DataFrame, digest: Digest = sha256, per_shard: int = _DIGESTS_PER_SHARD
) -> DataFrame:
    """Build an index that maps each distinct text in ``history`` to its smallest ``doc_id``.

    The index can be written to Parquet and reused for later batches. Each task holds one shard of
    about ``per_shard`` digests in memory at a time, regardless of the size of ``history``.
    """
    return _index_digests(
        _compute_digests(select_texts_by_id(history), digest), per_shard
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame,
    index: DataFrame | None = None,
    digest: Digest = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    If a text exists in ``history``, that copy is canonical. Otherwise the smallest id is kept.
    ``group_size`` counts the matching texts in ``docs``. Each candidate duplicate is compared byte
    by byte with the canonical text, so hash collisions never drop a document. Pass ``index`` to
    reuse a prebuilt index of ``history``. An id must refer to the same document in both tables.

    Null text is treated as an empty string. Rows with a null id are dropped, and rows that share
    an id are deduplicated by keeping the greatest text. Either table may be empty. Texts are
    compared in full regardless of length, and other columns are ignored.
    """
    if index is None:
        index = build_index(history, digest)
    texts = select_texts_by_id(docs)
    return _group_by_digest(
        texts,
        store(_compute_digests(texts, digest)),
        index,
        select_texts_by_id(history),
    )


def find_exact_duplicates_within(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Like ``find_exact_duplicates``, but for a single corpus with no separate history.

    The lower half of the id range is indexed as the history, and every document is looked up
    against it. The smallest id in each duplicate group is kept, whichever half it is in. Texts are
    scanned twice: once to compute digests and once to verify candidate duplicates.
    """
    texts = select_texts_by_id(docs)
    digests = store(_compute_digests(texts, digest))
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    midpoint = ((min_id or 0) + (max_id or 0)) // 2
    index = _index_digests(
        digests.filter(F.col("doc_id") <= midpoint), _DIGESTS_PER_SHARD
    )
    return _group_by_digest(texts, digests, index)


def _index_digests(digests: DataFrame, per_shard: int) -> DataFrame:
    canonical = store(digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    shard_count = max(
        get_shuffle_partitions(digests.sparkSession),
        math.ceil(canonical.count() / per_shard),
    )

    def build_shard(table: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(table["digest"])
        level_sizes, levels = build_levels(digests)
        slot_order = np.argsort(find_slots(level_sizes, levels, digests))
        return pa.table(
            {
                "shard": table["shard"][:1],
                "shard_count": pa.array([shard_count], pa.int32()),
                "level_sizes": [level_sizes],
                "levels": [levels],
                "slot_digests": [digests[slot_order].tobytes()],
                "slot_winners": [
                    table["doc_id"].to_numpy()[slot_order].astype("<i8").tobytes()
                ],
            }
        )

    shards = canonical.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    return store(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def _group_by_digest(
    texts: DataFrame,
    digests: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
) -> DataFrame:
    """Group ``texts`` by their materialized digests and resolve any hash collisions.

    If ``history`` is None, the ids in ``index`` refer to ``texts``.
    """
    distinct_digests = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    groups = store(
        _lookup_digests(distinct_digests, index).select(
            "digest",
            "count",
            F.coalesce("winner_id", "first_id").alias("keep_id"),
            F.col("winner_id").isNotNull().alias("is_known"),
        )
    )
    members = store(salted_join(digests, groups, ["digest"], counts=groups))
    collisions = store(_find_hash_collisions(members, texts, history))
    if not collisions.isEmpty():
        members = _resolve_hash_collisions(members, collisions)
    return members.select(
        "doc_id",
        "keep_id",
        F.col("count").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest",
    )


def _compute_digests(texts: DataFrame, digest: Digest) -> DataFrame:
    return texts.select("doc_id", digest(normalize_whitespace("text")).alias("digest"))


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), shard_count).cast("int")


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    data, _ = to_buffer_and_offsets(digests.combine_chunks().cast(pa.binary()))
    return np.frombuffer(data, "<u8").reshape(len(digests), -1)


def _lookup_digests(distinct_digests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each distinct digest in the index and add ``winner_id``, or null if not found."""

    def lookup_shard(queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        doc_ids = pa.nulls(len(queries), pa.int64())
        if len(queries) and len(index_rows):
            [shard] = index_rows.to_pylist()
            digests = _digests_to_uint64(queries["digest"])
            slots = find_slots(shard["level_sizes"], shard["levels"], digests)
            slot_digests = np.frombuffer(shard["slot_digests"], "<u8").reshape(
                -1, digests.shape[1]
            )
            is_member = (slots != NO_SLOT) & (slot_digests[slots] == digests).all(
                axis=1
            )
            doc_ids = pa.array(
                np.frombuffer(shard["slot_winners"], "<i8")[slots], mask=~is_member
            )
        return queries.drop_columns("shard").append_column("winner_id", doc_ids)

    [shard_count] = index.agg(F.max("shard_count")).first()
    return (
        distinct_digests.withColumn("shard", _shard_id(shard_count or 1))
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(
            lookup_shard,
            f"{distinct_digests.schema.toNullable().toDDL()}, winner_id bigint",
        )
    )


def _find_hash_collisions(
    members: DataFrame, texts: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return ``doc_id`` and normalized ``text`` of candidates that differ from the canonical text.

    A single scan of ``texts`` fetches both the candidates and any canonical documents it contains.
    """

    def fetch_texts(source: DataFrame, ids: DataFrame) -> DataFrame:
        matched = join_by_id(source, ids.select("doc_id", "keep_id"))
        return matched.withColumn("text", normalize_whitespace("text"))

    is_duplicate = F.col("doc_id") != F.col("keep_id")
    in_history = F.col("is_known") & F.lit(history is not None)
    fetched = store(
        fetch_texts(
            texts, members.filter(is_duplicate | ((F.col("count") > 1) & ~in_history))
        )
    )
    candidates = fetched.filter(is_duplicate)
    canonical = fetched.filter(~is_duplicate)
    if history is not None:
        history_ids = store(
            members.filter(is_duplicate & in_history).select("keep_id").distinct()
        )
        canonical = canonical.union(
            fetch_texts(history, history_ids.withColumn("doc_id", F.col("keep_id")))
        )
    canonical = canonical.select("keep_id", F.col("text").alias("winner_text"))
    return (
        salted_join(candidates, canonical, ["keep_id"])
        .filter(F.col("text") != F.col("winner_text"))
        .select("doc_id", "text")
    )


def _resolve_hash_collisions(members: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup documents with colliding digests by text and recompute all group sizes."""
    canonical_ids = collisions.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    reassignments = salted_join(collisions, canonical_ids, ["text"]).select(
        "doc_id", "first_id"
    )
    members = store(
        members.join(reassignments, "doc_id", "left").select(
            "doc_id", "digest", F.coalesce("first_id", "keep_id").alias("keep_id")
        )
    )
    return salted_join(members, members.groupBy("keep_id").count(), ["keep_id"])
