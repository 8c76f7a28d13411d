"""Shared DataFrame helpers for materialization, deduplication and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

# Broadcast threshold for ``join_by_id``, in fixed-width rows or array elements.
MAX_BROADCAST_ENTRIES = 2_000_000
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 1_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files.

    Downstream steps read the written table, which avoids recomputation even after executor loss.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` for operators that need it to be a unique key.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Texts are shuffled only if duplicate ids exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, fill null text with an empty string and deduplicate by id."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), text))


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner", entries: Column | int = 1
) -> DataFrame:
    """Join documents to a narrow, materialized lookup table on ``doc_id``.

    The lookup table is broadcast to avoid shuffling texts if the sum of ``entries`` over its rows
    is at most ``MAX_BROADCAST_ENTRIES``. Otherwise a shuffle hash join is used, with only the
    lookup table held in memory.
    """
    [num_entries] = lookup_df.agg(F.sum(F.lit(entries))).first()
    strategy = (
        "broadcast" if (num_entries or 0) <= MAX_BROADCAST_ENTRIES else "shuffle_hash"
    )
    return docs.join(lookup_df.hint(strategy), "doc_id", how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot join keys to mitigate skew in ``left``.

    Each hot key's rows are spread across several tasks, and the matching rows of ``right`` are
    replicated for each salt. Only the ``_MAX_HOT_KEYS`` most frequent keys are broadcast, so any
    key beyond that limit has less than 0.01% of the rows. Pass ``counts`` to reuse a precomputed
    ``count`` of ``left`` rows per key.
    """
    if counts is None:
        counts = left.groupBy(*keys).count()
    max_splits = F.lit(get_shuffle_partitions(left.sparkSession))
    num_splits = F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), max_splits).cast(
        "int"
    )
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_splits.alias("_splits"))
    )
    salt = F.coalesce(F.pmod(F.hash(*left.columns), "_splits"), F.lit(0))
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("_splits") - 1, F.lit(0)))
    )
    salted = (
        left.join(hot_keys, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_splits")
    )
    replicated = (
        right.join(hot_keys, list(keys), "left")
        .withColumn("_salt", all_salts)
        .drop("_splits")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def sha256(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_duplicates_by_digest(materialized_df: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original_id``, the smallest id with its ``digest``."""
    digests = materialized_df.select("doc_id", "digest")
    originals = store(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return store(
        salted_join(digests, originals.drop("count"), ["digest"], counts=originals)
        .filter(F.col("doc_id") != F.col("original_id"))
        .select("doc_id", "original_id")
    )
