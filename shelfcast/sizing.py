"""Shuffle sizing that keeps join and aggregation tasks small at any input size.

A task that joins lines to headers sorts both sides and also holds its daily totals, so it needs
many times the compressed bytes Spark uses to size it. Manual repartitioning would also bound
memory use, but would stop adaptive query execution (AQE) from splitting a skewed sale key. When one
side is small in every partition, a shuffled hash join avoids sorting the other side.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfcast.session import temporary_settings

_ROWS_PER_TASK = 1_000_000
_SHUFFLED_BYTES_PER_TASK = 12 << 20
_MAX_TASKS = 100_000
# Keys take up to 100x more space in a hash table than in Parquet.
_STORED_BYTES_PER_HASH_TABLE = 1 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def shuffles_sized_for(*inputs: DataFrame, merge_share: float = 1.0) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to the row count of ``inputs``.

    The inputs are counted, so pass plain scans. Session settings that already give smaller tasks
    are preserved. Results must be materialized inside the block. For highly compressible rows, set
    ``merge_share`` to the fraction of the usual task size up to which partitions may be coalesced.
    """
    spark = inputs[0].sparkSession
    required_partitions = min(
        math.ceil(sum(df.count() for df in inputs) / _ROWS_PER_TASK), _MAX_TASKS
    )
    partition_counts = {
        name: spark.conf.get(name)
        for name in (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY)
    }
    settings = {
        name: max(int(count), required_partitions)
        for name, count in partition_counts.items()
        if count
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = min(
        parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)),
        _SHUFFLED_BYTES_PER_TASK,
    )
    settings |= {
        _ADVISORY_PARTITION_SIZE_KEY: math.ceil(task_bytes * merge_share),
        _HASH_JOIN_THRESHOLD_KEY: task_bytes,
    }
    with temporary_settings(spark, settings):
        yield


def with_lookup_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to ``keys_df`` so a semi or anti join need not sort the larger side.

    Unlike ``shuffles_sized_for``, the hint still applies when the result is evaluated later. It is
    omitted if the keys are small enough to broadcast or too large for a per-task hash table.
    """
    spark = keys_df.sparkSession
    estimated_bytes = int(
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    max_hash_join_bytes = (
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) * _STORED_BYTES_PER_HASH_TABLE
    )
    use_hash_join = (
        spark._jconf.autoBroadcastJoinThreshold()
        < estimated_bytes
        <= max_hash_join_bytes
    )
    return keys_df.hint("shuffle_hash") if use_hash_join else keys_df
