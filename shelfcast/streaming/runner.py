"""Helpers for reading input tables as streams and processing them with ``foreachBatch``."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import scratch_scope


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings.

    With an ``interval`` such as ``"1 minute"``, a job runs until it is stopped. Without one, it
    stops after processing all available input.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = MicroBatchConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: MicroBatchConfig
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    # The default maxFileAge would skip files that are moved in with an old modification time.
    options = {"maxFilesPerTrigger": pace.files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**options)
    return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    pace: MicroBatchConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``.

    After a restart, the last batch may be replayed with the same ID and rows. For exactly-once
    semantics, ``process_batch`` should use the batch ID as the version of every write.
    """

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_in_scope)
        .outputMode("update")
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
