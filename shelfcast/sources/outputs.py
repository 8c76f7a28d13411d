"""Writers for final results. Each publish commits a new version that supersedes the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import temporary_settings
from shelfcast.sources.versions import VersionedFolder

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet, with each task keeping one file open per output partition.

    By default, Spark first sorts each task's rows by partition, spilling many times their Parquet
    size. With concurrent writers, it only sorts in tasks that write dozens of partitions.
    """
    with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.parquet(path, partitionBy=list(partition_by))


def publish_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet version and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, folder).commit() as version:
        write_partitioned(df, version.path, partition_by)
    return spark.read.schema(df.schema).parquet(version.path).select(*df.columns)


def publish_json(document: DataFrame, folder: str) -> DataFrame:
    """Write a one-row DataFrame as a UTF-8 JSON file, null fields included, and read it back."""
    spark = document.sparkSession
    with VersionedFolder(spark, folder).commit() as version:
        document.coalesce(1).write.json(
            version.path, encoding="UTF-8", ignoreNullFields=False
        )
    return spark.read.json(version.path, schema=document.schema, mode="FAILFAST")


def publish_text(report: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Write the ``line`` column of a small report as a single UTF-8 text file."""
    sorted_report = report.repartition(1).sortWithinPartitions(*order_by)
    with VersionedFolder(report.sparkSession, folder).commit() as version:
        sorted_report.select("line").write.text(version.path)


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version in ``folder``."""
    latest = VersionedFolder(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return latest.path
