"""Test that partitioned tables are written without a blocking sort."""

import os
import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.outputs import publish_table
from shelfcast.sources.tables import KeyedTable

SCHEMA = "id bigint, year bigint"
ROWS_BY_YEAR = {2022: 30_000, 2023: 30_000, 2024: 30_000}


def make_df_blocking_until_file_open(spark, output_dir: str) -> DataFrame:
    def generate_batches(_):
        for start_id in range(0, 90_000, 3_000):
            yield pa.record_batch(
                {
                    "id": range(start_id, start_id + 3_000),
                    "year": [2022, 2023, 2024] * 1_000,
                }
            )
        deadline = time.monotonic() + 30
        while not any(
            filenames and "=" in dirpath
            for dirpath, _, filenames in os.walk(output_dir)
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("All rows were held back before any was written")
            time.sleep(0.05)

    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, SCHEMA)


def test_publish_table_writes_without_blocking_sort(spark, tmp_path):
    original_conf = spark.conf.getAll
    df = make_df_blocking_until_file_open(spark, str(tmp_path))
    published_df = publish_table(df, str(tmp_path), partition_by=["year"])
    assert dict(published_df.groupBy("year").count().collect()) == ROWS_BY_YEAR
    assert spark.conf.getAll == original_conf


def test_keyed_table_writes_without_blocking_sort(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id", "year"], partition=F.col("year")
    )
    table.replace(make_df_blocking_until_file_open(spark, str(tmp_path)))
    assert dict(table.read().groupBy("year").count().collect()) == ROWS_BY_YEAR
    assert table.read(partitions=[2023]).count() == ROWS_BY_YEAR[2023]
