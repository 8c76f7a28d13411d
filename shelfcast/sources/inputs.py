"""Input table readers. In a data directory, table NAME is the file or directory NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import warn_on_missing_skew_settings
from shelfcast.sources.database import Database
from shelfcast.sources.folders import exists
from shelfcast.sources.layout import Layout
from shelfcast.sources.schemas import LOG_NAMES, SCHEMAS, TABLE_NAMES, SalesTables
from shelfcast.sources.scratch import create_small_df

# A sales data source: a data directory or the shop's database.
Source = str | Database


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_small_df(spark, [], SCHEMAS[name])


def read_sales(
    spark: SparkSession, source: Source, with_catalog: bool = True
) -> SalesTables:
    """Read the three sales tables. With ``with_catalog=False``, a directory may omit the catalog."""
    warn_on_missing_skew_settings(spark)
    if isinstance(source, Database):
        return source.read_sales(spark)
    products, headers, lines = TABLE_NAMES
    return SalesTables(
        (read_table if with_catalog else read_optional_table)(spark, source, products),
        read_table(spark, source, headers),
        read_table(spark, source, lines),
    )


def read_change_logs(spark: SparkSession, source: Source) -> SalesTables:
    """Read the three change logs. A log is empty if it is missing or the source is a database."""
    if isinstance(source, Database):
        return SalesTables(
            *(create_small_df(spark, [], SCHEMAS[name]) for name in LOG_NAMES)
        )
    return SalesTables(
        *(read_optional_table(spark, source, name) for name in LOG_NAMES)
    )


def read_sales_with_layout(
    spark: SparkSession, data_dir: str, layout: Layout
) -> SalesTables:
    """Read Parquet tables with a custom layout and map them to the canonical column names."""
    tables = (
        spark.read.parquet(table_path(data_dir, name))
        .select(*column_mapping.values())
        .toDF(*column_mapping)
        for name, column_mapping in layout.columns()
    )
    return layout.standardize(*tables)
