"""Tests for custom source layouts and JDBC reads, using an embedded Derby database."""

import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.daily import daily_totals, join_sale_headers
from shelfcast.sources.database import Database
from shelfcast.sources.inputs import read_sales, read_sales_with_layout
from shelfcast.sources.layout import Layout

POS_LAYOUT = Layout(
    products="ARTICLES",
    product_id="ID",
    headers="RECEIPTS",
    sale_id="ID",
    sold_at="PAID_AT",
    lines="RECEIPT_ITEMS",
    line_id="ID",
    line_sale_id="RECEIPT",
    line_product_id="ARTICLE",
    quantity="UNITS",
)


@pytest.fixture(scope="module")
def database(spark, awkward_shop):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for df, (table_name, column_mapping) in zip(
        read_sales(spark, awkward_shop), POS_LAYOUT.columns()
    ):
        df.select(*column_mapping).toDF(*column_mapping.values()).write.jdbc(
            url, table_name
        )
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(
            "CREATE UNIQUE INDEX BY_ID ON RECEIPTS (ID)"
        )
    return Database(url, layout=POS_LAYOUT, connections=4, min_range_rows=5)


def test_sparse_ids_are_balanced_across_jdbc_partitions(spark, database):
    articles_df = database.read_query(spark, "SELECT ID FROM ARTICLES", split_by="ID")
    partition_sizes = [
        row["count"]
        for row in articles_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert 1 < len(partition_sizes) <= database.connections
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_pushdown_query_supports_aggregation_and_empty_results(spark, database):
    query = "SELECT ARTICLE, COUNT(*) AS ITEMS FROM RECEIPT_ITEMS WHERE ID < {} GROUP BY ARTICLE"
    item_counts_df = database.read_query(spark, query.format(1000), split_by="ARTICLE")
    assert item_counts_df.agg(F.sum("ITEMS")).first()[0] == 1000
    assert (
        database.read_query(spark, query.format(0), split_by="ARTICLE").collect() == []
    )


@pytest.mark.parametrize(
    "paid_at, day",
    [
        ("TIMESTAMP '2024-07-01 03:59:59Z'", date(2024, 6, 30)),
        ("TIMESTAMP '2024-07-01 04:00:00Z'", date(2024, 7, 1)),
        ("TIMESTAMP_NTZ '2024-07-01 00:00:00'", date(2024, 7, 1)),
        ("DATE '2024-07-01'", date(2024, 7, 1)),
    ],
)
def test_layout_maps_custom_names_and_types(spark, tmp_path, paid_at, day):
    table_queries = {
        "ARTICLES": "SELECT explode(array(1, 1, NULL)) AS ID",
        "RECEIPTS": f"SELECT 5 AS ID, {paid_at} AS PAID_AT",
        "RECEIPT_ITEMS": "SELECT ID, 5 AS RECEIPT, 1 AS ARTICLE, 0.25 AS UNITS FROM range(3)",
    }
    for table_name, query in table_queries.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{table_name}.parquet")
    layout = replace(POS_LAYOUT, time_zone="America/New_York")
    sales = read_sales_with_layout(spark, tmp_path, layout)
    assert sales.products.collect() == [(1,)]
    totals_df = daily_totals(join_sale_headers(sales.lines, sales.headers))
    assert totals_df.collect() == [(1, day, 3, Decimal("0.75"))]
