"""JDBC reader for sales data in a relational database.

With ``read_sales``, the database only scans key ranges, so joins and aggregations scale with the
cluster. ``read_totals`` pushes both down to the database and transfers no individual sales.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.errors import DatabaseUnavailableError
from shelfcast.sources.layout import Layout
from shelfcast.sources.schemas import SalesTables
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class Database:
    """Connection settings and table layout for the shop's database.

    ``properties``, such as ``user`` and ``password``, are passed to Spark's JDBC source. They and
    the URL are excluded from ``repr`` because either can contain credentials. Each table is read
    over at most ``connections`` connections, each closed when its task ends. ``min_range_rows`` is
    the approximate minimum number of rows per key range.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    layout: Layout = Layout()
    connections: int = 8
    min_range_rows: int = 5_000

    def read_sales(self, spark: SparkSession) -> SalesTables:
        """Read the columns needed for forecasting. Later filters are pushed down to the database."""
        tables = []
        for table, column_mapping in self.layout.columns():
            select_list = ", ".join(
                f"{source} AS {target}" for target, source in column_mapping.items()
            )
            key = next(iter(column_mapping))
            df = self.read_query(
                spark, f"SELECT {select_list} FROM {table}", split_by=key
            )
            tables.append(df.toDF(*column_mapping))
        return self.layout.standardize(*tables)

    def read_totals(self, spark: SparkSession) -> DataFrame:
        """Materialize ``total_sold`` per ``product_id`` and ``day``, keeping groups with null keys.

        Each connection aggregates one range of products. Time zone-aware sale timestamps are
        converted to dates in the database session's time zone.
        """
        layout = self.layout
        product, quantity = f"l.{layout.line_product_id}", f"l.{layout.quantity}"
        day = f"CAST(h.{layout.sold_at} AS DATE)"
        lines_query = f"SELECT {product} AS product_id, {quantity} AS quantity FROM {layout.lines} l"
        cuts = self._range_starts(spark, lines_query, "product_id")[1:]
        with _translate_database_errors():
            is_integral = isinstance(
                self._load(spark, lines_query).schema[1].dataType, IntegralType
            )
            if is_integral:
                quantity = f"CAST({quantity} AS DECIMAL(20))"
            queries = (
                f"SELECT {product} AS product_id, {day} AS sale_day, SUM({quantity}) AS total_sold "
                f"FROM {layout.lines} l JOIN {layout.headers} h "
                f"ON l.{layout.line_sale_id} = h.{layout.sale_id} "
                f"WHERE {predicate} GROUP BY {product}, {day}"
                for predicate in _build_range_predicates(product, cuts) or ["1 = 1"]
            )
            totals = reduce(
                DataFrame.union, (self._load(spark, query) for query in queries)
            )
            totals = totals.toDF("product_id", "day", "total_sold").select(
                F.col("product_id").cast("bigint"),
                "day",
                F.col("total_sold").cast("bigint" if is_integral else "double"),
            )
            return materialize(
                totals.fillna(0, "total_sold").coalesce(self.connections)
            )

    def read_catalog(self, spark: SparkSession) -> DataFrame:
        """Materialize the distinct, non-null ``product_id`` values in the catalog."""
        query = (
            f"SELECT {self.layout.product_id} AS product_id FROM {self.layout.products}"
        )
        ids = self.read_query(spark, query, split_by="product_id").toDF("product_id")
        with _translate_database_errors():
            return materialize(
                ids.select(F.col("product_id").cast("bigint")).dropna().distinct()
            )

    def read_query(self, spark: SparkSession, query: str, split_by: str) -> DataFrame:
        """Read a SQL query in parallel, range-partitioned on the integer column ``split_by``."""
        lower_bounds = self._range_starts(spark, query, split_by)
        predicates = _build_range_predicates(split_by, cuts=lower_bounds[1:])
        return self._load(spark, query, predicates).coalesce(self.connections)

    def _range_starts(self, spark: SparkSession, query: str, key: str) -> list[int]:
        """Return the lower bounds of key ranges with similar row counts.

        IDs have gaps, so equal-width ranges can be heavily skewed. Oversized ranges are therefore
        split again.
        """
        stats_select = f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT(*) AS row_total"
        [overall_stats] = self._fetch(spark, f"{stats_select} FROM ({query}) q")
        if not overall_stats[2]:
            return []
        target_rows = max(int(overall_stats[2]) / self.connections, self.min_range_rows)

        lower_bounds, pending = [], [overall_stats]
        while pending:
            low, high, row_count = map(int, pending.pop())
            if row_count <= 2 * target_rows or low == high:
                lower_bounds.append(low)
                continue
            width = max((high - low) // math.ceil(row_count / target_rows), 1)
            pending += self._fetch(
                spark,
                f"{stats_select} FROM (SELECT {key}, FLOOR({key} / {width}) AS key_range "
                f"FROM ({query}) q WHERE {key} BETWEEN {low} AND {high}) r GROUP BY key_range",
            )
        return sorted(lower_bounds)

    def _fetch(self, spark: SparkSession, query: str) -> list[Row]:
        with _translate_database_errors():
            return self._load(spark, query).collect()

    def _load(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url,
            f"({query}) source_rows",
            predicates=predicates,
            properties=properties,
        )


def _build_range_predicates(key: str, cuts: list[int]) -> list[str] | None:
    """Build non-overlapping range predicates that cover every row, including null keys."""
    if not cuts:
        return None
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(cuts)
    ]
    return [
        f"{key} < {cuts[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {cuts[-1]}",
    ]


@contextmanager
def _translate_database_errors() -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise DatabaseUnavailableError(
            f"Cannot read the sales database: {reason}"
        ) from error
