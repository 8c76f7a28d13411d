"""Mapping from a shop's source tables to the canonical schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfcast.functions.dates import utc_to_local_ntz, to_utc_ntz
from shelfcast.sources.schemas import TABLE_KEYS, SalesTables
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class Layout:
    """Source names of the tables and columns needed for forecasting.

    Quantities may be of any numeric type. Sale times may be dates or timestamps; time zone-aware
    timestamps are converted to ``time_zone``. ``line_id`` is ``None`` if lines have no primary key.
    """

    products: str = "products"
    product_id: str = "product_id"
    headers: str = "sale_headers"
    sale_id: str = "sale_id"
    sold_at: str = "sold_at"
    lines: str = "sale_details"
    line_id: str | None = "line_id"
    line_sale_id: str = "sale_id"
    line_product_id: str = "product_id"
    quantity: str = "quantity"
    time_zone: str = "UTC"

    def columns(self) -> list[tuple[str, dict[str, str]]]:
        """Return each table's name and canonical-to-source column mapping, key columns first."""
        line_key = {"line_id": self.line_id} if self.line_id else {}
        line_values = {
            "sale_id": self.line_sale_id,
            "product_id": self.line_product_id,
            "quantity": self.quantity,
        }
        return [
            (self.products, {"product_id": self.product_id}),
            (self.headers, {"sale_id": self.sale_id, "sold_at": self.sold_at}),
            (self.lines, line_key | line_values),
        ]

    def standardize(
        self, products: DataFrame, headers: DataFrame, lines: DataFrame
    ) -> SalesTables:
        """Cast already renamed columns to the canonical types and deduplicate products."""
        sold_at = F.col("sold_at")
        if isinstance(headers.schema["sold_at"].dataType, TimestampType):
            sold_at = utc_to_local_ntz(to_utc_ntz(sold_at), self.time_zone)
        return SalesTables(
            materialize(_cast_ids_to_bigint(products).dropna().distinct()),
            _cast_ids_to_bigint(headers).withColumn(
                "sold_at", sold_at.cast("timestamp_ntz")
            ),
            _cast_ids_to_bigint(lines),
        )


def _cast_ids_to_bigint(df: DataFrame) -> DataFrame:
    id_columns = [name for name in df.columns if name in TABLE_KEYS]
    return df.withColumns({name: F.col(name).cast("bigint") for name in id_columns})
