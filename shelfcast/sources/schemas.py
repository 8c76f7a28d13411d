"""Input table schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame

_PRODUCT_SCHEMA = "product_id bigint, product_name string, description string"
_HEADER_SCHEMA = (
    "sale_id bigint, sold_at timestamp_ntz, recorded_at timestamp_ntz, note string"
)
_LINE_SCHEMA = "line_id bigint, sale_id bigint, product_id bigint, quantity int"
_CHANGE_METADATA_SCHEMA = "change_id bigint, changed_at timestamp_ntz, op string"
_TREE_NODE_FIELDS = "feature: string, threshold: double, left_child: int, right_child: int, sale_share: double"

SCHEMAS = {
    "products": _PRODUCT_SCHEMA,
    "sale_headers": _HEADER_SCHEMA,
    "sale_details": _LINE_SCHEMA,
    "product_changes": f"{_CHANGE_METADATA_SCHEMA}, {_PRODUCT_SCHEMA}",
    "header_changes": f"{_CHANGE_METADATA_SCHEMA}, {_HEADER_SCHEMA}",
    "detail_changes": f"{_CHANGE_METADATA_SCHEMA}, {_LINE_SCHEMA}",
    "forecast_requests": (
        "request_id bigint, requested_at timestamp_ntz, "
        "horizon_days string, top_products string, min_probability string"
    ),
    "forest_trees": f"tree_id bigint, model_name string, nodes array<struct<{_TREE_NODE_FIELDS}>>",
    "model_runs": (
        "run_id bigint, status string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "history_rows bigint, accuracy double, feature_names array<string>"
    ),
    "run_trees": f"tree_id bigint, run_id bigint, nodes array<struct<{_TREE_NODE_FIELDS}>>",
    "run_history": (
        "history_id bigint, run_id bigint, product_id bigint, day date, total_sold bigint, sold int"
    ),
}


class SalesTables(NamedTuple):
    """The product catalog, sale headers and sale lines, or their change logs.

    Each table is unique on its primary key in ``TABLE_KEYS``. All other columns are nullable.
    """

    products: DataFrame
    headers: DataFrame
    lines: DataFrame


# Ordered to match the fields of ``SalesTables``.
TABLE_NAMES = ("products", "sale_headers", "sale_details")
LOG_NAMES = ("product_changes", "header_changes", "detail_changes")
TABLE_KEYS = ("product_id", "sale_id", "line_id")
