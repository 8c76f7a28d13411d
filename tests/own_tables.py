"""Input tables that each job is allowed to read."""

import inspect
from pathlib import Path

SALES_TABLES = ["sale_headers", "sale_details"]
SHOP_TABLES = ["products", *SALES_TABLES]
_MODEL_TABLES = [*SHOP_TABLES, "forest_trees"]
_SALES_LOG_TABLES = ["header_changes", "detail_changes"]
_CHANGE_LOG_TABLES = ["product_changes", *_SALES_LOG_TABLES]
_MODEL_STORE_TABLES = ["model_runs", "run_trees", "run_history"]


def make_data_dir_with_tables(
    table_names: list[str], source_dir: str, target_dir: Path
) -> str:
    for name in table_names:
        (target_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    return str(target_dir)
