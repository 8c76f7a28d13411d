"""Small shop datasets for tests. All rows, text and models are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Tables = Mapping[str, Sequence[tuple]]

_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT, _TIME = pa.string(), pa.timestamp("us")
_PRODUCT_FIELDS = {"product_id": _ID, "product_name": _TEXT, "description": _TEXT}
_HEADER_FIELDS = {"sale_id": _ID, "sold_at": _TIME, "recorded_at": _TIME, "note": _TEXT}
_LINE_FIELDS = {"line_id": _ID, "sale_id": _ID, "product_id": _ID, "quantity": _INT}
_CHANGE_METADATA_FIELDS = {"change_id": _ID, "changed_at": _TIME, "op": _TEXT}
_PARAMETER_FIELDS = dict.fromkeys(
    ["horizon_days", "top_products", "min_probability"], _TEXT
)
_SPLIT_FIELDS = {
    "feature": _TEXT,
    "threshold": _REAL,
    "left_child": _INT,
    "right_child": _INT,
}
TREE_NODES_TYPE = pa.list_(pa.struct(_SPLIT_FIELDS | {"sale_share": _REAL}))
_FIELDS_BY_TABLE = {
    "products": _PRODUCT_FIELDS,
    "sale_headers": _HEADER_FIELDS,
    "sale_details": _LINE_FIELDS,
    "product_changes": _CHANGE_METADATA_FIELDS | _PRODUCT_FIELDS,
    "header_changes": _CHANGE_METADATA_FIELDS | _HEADER_FIELDS,
    "detail_changes": _CHANGE_METADATA_FIELDS | _LINE_FIELDS,
    "forecast_requests": {
        "request_id": _ID,
        "requested_at": _TIME,
        **_PARAMETER_FIELDS,
    },
    "forest_trees": {"tree_id": _ID, "model_name": _TEXT, "nodes": TREE_NODES_TYPE},
    "model_runs": {"run_id": _ID, "status": _TEXT, "finished_at": _TIME},
    "run_trees": {"tree_id": _ID, "run_id": _ID, "nodes": TREE_NODES_TYPE},
    "run_history": {"run_id": _ID, "product_id": _ID, "day": pa.date32(), "sold": _INT},
    "part": {"p_partkey": _ID},
    "orders": {"o_orderkey": _ID, "o_orderdate": _TIME},
    "lineitem": {"l_orderkey": _ID, "l_partkey": _ID, "l_quantity": _REAL},
}

# Sampling range for each feature's split thresholds.
FEATURE_RANGES = {
    "product_id": (-5, 70),
    "year": (2022, 2025),
    "month": (1, 12),
    "day_of_year": (1, 366),
    "day_of_week": (0, 6),
    "is_weekend": (0, 0),
    "sold_lag_1": (0, 0),
    "sold_last_7": (0, 6),
    "sold_last_30": (0, 20),
}

CHANGED_AT = datetime(2025, 3, 1)


def write_shop(data_dir: Path, tables: Tables) -> str:
    """Write a shop dataset as Parquet and return its directory.

    ``forest_trees`` defaults to ``make_saved_models()``; other omitted tables are empty.
    """
    defaults = dict.fromkeys(_FIELDS_BY_TABLE, ()) | {
        "forest_trees": make_saved_models()
    }
    for table_name, rows in (defaults | tables).items():
        append_parquet_file(data_dir, table_name, rows)
    return str(data_dir)


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append one Parquet file to a table, filling missing trailing values with nulls."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_FIELDS_BY_TABLE[table_name], row)) for row in rows]
    final_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    staging_path = table_dir / "_incoming"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(_FIELDS_BY_TABLE[table_name])),
        staging_path,
    )
    staging_path.rename(final_path)


def make_sales_tables(
    products: Iterable[int], sales: Iterable[tuple[int, date]]
) -> Tables:
    """Build a product catalog, plus a header and a single-unit line for each (product, day)."""
    sales = list(sales)
    return {
        "products": [(product,) for product in products],
        "sale_headers": [
            (n, datetime.combine(day, time(12))) for n, (_, day) in enumerate(sales)
        ],
        "sale_details": [(n, n, product, 1) for n, (product, _) in enumerate(sales)],
    }


def days_between(start_date: date, end_date: date) -> list[date]:
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


FIVE_DAY_TABLES = {
    "products": [(1,), (2,), (3,)],
    "sale_headers": [
        (1, datetime(2023, 12, 29, 9)),
        (2, datetime(2023, 12, 29, 23, 59, 59)),
        (3, datetime(2023, 12, 31)),
        (4, datetime(2024, 1, 1, 12)),
        (5, datetime(2024, 1, 2, 8)),
        (6, None),
        (
            7,
            datetime(2024, 1, 9, 10),
        ),  # Has no sale lines, so it does not extend the date range.
    ],
    "sale_details": [
        (1, 1, 1, 2),
        (2, 2, 1, 3),
        (3, 2, 2, 1),
        (4, 3, 2, 4),
        (5, 3, 2, -4),  # Reverses the previous line.
        (6, 3, 1, None),
        (7, 4, 1, 1),
        (8, 4, 2, -1),
        (9, 5, 99, 7),  # Not in the catalog, but still extends the date range.
        (10, 6, 1, 9),
        (11, 42, 1, 5),  # No matching header.
    ],
}


def make_patterned_tables() -> Tables:
    """Build 2022-2024 sales: product 1 sells daily, 2 on weekends, 3 on Mondays and 4 never."""
    weekdays = {1: range(7), 2: (5, 6), 3: (0,), 4: ()}
    days = days_between(date(2022, 1, 1), date(2024, 12, 31))
    sales = [(p, day) for p in weekdays for day in days if day.weekday() in weekdays[p]]
    return make_sales_tables(weekdays, sales)


def make_random_tree(
    rng: random.Random, max_depth: int, leaf_probability: float = 0.15
) -> list[tuple]:
    """Build the nodes of a random tree with thresholds both on and between feature values.

    Sale shares are multiples of 1/32, so floating-point sums are exact in any order.
    """
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        sale_share = rng.choice([0, 16, 32, 32, 32, rng.randrange(33)]) / 32
        nodes.append((None, None, None, None, sale_share))
        if remaining_depth and rng.random() >= leaf_probability:
            feature = rng.choice(list(FEATURE_RANGES))
            threshold = rng.randint(*FEATURE_RANGES[feature]) + rng.choice([0.0, 0.5])
            children = rng.sample(
                [
                    build_subtree(remaining_depth - 1),
                    build_subtree(remaining_depth - 1),
                ],
                2,
            )
            nodes[node_index] = (feature, threshold, *children, sale_share)
        return node_index

    build_subtree(max_depth)
    return nodes


def make_saved_models() -> list[tuple]:
    """Build small forests whose probabilities often tie or hit 0, 0.5, 1 and rounding midpoints."""
    rng = random.Random(11)
    depths_by_model = {
        "current": (4, 5, 6, 8),
        "Current": (0,),
        "it's `next`": (0, 3, 5),
    }
    trees = [
        (name, make_random_tree(rng, depth, 0.05))
        for name, depths in depths_by_model.items()
        for depth in depths
    ]
    return [
        (tree_id, *tree)
        for tree_id, tree in zip(rng.sample(range(-9, 99), len(trees)), trees)
    ]


def make_edge_case_tables() -> Tables:
    """Build 15 months of shop data with edge-case rows, skewed toward one sale and one product."""
    rng = random.Random(7)
    catalog = [-3, 0, *range(5, 60), 2**33, 2**62]
    sold_products = [*catalog[:40], *catalog[45:], 61, 62]
    days = days_between(date(2023, 10, 20), date(2025, 1, 12))
    open_days = [day for day in days if day.weekday() != 2 and day.month != 8]
    times_of_day = [time.min, time.max, time(4, 30), time(13)]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def make_header(sale_id: int) -> tuple:
        day = rng.choice(open_days[-25:] if sale_id % 4 == 0 else open_days[1:])
        sold_at = datetime.combine(day, rng.choice(times_of_day))
        delay = timedelta(rng.choice([0, 0, 0, 0, -2, 1, 2, 7, 8, 60]))
        return (
            sale_id,
            maybe_null(sold_at),
            maybe_null(sold_at + delay),
            maybe_null('a "note"\nüñ'),
        )

    def make_line(line_id: int) -> tuple:
        sale_id = 4 if line_id % 3 == 0 else rng.randrange(1, 740)
        product_id = 7 if rng.random() < 1 / 3 else rng.choice(sold_products)
        quantity = rng.choice([1, 1, 1, 2, 5, 0, -1, -2, 2**31 - 1, -(2**31)])
        return (
            line_id,
            maybe_null(sale_id),
            maybe_null(product_id),
            maybe_null(quantity),
        )

    def make_change_log(
        rows: Sequence[tuple], final_changes: Sequence[tuple] = ()
    ) -> list[tuple]:
        operations = rng.choices(["insert", "update", "delete", "DELETE"], k=len(rows))
        changes = [
            (op, *(row[:1] if op == "delete" else row))
            for op, row in zip(operations, rows)
        ]
        events = [
            (n, CHANGED_AT - timedelta(n), *c)
            for n, c in enumerate([*changes, *final_changes])
        ]
        events_with_duplicates = events + events[::7]
        return rng.sample(events_with_duplicates, len(events_with_duplicates))

    # Sale 0 is the only sale on the first day, and its line has a null product ID.
    first_header = (0, datetime.combine(days[0], time(9)))
    first_line = (0, 0, None, None)
    headers = [
        first_header,
        *map(make_header, range(1, 700)),
        (800, datetime(2025, 1, 30)),
    ]
    lines = [first_line, *map(make_line, range(1, 6000))]
    raw_params = [
        None,
        None,
        "3",
        " 12 ",
        "+030",
        "50",
        "0",
        "1",
        ".5",
        "9e-1",
        "",
        "x",
        "1,0",
        "٣",
    ]
    requests = [(n, CHANGED_AT, *rng.choices(raw_params, k=3)) for n in range(400)]
    return {
        "products": [
            (product, maybe_null("name"), maybe_null("text")) for product in catalog
        ],
        "sale_headers": headers,
        "sale_details": lines,
        "product_changes": make_change_log(
            [(rng.randrange(50, 70), "renamed") for _ in range(12)],
            [("insert", 61), ("delete", 9)],
        ),
        "header_changes": make_change_log(
            [make_header(rng.choice([4, rng.randrange(1, 760)])) for _ in range(120)],
            [("delete", 0)],
        ),
        "detail_changes": make_change_log(
            [make_line(rng.choice([5, rng.randrange(1, 6200)])) for _ in range(500)],
            [("insert", 7000, 800, None, 1)],
        ),
        "forecast_requests": requests + requests[::9] + [requests[0]] * 200,
        "part": [(product,) for product in catalog],
        "orders": [row[:2] for row in headers],
        "lineitem": [
            (row[1], row[2], math.nan if row[3] == 5 else row[3]) for row in lines
        ],
    }
