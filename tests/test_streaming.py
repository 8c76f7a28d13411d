"""Tests that streaming jobs match batch results regardless of ordering, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.cli import JOBS
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.tables import AppendTable
from shelfcast.streaming.runner import MicroBatchConfig
from tests import shops
from tests.comparing import assert_matches_reference_sql, get_file_mtimes
from tests.faults import dying_after_commit

# Job name -> (streamed input tables, table whose commit is followed by an injected crash).
STREAMS = {
    "stream_sales_join": (["sale_details", "sale_headers"], "matched_lines"),
    "stream_daily_sales": (["sale_details"], "daily_totals"),
    "stream_change_totals": (["header_changes", "detail_changes"], "daily_totals"),
    "stream_late_sales": (["sale_headers"], "delay_counts"),
    "stream_next_day_scores": (["sale_details"], "recent_totals"),
    "stream_request_answers": (["forecast_requests"], "answers"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_reference_after_crash_and_restart(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(AppendTable, "fan_in", 2)
    streamed_tables, crash_table = STREAMS[name]
    tables = shops.make_edge_case_tables()
    rng = random.Random(name)
    shuffled_rows = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in streamed_tables
    }
    initial_rows = {table: rows[::3] for table, rows in shuffled_rows.items()}
    data_dir = shops.write_shop(tmp_path / "data", tables | initial_rows)
    output_dir = tmp_path / "output"

    def run_job():
        return JOBS[name](
            spark, data_dir, output_dir, MicroBatchConfig(files_per_batch=1)
        )

    assert run_job().count() > 0
    for batch_index in (1, 2):
        for table, rows in shuffled_rows.items():
            shops.append_parquet_file(data_dir, table, rows[batch_index::3])
    with dying_after_commit(crash_table):
        run_job()
    assert_matches_reference_sql(run_job(), name, data_dir)

    mtimes_before_rerun = get_file_mtimes(output_dir)
    run_job()
    assert get_file_mtimes(output_dir) == mtimes_before_rerun


@pytest.mark.parametrize("name", STREAMS)
def test_empty_stream_matches_reference(spark, tmp_path, name):
    tables = shops.FIVE_DAY_TABLES | dict.fromkeys(STREAMS[name][0], [])
    data_dir = shops.write_shop(tmp_path, tables)
    assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)


def test_buffered_lines_are_written_once_and_matches_evicted_on_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "fan_in", 4)
    data_dir = shops.write_shop(
        tmp_path / "data", shops.FIVE_DAY_TABLES | {"sale_headers": []}
    )
    headers = shops.FIVE_DAY_TABLES["sale_headers"]
    for batch_index in range(3):
        shops.append_parquet_file(data_dir, "sale_headers", headers[batch_index::3])
    matched_df = JOBS["stream_sales_join"](
        spark, data_dir, tmp_path, MicroBatchConfig(files_per_batch=1)
    )
    assert_matches_reference_sql(matched_df, "stream_sales_join", data_dir)
    buffer_table = AppendTable(
        spark, f"{tmp_path}/sales_join/waiting_lines", SCHEMAS["sale_details"]
    )
    assert (buffer_table.read(0).count(), buffer_table.appended_after(0).count()) == (
        11,
        0,
    )
    assert buffer_table.read().collect() == [(11, 42, 1, 5)]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    lines = shops.FIVE_DAY_TABLES["sale_details"]
    data_dir = shops.write_shop(
        tmp_path, shops.FIVE_DAY_TABLES | {"sale_details": lines[:4]}
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_daily_sales"],
            spark,
            data_dir,
            pace=MicroBatchConfig(1, "1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            shops.append_parquet_file(data_dir, "sale_details", lines[4:])
            # Wait twice: the first call can return on a file listing started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_reference_sql(future.result(), "stream_daily_sales", data_dir)
