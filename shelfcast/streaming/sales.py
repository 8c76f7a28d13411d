"""Streaming jobs that incrementally join and aggregate sales data."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import recording_delay_days
from shelfcast.functions.features import is_sale
from shelfcast.operators.daily import (
    join_sale_headers,
    compute_net_totals,
    filter_to_key_range,
)
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import read_table
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import resolve_output_dir, create_small_df
from shelfcast.sources.tables import QUARANTINE, AppendTable, KeyedTable
from shelfcast.state.journal import combine_logs
from shelfcast.state.totals import MaintainedTotals, TotalsTable
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    read_stream,
    run_stream,
)


def stream_sales_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the sale line and header streams, regardless of arrival order.

    A line is buffered only until its header arrives. Spark's built-in stream-stream join would keep
    every line in state indefinitely and send all lines with a hot ``sale_id`` to a single task.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/sales_join"
    line_schema = SCHEMAS["sale_details"]
    headers_table = AppendTable(
        spark, f"{job_dir}/headers", "sale_id bigint, sold_at timestamp_ntz"
    )
    matched_table = AppendTable(
        spark,
        f"{job_dir}/matched_lines",
        f"{line_schema}, sold_at timestamp_ntz, day date",
    )

    def get_unmatched_lines(lines: DataFrame) -> DataFrame:
        return lines.join(
            filter_to_key_range(headers_table.read(), of=lines), "sale_id", "left_anti"
        )

    # Each header arrives only once, so matched lines can safely stay here until compaction.
    pending_table = AppendTable(
        spark, f"{job_dir}/waiting_lines", line_schema, keep=get_unmatched_lines
    )

    def join_batch(batch: DataFrame, number: int) -> None:
        sale_ids = _append_headers(batch, headers_table, number)
        new_headers = headers_table.appended_after(number - 1)
        new_lines = batch.filter(~F.col("is_header")).drop("is_header", "sold_at")
        if matched_table.has_reached(number):
            # Replayed batch: its matches are committed, so only its pending lines can be missing.
            pending_table.append(get_unmatched_lines(new_lines), number)
            return
        headers = filter_to_key_range(
            headers_table.read(), of=sale_ids.filter(~F.col("is_header"))
        )
        pending_lines = filter_to_key_range(
            pending_table.read(number - 1), of=sale_ids.filter("is_header")
        )
        joined_pending = join_sale_headers(pending_lines, new_headers)
        is_unmatched = headers["sale_id"].isNull()
        joined_new = join_sale_headers(new_lines, headers, "left").withColumn(
            QUARANTINE, is_unmatched
        )
        matched_table.append(
            joined_new.unionByName(joined_pending, allowMissingColumns=True), number
        )
        pending_table.append(matched_table.set_aside_after(number - 1), number)

    header_stream = read_stream(spark, data_dir, "sale_headers", pace).select(
        "sale_id", "sold_at", F.lit(True).alias("is_header")
    )
    line_stream = (
        read_stream(spark, data_dir, "sale_details", pace)
        .filter(F.col("sale_id").isNotNull())
        .withColumn("is_header", F.lit(False))
    )
    combined_stream = line_stream.unionByName(header_stream, allowMissingColumns=True)
    run_stream(combined_stream, join_batch, job_dir, pace)
    return matched_table.read()


def _append_headers(
    batch: DataFrame, headers_table: AppendTable, number: int
) -> DataFrame:
    """Append a batch's headers and return rows spanning its ``sale_id`` range per ``is_header``.

    Every action on a micro-batch rescans its files, so the ranges are observed during the write.
    """
    if headers_table.has_reached(number):
        return batch
    is_header = F.col("is_header")
    observation = Observation()
    agg_specs = [(side, agg_fn) for side in (True, False) for agg_fn in (F.min, F.max)]
    metrics = [
        agg_fn(F.when(is_header == side, F.col("sale_id")))
        for side, agg_fn in agg_specs
    ]
    headers_table.append(
        batch.observe(observation, F.array(*metrics).alias("ids")).filter(is_header),
        number,
    )
    rows = [
        (side, sale_id) for (side, _), sale_id in zip(agg_specs, observation.get["ids"])
    ]
    return create_small_df(
        batch.sparkSession, rows, "is_header boolean, sale_id bigint"
    ).coalesce(1)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update daily product totals and sale labels as sale lines arrive.

    Late lines are always counted, so a product return can reset an earlier day's label to 0. Only
    headers present at job startup are used; ``stream_sales_join`` handles late-arriving headers.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_sales"
    headers = read_table(spark, data_dir, "sale_headers")
    totals_table = TotalsTable(spark, f"{job_dir}/daily_totals")

    def update_totals(lines: DataFrame, number: int) -> None:
        with shuffles_sized_for(lines):
            totals_table.add(
                compute_net_totals(lines, filter_to_key_range(headers, of=lines)),
                number,
            )

    lines = read_stream(spark, data_dir, "sale_details", pace).drop("line_id")
    run_stream(lines, update_totals, job_dir, pace)
    return totals_table.of_products().withColumn(
        "sold", is_sale(F.col("total_sold")).cast("int")
    )


def stream_change_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Update daily totals from the header and line CDC streams.

    Changes may be duplicated or out of order; an older change never overwrites a newer one. When
    the base tables have a new snapshot, the logs are reprocessed from the beginning.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/change_totals"
    totals = MaintainedTotals(spark, data_dir, job_dir, snapshot_id)
    log_names = ("header_changes", "detail_changes")
    logs = [read_stream(spark, data_dir, name, pace) for name in log_names]
    checkpoint_root = f"{job_dir}/base-{totals.journal.base_version}"
    run_stream(
        combine_logs(logs, log_names),
        lambda changes, _: totals.apply(changes),
        checkpoint_root,
        pace,
    )
    return totals.table.of_products().drop("line_count")


def stream_late_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track recording delays per sale date to help determine when a day's data is complete.

    The streaming state is only one row per day, so it can be retained indefinitely.
    """
    delay = F.col("delay")
    delay_counts = (
        read_stream(spark, data_dir, "sale_headers", pace)
        .filter(F.col("sold_at").isNotNull())
        .withColumn("day", F.col("sold_at").cast("date"))
        .withColumn("delay", recording_delay_days(F.col("day"), F.col("recorded_at")))
        .groupBy("day")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(delay == 0).alias("on_time"),
            F.count_if(delay == 1).alias("next_day"),
            F.count_if(delay.between(2, 7)).alias("within_week"),
            F.count_if(delay > 7).alias("after_week"),
            F.max(delay).alias("max_delay_days"),
        )
    )
    job_dir = f"{resolve_output_dir(spark, output_dir)}/late_sales"
    table = KeyedTable(spark, f"{job_dir}/delay_counts", delay_counts.schema, ["day"])
    # Rewrite replayed batches instead of skipping them, since running the batch rebuilds the state.
    run_stream(
        delay_counts, lambda changed_days, _: table.upsert(changed_days), job_dir, pace
    )
    return table.read()
