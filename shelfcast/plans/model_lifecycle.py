"""Model store jobs: retraining, status reporting and serving directly from the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.features import LAG_FEATURES
from shelfcast.models.fitting import DEFAULT_SETTINGS, ForestSettings
from shelfcast.models.saved import save_forest
from shelfcast.models.store import ModelStore, StoredRun
from shelfcast.models.training import train
from shelfcast.operators.forecast import build_daily_rankings, forecast
from shelfcast.operators.history import load_history
from shelfcast.operators.ranking import with_top_ranks
from shelfcast.operators.reports import published_days
from shelfcast.operators.requests import (
    build_responses_by_run,
    parse_requests,
    active_run_as_of,
)
from shelfcast.parameters import (
    HOLDOUT_YEAR,
    HORIZON_DAYS,
    MIN_PROBABILITY,
    TOP_PRODUCTS,
    MAX_FORECAST_REQUEST,
    ForecastRequest,
)
from shelfcast.sources.inputs import Source, read_change_logs, read_sales, read_table
from shelfcast.sources.scratch import materialize, resolve_output_dir

RETRAINED_MESSAGE = "Modelo reentrenado correctamente"


def retrain_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reload the latest data, retrain the forest and promote it to the active model.

    Any source change logs are applied first. A model that ranks clearly worse than the baseline
    is rejected, and the previous model stays active. Returns one row describing the stored run.
    """
    history = load_history(read_sales(spark, source), read_change_logs(spark, source))
    run = train(history, holdout_year, settings)
    run.require_quality()
    stored_run = ModelStore(spark, resolve_output_dir(spark, output_dir)).save(run)
    return stored_run.record().select(
        "status",
        F.lit(RETRAINED_MESSAGE).alias("message"),
        "history_rows",
        F.lit(history.last_day).alias("last_day"),
        "accuracy",
        "updated_at",
    )


def model_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train at startup and report the model's readiness, last update time and quality.

    The status is read before training (``before``), after training (``trained``) and after a
    simulated restart (``restarted``). A training failure is logged and leaves the status unchanged.
    """
    store_dir = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, store_dir)
    statuses = {"before": store.status()}
    store.try_update(
        lambda: train(load_history(read_sales(spark, source)), holdout_year, settings)
    )
    statuses["trained"] = store.status()
    statuses["restarted"] = ModelStore(spark, store_dir).status()
    status_dfs = (
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in statuses.items()
    )
    return reduce(DataFrame.union, status_dfs)


def retrain_and_serve(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    horizon_days: int = HORIZON_DAYS.default,
    top_products: int = TOP_PRODUCTS.default,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and forecast from the store, then apply the change logs, retrain and forecast again.

    Both forecasts use the same store call, cover every product and are identified by ``run_no``.
    Only each day's top products have a ``rank``.
    """
    request = ForecastRequest(horizon_days, top_products)
    store_dir = resolve_output_dir(spark, output_dir)

    def serve_forecast(run_no: int) -> DataFrame:
        run = ModelStore(spark, store_dir).current()
        df = forecast(run.history(), run.forest(), request.horizon_days).select(
            F.lit(run_no).alias("run_no"),
            *("day", "product_id", "step", *LAG_FEATURES, "sale_probability", "sold"),
        )
        history_rows = F.lit(run.record().first().history_rows).cast("bigint")
        return with_top_ranks(df, request.top_products).withColumn(
            "history_rows", history_rows
        )

    history = load_history(read_sales(spark, source))
    ModelStore(spark, store_dir).save(train(history, holdout_year, settings))
    initial_forecast_df = serve_forecast(1)
    retrain_model(spark, source, store_dir, holdout_year, settings)
    return initial_forecast_df.union(serve_forecast(2))


def stored_model_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the active model's status row without training. An empty store is not an error."""
    return ModelStore(spark, store_dir).status()


def stored_model_forecast(
    spark: SparkSession,
    store_dir: str,
    horizon_days: int = HORIZON_DAYS.default,
    top_products: int = TOP_PRODUCTS.default,
    min_probability: float = MIN_PROBABILITY.default,
) -> DataFrame:
    """Serve a forecast from the active model and its stored history, without reading sales tables.

    Returns one row per day with its ranked products. Does not modify the store.
    """
    request = ForecastRequest(horizon_days, top_products, min_probability)
    run = ModelStore(spark, store_dir).current()
    return published_days(_build_daily_lists_for_run(run, request)).select(
        "day", "run_id", "day_name", "product_count", "products"
    )


def serve_across_retrains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the forecast request log, serving each request from the model active at that time.

    A request is ``rejected`` if invalid, ``untrained`` if no run had finished yet, and otherwise
    ``ok``. One forecast is computed per run used. ``store_dir`` defaults to ``data_dir``.
    """
    runs = ModelStore(spark, store_dir or data_dir).complete_runs()
    active_run_id = active_run_as_of(
        F.col("requested_at"), [(run.finished_at, run.run_id) for run in runs]
    )
    requests_df = read_table(spark, data_dir, "forecast_requests")
    parsed_df = materialize(parse_requests(requests_df, active_run_id.alias("run_id")))
    used_run_ids = {
        row.run_id
        for row in parsed_df.filter("is_valid").select("run_id").distinct().collect()
    }
    ranking_dfs = [
        _build_daily_lists_for_run(run, MAX_FORECAST_REQUEST)
        for run in runs
        if run.run_id in used_run_ids
    ]
    return build_responses_by_run(parsed_df, ranking_dfs)


def stored_model_export(
    spark: SparkSession, store_dir: str, data_dir: str, model_name: str | None = None
) -> DataFrame:
    """Export the active model to the saved models in ``data_dir`` for comparison.

    ``model_name`` defaults to a name based on the run ID, such as ``run_3``. Returns the run's
    record with that name.
    """
    run = ModelStore(spark, store_dir).current()
    name = model_name or f"run_{run.run_id}"
    save_forest(run.forest(), data_dir, name)
    return run.record().withColumn("model_name", F.lit(name))


def _build_daily_lists_for_run(run: StoredRun, request: ForecastRequest) -> DataFrame:
    rankings_df = build_daily_rankings(run.history(), run.forest(), request)
    return rankings_df.withColumn("run_id", F.lit(run.run_id).cast("bigint"))
