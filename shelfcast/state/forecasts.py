"""Persisted forecasts: the latest per product and day, and forecasts that resume across runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import is_predicted_sale
from shelfcast.models.forest import Forest
from shelfcast.operators.daily import PRODUCT_DAY_KEY
from shelfcast.operators.forecast import forecast_recursively
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import get_sale_bitmasks
from shelfcast.sources.outputs import publish_table, get_published_path
from shelfcast.sources.tables import AppendTable, KeyedTable

_LATEST_SCHEMA = """
    day date, product_id bigint, origin_day date, step int,
    sale_probability double, will_sell boolean
"""
_STEP_SCHEMA = """
    day date, product_id bigint, step int, sale_probability double, sold int, trail bigint
"""


class LatestForecasts(KeyedTable):
    """The forecast with the latest origin date for each product and day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _LATEST_SCHEMA, PRODUCT_DAY_KEY)

    def publish(self, forecast_df: DataFrame, origin_day: date) -> None:
        """Upsert the forecast from ``origin_day``, skipping keys that already have a later origin."""
        origin = date_literal(origin_day)
        newer_df = self.read().filter(
            (F.col("day") > origin) & (F.col("origin_day") > origin)
        )
        updates_df = forecast_df.withColumn(
            "will_sell", is_predicted_sale(F.col("sale_probability"))
        )
        self.upsert(updates_df.join(newer_df, PRODUCT_DAY_KEY, "left_anti"))


class ResumableForecast:
    """A forecast that checkpoints its completed days, versioned by the last completed step.

    Each row includes its sales bitmask (``trail``) and the model is saved alongside, so resuming
    needs only this directory and is unaffected by later changes to the sales or the active model.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._model_folder = f"{folder}/trees"
        self._steps = AppendTable(spark, f"{folder}/steps", _STEP_SCHEMA)

    @property
    def finished_steps(self) -> int:
        return self._steps.version or 0

    def start(self, history: SalesHistory, forest: Forest, last_step: int) -> None:
        """Save the model and forecast through ``last_step``. No-op if any steps already exist."""
        if not self.finished_steps:
            publish_table(forest.trees, self._model_folder)
            self._add_steps(
                get_sale_bitmasks(history, [history.last_day]), forest, last_step
            )

    def resume(self, last_step: int) -> None:
        """Resume from the last completed step through ``last_step``. No-op if already reached."""
        finished_steps = self.finished_steps
        if finished_steps < last_step:
            trees = self._spark.read.parquet(
                get_published_path(self._spark, self._model_folder)
            )
            checkpoint_df = self._steps.appended_after(finished_steps - 1).filter(
                F.col("step") == finished_steps
            )
            self._add_steps(
                checkpoint_df.select(*PRODUCT_DAY_KEY, "trail"),
                Forest(trees),
                last_step,
            )

    def read(self) -> DataFrame:
        return self._steps.read().drop("trail")

    def _add_steps(
        self, initial_state_df: DataFrame, forest: Forest, last_step: int
    ) -> None:
        finished_steps = self.finished_steps
        forecast_df = forecast_recursively(
            initial_state_df, forest, last_step - finished_steps
        )
        self._steps.append(
            forecast_df.withColumn("step", F.col("step") + finished_steps),
            version=last_step,
        )
