"""Model store that persists each training run's trees, recent history and metadata in three tables.

A run is committed by writing its metadata last, with a success status. Failed or interrupted runs
therefore have no visible effect, and a model is never paired with another run's history. The store
keeps no in-memory state and assumes a single writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError, ModelUnavailableError
from shelfcast.functions.dates import to_utc_ntz, from_utc_ntz
from shelfcast.models.forest import Forest
from shelfcast.models.training import TrainingRun
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import get_recent_rows
from shelfcast.sources.folders import is_file
from shelfcast.sources.inputs import read_optional_table, read_table, table_path
from shelfcast.sources.scratch import materialize, create_small_df

logger = logging.getLogger(__name__)

_RUNS, _TREES, _HISTORY = _TABLES = ("model_runs", "run_trees", "run_history")
_STATUS_OK = "ok"
_STATUS_SCHEMA = "updated_at timestamp, history_rows bigint, accuracy double"


@dataclass(frozen=True)
class StoredRun:
    """A completed training run. ``finished_at`` is in UTC."""

    spark: SparkSession
    folder: str
    run_id: int
    finished_at: datetime

    def record(self) -> DataFrame:
        """Return the metadata row: timestamps, panel size, holdout accuracy and feature names."""
        return self._rows(_RUNS).withColumn(
            "updated_at", from_utc_ntz(F.col("finished_at"))
        )

    def forest(self) -> Forest:
        return Forest(self._rows(_TREES))

    def history(self) -> SalesHistory:
        """Return the last day of the run's history, with the lookback labels needed to forecast.

        Includes every product with at least one stored day. A missing day counts as no sale.
        Duplicate rows for a day count as a single sale if any of them is a sale.
        """
        totals_df = self._rows(_HISTORY).select(
            "product_id", "day", F.col("sold").alias("total_sold")
        )
        history = SalesHistory.of_totals(
            totals_df, materialize(totals_df.select("product_id").distinct())
        )
        return history.during(history.calendar.tail(1))

    def _rows(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table).filter(
            F.col("run_id") == self.run_id
        )


class ModelStore:
    """Stores training runs in a directory. The most recently completed run is the current one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def complete_runs(self) -> list[StoredRun]:
        """Return successful runs that have trees and history, sorted by finish time, then ID."""
        runs_df, trees_df, history_df = map(self._read, _TABLES)
        complete_df = (
            runs_df.filter(
                (F.col("status") == _STATUS_OK) & F.col("finished_at").isNotNull()
            )
            .join(trees_df.select("run_id").distinct(), "run_id", "left_semi")
            .join(history_df.select("run_id").distinct(), "run_id", "left_semi")
        )
        return [
            StoredRun(self._spark, self._folder, run_id, finished_at)
            for finished_at, run_id in sorted(
                complete_df.select("finished_at", "run_id").collect()
            )
        ]

    def current(self) -> StoredRun:
        """Return the latest completed run, or raise ``ModelUnavailableError`` if there is none."""
        runs = self.complete_runs()
        if not runs:
            raise ModelUnavailableError("No model has been trained yet")
        return runs[-1]

    def status(self) -> DataFrame:
        """Return one row with the model's readiness, update time, history size and accuracy."""
        try:
            metadata_df = self.current().record()
        except ModelUnavailableError:
            metadata_df = create_small_df(self._spark, [(None,) * 3], _STATUS_SCHEMA)
        return metadata_df.select(
            F.lit("ok").alias("status"),
            F.col("updated_at").isNotNull().alias("is_trained"),
            "updated_at",
            "history_rows",
            "accuracy",
        )

    def save(self, run: TrainingRun) -> StoredRun:
        """Save a run and make it the current one."""
        if any(
            is_file(self._spark, table_path(self._folder, table)) for table in _TABLES
        ):
            raise InvalidParameterError(
                f"To add a run, {self._folder} needs its tables as folders"
            )
        # Trees are written first, so their IDs also cover runs whose metadata was never written.
        existing_df = self._read(_RUNS).unionByName(
            self._read(_TREES), allowMissingColumns=True
        )
        max_ids = existing_df.agg(F.max("run_id"), F.max("tree_id")).first()
        run_id, first_tree_id = ((max_id or 0) + 1 for max_id in max_ids)

        def append(table: str, df: DataFrame) -> None:
            df = df.withColumn("run_id", F.lit(run_id)).to(self._read(table).schema)
            df.write.parquet(table_path(self._folder, table), mode="append")

        tree_id = F.col("tree_id") + first_tree_id
        append(_TREES, run.fitted.forest.trees.withColumn("tree_id", tree_id))
        history_id = F.xxhash64(F.lit(run_id), "product_id", "day")
        append(
            _HISTORY, get_recent_rows(run.history).withColumn("history_id", history_id)
        )
        append(_RUNS, self._record_of(run))
        return self.current()

    def try_update(self, train_fn: Callable[[], TrainingRun]) -> bool:
        """Run ``train_fn`` and save the result. On failure, log it and keep the current model."""
        try:
            self.save(train_fn())
        except Exception as error:
            logger.warning(
                "Training failed, so the model in use is unchanged: %s", error
            )
            return False
        return True

    def _read(self, table: str) -> DataFrame:
        return read_optional_table(self._spark, self._folder, table)

    def _record_of(self, run: TrainingRun) -> DataFrame:
        return self._spark.range(1, numPartitions=1).select(
            F.lit(_STATUS_OK).alias("status"),
            to_utc_ntz(F.lit(run.started_at)).alias("started_at"),
            to_utc_ntz(F.current_timestamp()).alias("finished_at"),
            F.lit(run.history.panel_rows()).alias("history_rows"),
            F.lit(run.quality.accuracy).alias("accuracy"),
            F.lit(list(run.fitted.feature_names)).alias("feature_names"),
        )
