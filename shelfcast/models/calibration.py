"""Probability calibration for sale predictions.

A forest trained with balanced class weights ranks well but overestimates the probability of a sale.
Isotonic regression fits the best non-decreasing mapping from score to observed sale rate.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.sources.outputs import get_published_path
from shelfcast.sources.scratch import materialize
from shelfcast.sources.versions import VersionedFolder


class Calibration:
    """A fitted mapping from ``sale_probability`` to ``calibrated_probability``."""

    def __init__(self, model: IsotonicRegressionModel) -> None:
        self._model = model

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Calibration:
        """Fit the calibration on scored rows with ground-truth ``sold`` labels.

        Rows with the same score are pre-aggregated into one weighted point, which gives the same
        result and avoids data skew from frequent scores. MLlib pools the points in parallel across
        range partitions, then merges only the remaining steps.
        """
        points = scored_df.groupBy("sale_probability").agg(
            F.avg("sold").alias("sale_rate"), F.count("*").alias("row_count")
        )
        estimator = IsotonicRegression(
            featuresCol="sale_probability",
            labelCol="sale_rate",
            weightCol="row_count",
            predictionCol="calibrated_probability",
        )
        model = estimator.fit(materialize(points))
        if not len(model.boundaries):
            raise InsufficientDataError("There are no rows to learn a calibration from")
        return cls(model)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Calibration:
        """Load the latest calibration saved under ``output_dir``."""
        return cls(
            IsotonicRegressionModel.load(
                get_published_path(spark, f"{output_dir}/calibration")
            )
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        with VersionedFolder(spark, f"{output_dir}/calibration").commit() as version:
            self._model.save(version.path)

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add ``calibrated_probability``. Scores between fitted boundaries are interpolated."""
        return self._model.transform(scored_df)
