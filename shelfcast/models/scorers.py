"""The scoring interface used by forecasts, with two adapters for custom models."""

from abc import ABC, abstractmethod

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.features import next_day_feature_columns, is_predicted_sale
from shelfcast.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 10


class Scorer(ABC):
    """Predicts the probability that a product sells on a given day."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sale_probability`` to a DataFrame containing the nine feature columns."""

    def look_ahead(self, origins_df: DataFrame, horizon_days: int) -> DataFrame:
        """Add a ``probabilities`` array by forecasting recursively from each ``day`` and ``trail``.

        Those two columns may be overwritten or dropped. The default implementation calls ``score``
        once per day and periodically truncates the lineage to keep the query plan small.
        """
        probability = F.col("sale_probability")
        df = origins_df.withColumn("probabilities", F.array().cast("array<double>"))
        state_updates = {
            "trail": trails.set_sale_bit(
                F.col("trail"), is_predicted_sale(probability)
            ),
            "probabilities": F.concat("probabilities", F.array(probability)),
        }
        state_cols = [
            state_updates.get(name, F.col(name)).alias(name) for name in df.columns
        ]
        next_day_features = next_day_feature_columns()
        for step in range(horizon_days):
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                df = materialize(df)
            df = self.score(df.withColumns(next_day_features)).select(*state_cols)
        return df


class RuleScorer(Scorer):
    """Scores rows with a Column or SQL expression over the nine feature columns."""

    def __init__(self, rule: Column | str) -> None:
        self._rule = F.expr(rule) if isinstance(rule, str) else rule

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("sale_probability", self._rule.cast("double"))


class PipelineScorer(Scorer):
    """Scores rows with a fitted MLlib pipeline that maps feature columns to ``probability``."""

    def __init__(self, pipeline: Transformer) -> None:
        self._pipeline = pipeline

    def score(self, df: DataFrame) -> DataFrame:
        probability = vector_to_array(F.col("probability"))[1].alias("sale_probability")
        return self._pipeline.transform(df).select(*df.columns, probability)
