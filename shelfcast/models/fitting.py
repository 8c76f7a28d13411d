"""Train a class-balanced random forest with MLlib on the nine untransformed features."""

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.features import FEATURES
from shelfcast.models.forest import Forest
from shelfcast.operators.history import LabelCounts, SalesHistory
from shelfcast.operators.panel import build_feature_rows
from shelfcast.parameters import Parameter
from shelfcast.periods import Period
from shelfcast.sources.scratch import materialize, allocate_scratch_dir

# The partition count depends only on the row count, never on the cluster. Bootstrap samples are
# drawn per partition, and the same data and seed should reproduce the same forest.
_ROWS_PER_PARTITION = 500_000
# Each partition shuffles a histogram per node, so deep trees train faster as several concurrent
# subforests on a few partitions than as one forest on many.
_NUM_SUBFORESTS = 8
_MIN_TREES_PER_FOREST = 10
_HEAP_BYTES_PER_FOREST = 450 << 20

_SETTING_RANGES = {
    "trees": (1, 10_000),
    "max_depth": (1, 30),
    "max_bins": (2, 100_000),
    "min_leaf_share": (0.0, 0.25),
    "max_training_rows": (1_000, math.inf),
}


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters for the random forest.

    ``max_bins`` is the maximum number of bins per feature; the default allows one per day of the
    year. ``min_leaf_share`` is the minimum fraction of the total training weight in a leaf.
    ``max_training_rows`` caps the training sample (see ``sample_training_rows``); ``None`` uses all
    rows. Counts, metrics and forecasts always cover every row.
    """

    trees: int = 100
    seed: int = 42
    max_depth: int = 15
    max_bins: int = 366
    min_leaf_share: float = 0.0
    max_training_rows: int | None = 100_000

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.name in _SETTING_RANGES and (field.name, value) != (
                "max_training_rows",
                None,
            ):
                Parameter(
                    field.name, field.default, *_SETTING_RANGES[field.name]
                ).check(value)


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class FittedForest:
    """A fitted forest with its training-period label counts and normalized Gini importances."""

    forest: Forest
    labels: LabelCounts
    importances: Mapping[str, float]
    feature_names: Sequence[str] = FEATURES


def class_weight(sold: Column, label_counts: LabelCounts) -> Column:
    """Return row weights that balance the observed classes and sum to ``label_counts.rows``."""
    num_classes = 2 if label_counts.has_both_classes else 1
    class_size = F.when(sold == 1, label_counts.sold).otherwise(
        label_counts.rows - label_counts.sold
    )
    return label_counts.rows / (num_classes * class_size.cast("double"))


def fit_forest(
    history: SalesHistory, period: Period, settings: ForestSettings = DEFAULT_SETTINGS
) -> FittedForest:
    """Fit a forest on the rows in ``period`` to predict ``sold`` from the nine features."""
    if not history.panel_rows(period):
        raise InsufficientDataError("The training period has no rows")
    label_counts = history.count_labels(period)
    if not label_counts.has_both_classes:
        raise InsufficientDataError("The training rows have only one class")

    train_df = materialize(
        sample_training_rows(
            build_feature_rows(history, period), label_counts, settings
        )
    )
    sample_counts = LabelCounts(*train_df.agg(F.count("*"), F.sum("sold")).first())
    weighted_df = (
        train_df.repartition(
            math.ceil(sample_counts.rows / _ROWS_PER_PARTITION), *FEATURES
        )
        .sortWithinPartitions(*reversed(FEATURES))
        .withColumn("weight", class_weight(F.col("sold"), sample_counts))
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        weighted_df
    )
    vectors = vectors.select("features", "sold", "weight").persist()
    try:
        trees, importances = _fit_trees(vectors, settings)
    finally:
        vectors.unpersist()
    return FittedForest(
        Forest(trees), label_counts, dict(zip(FEATURES, importances.tolist()))
    )


def sample_training_rows(
    df: DataFrame, label_counts: LabelCounts, settings: ForestSettings
) -> DataFrame:
    """Return features and labels, using stratified sampling to stay within ``max_training_rows``.

    Each class gets half the limit, and any quota the minority class cannot fill goes to the other.
    Rows are sampled by a hash of product, day and seed, so partitioning does not affect the result.
    """
    max_rows = settings.max_training_rows
    if max_rows is not None and label_counts.rows > max_rows:

        def get_sampling_rate(class_size: int) -> float:
            quota = max(max_rows // 2, max_rows - (label_counts.rows - class_size))
            # Leave a margin of six standard deviations to keep the sample within the quota.
            return (
                1.0
                if class_size <= quota
                else (quota - 6 * math.sqrt(quota)) / class_size
            )

        row_hash = F.shiftrightunsigned(
            F.xxhash64("product_id", "day", F.lit(settings.seed)), 11
        )
        unsold_rate = get_sampling_rate(label_counts.rows - label_counts.sold)
        sold_rate = get_sampling_rate(label_counts.sold)
        df = df.filter(
            row_hash
            < F.when(F.col("sold") == 1, sold_rate).otherwise(unsold_rate) * 2**53
        )
    return df.select(*FEATURES, "sold")


def _fit_trees(
    vectors: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, np.ndarray]:
    """Fit subforests concurrently and return the combined tree table and feature importances."""
    spark = vectors.sparkSession
    num_subforests = min(
        _NUM_SUBFORESTS, math.ceil(settings.trees / _MIN_TREES_PER_FOREST)
    )
    groups = np.array_split(np.arange(settings.trees), num_subforests)

    @inheritable_thread_target(spark)
    def fit_subforest(
        tree_ids: np.ndarray, folder: str
    ) -> tuple[DataFrame, np.ndarray]:
        first_id = int(tree_ids[0])
        # MLlib adds the partition index to the seed, so space the seeds out to avoid collisions.
        estimator = _build_estimator(settings).setSeed(settings.seed + (first_id << 32))
        model = estimator.setNumTrees(len(tree_ids)).fit(vectors)
        importances = len(tree_ids) * model.featureImportances.toArray()
        return _tree_table(spark, model, folder, first_id), importances

    # MLlib keeps the trees on the driver during training, so its heap size limits concurrency.
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    with ThreadPoolExecutor(max(heap_bytes // _HEAP_BYTES_PER_FOREST, 1)) as pool:
        tables, partial_importances = zip(
            *pool.map(
                fit_subforest, groups, [allocate_scratch_dir(spark) for _ in groups]
            )
        )
    importances = sum(partial_importances)
    return materialize(reduce(DataFrame.union, tables)), importances / (
        importances.sum() or 1
    )


def _build_estimator(settings: ForestSettings) -> RandomForestRegressor:
    """Build a random forest regressor that estimates sale probabilities.

    The variance of a 0/1 label is half its Gini impurity, so the regressor picks the same splits as
    a classifier and its leaves hold the weighted sale rate. MLlib's classifier would also prune
    sibling leaves with the same majority class, losing the probability differences needed to rank
    the top products.
    """
    return RandomForestRegressor(
        labelCol="sold",
        weightCol="weight",
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minWeightFractionPerNode=settings.min_leaf_share,
        minInfoGain=1e-12,
        featureSubsetStrategy="sqrt",
        maxMemoryInMB=48,
        cacheNodeIds=True,
    )


def _tree_table(
    spark: SparkSession, model: RandomForestRegressionModel, folder: str, first_id: int
) -> DataFrame:
    """Save the model to a new ``folder`` and load it as a tree table with IDs from ``first_id``."""
    model.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    is_internal = F.col("leftChild") >= 0
    node = F.struct(
        F.get(F.lit(list(FEATURES)), F.col("split.featureIndex")).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.when(is_internal, F.col("leftChild")).alias("left_child"),
        F.when(is_internal, F.col("rightChild")).alias("right_child"),
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("sale_share"),
    )
    return nodes.groupBy(
        (F.col("treeID").cast("bigint") + first_id).alias("tree_id")
    ).agg(
        F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))["node"].alias(
            "nodes"
        )
    )
