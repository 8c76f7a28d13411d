"""Score rows with a trained or imported random forest stored as a table of trees.

Each tree is a row with a ``nodes`` array, root first. Traversal follows ``left_child`` if the
input's ``feature`` value is at most ``threshold``, and ``right_child`` otherwise. The predicted
probability is the mean ``sale_share`` of the leaves reached.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ModelUnavailableError
from shelfcast.functions.features import FEATURES, LAG_WINDOWS, SALE_THRESHOLD
from shelfcast.models import tree_arrays
from shelfcast.models.scorers import Scorer
from shelfcast.models.tree_arrays import (
    TreeArrays,
    to_list_array,
    forecast_probabilities,
)
from shelfcast.sources.scratch import materialize

# Pickle by value so that executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(tree_arrays)

# Maximum number of nodes per broadcast, about 80 MB.
MAX_BROADCAST_NODES = 2_000_000


class Forest(Scorer):
    """A random forest backed by a DataFrame with ``tree_id`` and ``nodes`` columns.

    Trees are broadcast, so scoring needs no shuffle. Forests with more than ``max_broadcast_nodes``
    nodes are applied in groups of trees, with partial sums checkpointed between groups. Each group
    is collected and broadcast once, then reused.
    """

    def __init__(
        self, trees: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ) -> None:
        self.trees = trees.select("tree_id", "nodes")
        root_probability = F.col("nodes")[0]["sale_share"]
        tree_stats = sorted(
            trees.select("tree_id", F.size("nodes"), root_probability).collect()
        )
        if not tree_stats:
            raise ModelUnavailableError("The model is missing: it has no trees")
        tree_ids, node_counts, root_probabilities = zip(*tree_stats)
        self.tree_count = len(tree_ids)
        self.base_probability = sum(root_probabilities) / self.tree_count
        self._id_ranges = _batch_tree_ranges(tree_ids, node_counts, max_broadcast_nodes)
        self._shipped: dict[int | None, list[Broadcast]] = {}

    def score(
        self,
        df: DataFrame,
        name: str = "sale_probability",
        max_depth: int | None = None,
    ) -> DataFrame:
        """Add the probability as column ``name``, optionally truncating trees at ``max_depth``."""
        summed_df = self._sum_over_trees(
            df, name, _sum_tree_probabilities, lambda a, b: a + b, max_depth
        )
        return summed_df.withColumn(name, F.col(name) / self.tree_count)

    def look_ahead(self, initial_states: DataFrame, horizon_days: int) -> DataFrame:
        """Forecast the full horizon, in a single pass if the forest fits in one broadcast."""
        if len(self._id_ranges) > 1:
            return super().look_ahead(initial_states, horizon_days)
        [trees] = self._tree_groups()
        return initial_states.withColumn(
            "probabilities", _forecast_probabilities(trees, horizon_days)
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add per-feature ``contributions`` relative to ``base_probability``, in model order.

        Each change in ``sale_share`` along a decision path is attributed to the split feature.
        """
        summed_df = self._sum_over_trees(
            df,
            "contributions",
            _sum_feature_contributions,
            lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
        )
        means = F.transform(
            "contributions", lambda contribution: contribution / self.tree_count
        )
        return summed_df.withColumn("contributions", means)

    def with_product_range(self, df: DataFrame) -> DataFrame:
        """Add ``product_range`` by bucketing product IDs at the forest's split thresholds."""
        nodes = self.trees.select(F.inline("nodes")).filter(
            F.col("feature") == "product_id"
        )
        thresholds = (
            nodes.select(F.coalesce("threshold", F.lit(0.0))).distinct().toArrow()[0]
        )
        # Bucketizer splits are inclusive lower bounds; tree thresholds are inclusive upper bounds.
        lower_bounds = np.nextafter(thresholds.to_numpy(), np.inf)
        lower_bounds = np.unique(lower_bounds[np.isfinite(lower_bounds)]).tolist()
        if not lower_bounds:
            return df.withColumn("product_range", F.lit(0))
        splits = [-np.inf, *lower_bounds, np.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="product_id", outputCol="product_range"
        )
        bucket_index = F.col("product_range").cast("int")
        return bucketizer.transform(df).withColumn("product_range", bucket_index)

    def _sum_over_trees(
        self,
        df: DataFrame,
        name: str,
        sum_group: Callable[[Broadcast], Column],
        combine: Callable[[Column, Column], Column],
        max_depth: int | None = None,
    ) -> DataFrame:
        for index, trees in enumerate(self._tree_groups(max_depth)):
            total = (
                combine(F.col(name), sum_group(trees)) if index else sum_group(trees)
            )
            df = df.withColumn(name, total)
            if len(self._id_ranges) > 1:
                df = materialize(df)
        return df

    def _tree_groups(self, max_depth: int | None = None) -> list[Broadcast]:
        if max_depth not in self._shipped:
            broadcast = self.trees.sparkSession.sparkContext.broadcast
            self._shipped[max_depth] = [
                broadcast(
                    _PickleByValue(
                        TreeArrays(self._nodes(*id_range), FEATURES, max_depth)
                    )
                )
                for id_range in self._id_ranges
            ]
        return self._shipped[max_depth]

    def _nodes(self, first_id: int, last_id: int) -> pa.ListArray:
        group = self.trees.filter(F.col("tree_id").between(first_id, last_id)).toArrow()
        return group.sort_by("tree_id")["nodes"].combine_chunks()


class _PickleByValue:
    """Unpickles as the wrapped trees. A plain broadcast would pickle their class by reference."""

    def __init__(self, trees: TreeArrays) -> None:
        self._trees = trees

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._trees),)


def _batch_tree_ranges(
    tree_ids: Sequence[int], node_counts: Sequence[int], max_nodes: int
) -> list[list[int]]:
    """Group consecutive trees into inclusive ID ranges of at most ``max_nodes`` nodes.

    A tree that exceeds the limit gets its own range.
    """
    ranges, remaining_capacity = [], 0
    for tree_id, node_count in zip(tree_ids, node_counts):
        if node_count > remaining_capacity:
            ranges.append([tree_id, tree_id])
            remaining_capacity = max_nodes
        ranges[-1][1] = tree_id
        remaining_capacity -= node_count
    return ranges


def _sum_tree_probabilities(trees: Broadcast) -> Column:
    @F.arrow_udf("double")
    def sum_probabilities(*features: pa.Array) -> pa.Array:
        return pa.array(trees.value.share_sums(np.column_stack(features).astype(float)))

    return sum_probabilities(*FEATURES)


def _sum_feature_contributions(trees: Broadcast) -> Column:
    @F.arrow_udf("array<double>")
    def sum_contributions(*features: pa.Array) -> pa.Array:
        feature_matrix = np.column_stack(features).astype(float)
        return to_list_array(
            trees.value.leaf_sums(feature_matrix, trees.value.path_credits())
        )

    return sum_contributions(*FEATURES)


def _forecast_probabilities(trees: Broadcast, horizon_days: int) -> Column:
    forecast_args = (horizon_days, tuple(LAG_WINDOWS.values()), SALE_THRESHOLD)

    @F.arrow_udf("array<double>")
    def forecast(*initial_states: pa.Array) -> pa.Array:
        return to_list_array(
            forecast_probabilities(trees.value, initial_states, *forecast_args)
        )

    return forecast("product_id", "day", "trail")
