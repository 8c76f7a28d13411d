"""Import a random forest trained on a single machine with scikit-learn.

A forest's probabilities depend on the library's random number generation, so retraining on Spark
cannot reproduce them. Importing the fitted trees preserves them at any depth, and the result works
with every job that uses a saved model.
"""

from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

from shelfcast.errors import InvalidParameterError
from shelfcast.functions.features import FEATURES
from shelfcast.models.forest import Forest
from shelfcast.sources.scratch import materialize


def import_forest(spark: SparkSession, classifier: Any) -> Forest:
    """Convert a fitted ``RandomForestClassifier`` to a ``Forest`` for scoring or ``save_forest``.

    It must have been fitted on the nine features in model order, with labels 0 and 1. Predictions
    can differ for product IDs above 2^24, which scikit-learn rounds to single precision.
    """
    if classifier.n_features_in_ != len(FEATURES) or list(classifier.classes_) != [
        0,
        1,
    ]:
        raise InvalidParameterError(
            "The forest must predict 0 or 1 from the nine features"
        )
    trees = [_nodes(estimator.tree_) for estimator in classifier.estimators_]
    table = pa.table({"tree_id": range(len(trees)), "nodes": pa.chunked_array(trees)})
    return Forest(materialize(spark.createDataFrame(table)))


def _nodes(tree: Any) -> pa.ListArray:
    """Convert a tree's arrays to a single Arrow list of nodes, without per-node Python objects."""
    class_weights = tree.value[:, 0]
    is_leaf = tree.children_left < 0
    fields = {
        "feature": pa.array(FEATURES).take(pa.array(tree.feature, mask=is_leaf)),
        "threshold": pa.array(tree.threshold, mask=is_leaf),
        "left_child": pa.array(tree.children_left, pa.int32(), mask=is_leaf),
        "right_child": pa.array(tree.children_right, pa.int32(), mask=is_leaf),
        "sale_share": pa.array(class_weights[:, 1] / class_weights.sum(axis=1)),
    }
    return pa.ListArray.from_arrays(
        [0, len(is_leaf)], pa.record_batch(fields).to_struct_array()
    )
