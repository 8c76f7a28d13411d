"""Load, save and select models in a data directory's ``forest_trees`` table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError, ModelUnavailableError
from shelfcast.models.forest import MAX_BROADCAST_NODES, Forest
from shelfcast.models.store import ModelStore
from shelfcast.parameters import CURRENT_MODEL
from shelfcast.sources.database import Database
from shelfcast.sources.folders import is_file
from shelfcast.sources.inputs import Source, has_table, read_table, table_path

_TABLE = "forest_trees"


@dataclass(frozen=True)
class ModelReference:
    """Identifies the model a job uses for scoring.

    If ``store`` is set, its current model is loaded, so the next job picks up a retrained model.
    Otherwise the model is looked up by ``name`` in the ``forest_trees`` table under ``folder``,
    which defaults to the sales data directory.
    """

    name: str = CURRENT_MODEL
    folder: str | None = None
    store: str | None = None

    def load(self, spark: SparkSession, source: Source) -> Forest:
        if self.store:
            return ModelStore(spark, self.store).current().forest()
        if not self.folder and isinstance(source, Database):
            raise ModelUnavailableError(
                "For sales in a database, name the model's folder or store"
            )
        return load_saved_forest(spark, self.folder or source, self.name)


DEFAULT_MODEL = ModelReference()


def load_saved_forest(
    spark: SparkSession, data_dir: str, name: str = CURRENT_MODEL
) -> Forest:
    """Load the saved model that matches ``name`` exactly."""
    trees_df = _read_saved_trees(spark, data_dir).filter(F.col("model_name") == name)
    try:
        return Forest(trees_df)
    except ModelUnavailableError:
        raise ModelUnavailableError(f"There is no saved model named {name!r}") from None


def load_saved_forests(spark: SparkSession, data_dir: str) -> dict[str, Forest]:
    """Load all saved models by name, splitting the broadcast node limit for use together."""
    trees_df = _read_saved_trees(spark, data_dir)
    names = sorted(
        row.model_name for row in trees_df.select("model_name").distinct().collect()
    )
    return {
        name: Forest(
            trees_df.filter(F.col("model_name") == name),
            MAX_BROADCAST_NODES // len(names),
        )
        for name in names
    }


def save_forest(forest: Forest, data_dir: str, name: str) -> None:
    """Add a model under a new name. The table must be a folder, or not exist yet."""
    spark = forest.trees.sparkSession
    path = table_path(data_dir, _TABLE)
    if is_file(spark, path):
        raise InvalidParameterError(
            f"To add a model, {path} must be a folder of Parquet files"
        )
    max_saved_id = None
    if has_table(spark, data_dir, _TABLE):
        agg_exprs = F.max("tree_id"), F.bool_or(F.col("model_name") == name)
        max_saved_id, name_exists = (
            _read_saved_trees(spark, data_dir).agg(*agg_exprs).first()
        )
        if name_exists:
            raise InvalidParameterError(
                f"There is already a saved model named {name!r}"
            )
    min_tree_id = forest.trees.agg(F.min("tree_id")).first()[0]
    tree_id = F.col("tree_id") - min_tree_id + (max_saved_id or 0) + 1
    trees_df = forest.trees.select(
        tree_id.alias("tree_id"), F.lit(name).alias("model_name"), "nodes"
    )
    # Write a single file so that readers never see a partially written model.
    trees_df.coalesce(1).write.parquet(path, mode="append")


def _read_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    if not has_table(spark, data_dir, _TABLE):
        raise ModelUnavailableError(f"There are no saved models in {data_dir}")
    return read_table(spark, data_dir, _TABLE)
