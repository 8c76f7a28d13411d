"""Pipeline stages that wrap the operators. Each stage consumes the previous stage's output.

A stage takes a Spark session, the documents and their data directory. Every stage except packing
preserves the input columns, regardless of their names. Empty input returns an empty result.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.exact_duplicates import find_exact_duplicates_within
from shelfcast.llm.frames import join_by_id, deduplicate_by_id, store
from shelfcast.llm.languages import has_letter, train_language_model
from shelfcast.llm.mixing import replicate_documents
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.queries import (
    limit_arrow_batches,
    build_packing_manifest,
    read_documents,
    build_standard_mix,
)
from shelfcast.sources.scratch import allocate_scratch_dir, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_KNOWN_SHARE = 0.5


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the ``documents`` in ``data_dir``, materializing each result as Parquet.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_documents(spark, data_dir)
    for _, stage in stages:
        stage_dir = allocate_scratch_dir(spark)
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in languages learned from the ``lang`` column.

    Null texts and texts without letters are dropped. A null ``lang`` or id does not exclude a row.
    If no row has a language label, every text that contains a letter is kept.
    """
    limit_arrow_batches(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    proportions = F.map_values(model.identify("text")["proportions"])
    return docs.filter(
        F.aggregate(proportions, F.lit(0.0), lambda acc, x: acc + x) >= MIN_KNOWN_SHARE
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id and treating null text as empty.

    Rows with a null id are dropped, and the rest are first deduplicated by id.
    """
    return _filter_documents(docs, find_exact_duplicates_within)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% Jaccard threshold, five-word shingles).

    Texts without words are kept. Rows with a null id are dropped, and the rest are first
    deduplicated by id.
    """
    limit_arrow_batches(spark)
    return _filter_documents(docs, find_near_duplicates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the standard mix, returning each row 0, 1 or 2 times with its id unchanged."""
    return replicate_documents(build_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return each chunk's location."""
    limit_arrow_batches(spark)
    return build_packing_manifest(docs)


def _filter_documents(
    docs: DataFrame, find_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    docs = deduplicate_by_id(docs)
    dropped_ids = store(find_duplicates(docs).filter(~F.col("kept")).select("doc_id"))
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return join_by_id(keyed_docs, dropped_ids, "left_anti").select("row.*")
