"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("near_dedup", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    return stages.run_stages(spark, sf_dir, STAGES)
