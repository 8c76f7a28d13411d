"""Jobs that run each operator with production settings on a data directory's ``documents``."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.credentials import find_secrets
from shelfcast.llm.exact_duplicates import find_exact_duplicates_within
from shelfcast.llm.host_quality import evaluate_host_quality
from shelfcast.llm.languages import train_language_model
from shelfcast.llm.mixing import MixSettings, compute_source_mix
from shelfcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from shelfcast.llm.packing import tokenize_and_chunk, pack_chunks
from shelfcast.llm.repeated_passages import remove_repeated_passages
from shelfcast.llm.token_shards import write_token_shards
from shelfcast.llm.tokenizing import TEXT_BATCH_BYTES, TextEncoder
from shelfcast.llm.toxicity import train_toxicity_model
from shelfcast.llm.words import normalize_whitespace
from shelfcast.sources.inputs import table_path
from shelfcast.sources.scratch import resolve_output_dir

TOXICITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(volume=1.5, max_copies=2)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of documents is copied several times off-heap, and
    both the executor and its Python workers retain that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split of ``labels`` and score every document."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_toxicity_model(docs, labels.filter(~_is_held_out()))
    return docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(percent=85)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the strong findings."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        count = F.size(F.filter("findings", lambda finding: finding.kind == kind))
        return count.cast("bigint").alias(f"n_{kind}")

    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", find_secrets("text").alias("findings")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def token_shard_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to shards and read back each document's offset, length and checksum."""
    shard_dir = f"{resolve_output_dir(spark, output_dir)}/token_shards"
    docs = read_documents(spark, data_dir)
    tokenized_docs = write_token_shards(
        docs, shard_dir, _load_encoder(spark, tokenizer_dir)
    ).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining words."""
    normalized_text = F.trim(normalize_whitespace("text"))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's location."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text and its host, using ``source`` as the host."""
    return evaluate_host_quality(read_documents(spark, data_dir), "source")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict every document's languages."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.to_json("found.proportions").alias("proportions"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    groups = find_exact_duplicates_within(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return build_standard_mix(read_documents(spark, data_dir)).select(
        *("document.doc_id", "size", "source_size", "target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        *("copies", "rate"),
    )


JOBS = (
    toxicity_scores,
    near_duplicate_groups,
    secret_spans,
    token_shard_contents,
    passage_removals,
    packed_pieces,
    quality_verdicts,
    language_predictions,
    exact_duplicate_groups,
    source_mix,
)


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    return compute_source_mix(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        MIX_SETTINGS,
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed chunks of ``docs``, with a checksum in place of their token ids."""
    chunks = tokenize_and_chunk(docs, _load_encoder(docs.sparkSession, tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set, used for evaluation but not training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _load_encoder(spark: SparkSession, tokenizer_dir: str | None) -> TextEncoder:
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InvalidParameterError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return TextEncoder(spark, os.path.join(resolved_dir, TOKENIZER_NAME), EOS_TOKEN_ID)
