"""Document-level and host-level quality filtering in pure Spark SQL.

A host is rejected entirely when too many of its documents fail the quality checks. Each host's
failure rate is first shrunk towards the global rate using a beta prior fitted across all hosts, so
small hosts are not rejected over a few bad documents. Text is scanned once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import salted_join, store
from shelfcast.llm.words import WORD_PATTERN, extract_words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Minimum and maximum prior strength (alpha + beta), as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document quality thresholds and the maximum failure rate allowed for a host.

    The word count and repeated word checks reject the document itself. The symbol-to-word ratio
    and duplicate line checks only contribute to its host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase hostname without a leading "www.", or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_host_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Run quality checks on each document and join in the results for its ``host``.

    Returns one row per input row with ``doc_id``, the counts from ``compute_text_stats``,
    ``base_failed`` (too short or too repetitive), ``kept`` (passes the base checks and its host is
    not rejected), ``failed_any``, ``host``, the smoothed ``host_failure_rate`` and
    ``host_rejected``.

    Null text counts as zero words and fails. Rows with a null host are evaluated on their text
    only and get a null host failure rate. Null IDs are preserved, duplicate rows are counted
    separately, a rate equal to the threshold passes, and empty input produces empty output. Text
    is never truncated, and other columns are ignored.
    """
    stats_df = compute_text_stats(
        docs.select("doc_id", "text", host).toDF("doc_id", "text", "host")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    failed_any = (
        base_failed
        | (100 * F.col("n_symbols") > thresholds.max_symbol_percent * n_words)
        | (
            100 * F.col("n_dup_lines")
            > thresholds.max_dup_line_percent * F.col("n_lines")
        )
    )
    flagged_df = store(stats_df).withColumns(
        {"base_failed": base_failed, "failed_any": failed_any}
    )
    host_counts_df = store(
        flagged_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("count"), F.count_if("failed_any").alias("failures"))
    )
    alpha, beta = fit_beta_prior(host_counts_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("count") + alpha + beta)
    host_rates_df = host_counts_df.select(
        "host", smoothed_rate.alias("host_failure_rate")
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > thresholds.max_host_failure_rate, F.lit(False)
    )
    return (
        salted_join(flagged_df, host_rates_df, ["host"], counts=host_counts_df)
        .unionByName(
            flagged_df.filter(F.col("host").isNull()), allowMissingColumns=True
        )
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            "base_failed",
            (~F.col("base_failed") & ~host_rejected).alias("kept"),
            *("n_lines", "failed_any", "host", "host_failure_rate"),
            host_rejected.alias("host_rejected"),
        )
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``count`` and ``failures`` and return ``(alpha, beta)``.

    Uses the method of moments: the variance of the true failure rates is estimated as the
    observed variance minus the expected sampling variance.
    """
    count = F.col("count").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_counts, weighted_sum_sq_rates = (
        host_counts_df.agg(
            F.count("*"),
            F.sum(count),
            F.sum(failures),
            F.sum(count**2),
            F.sum(failures**2 / count),
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    mean = n_failures / n_docs if n_hosts else 0.0
    strength = max_strength
    if 0 < mean < 1:
        excess_dispersion = (weighted_sum_sq_rates - n_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        dispersion_scale = n_docs - sum_sq_counts / n_docs - (n_hosts - 1)
        if excess_dispersion > 0 and dispersion_scale > 0:
            strength = min(
                max(dispersion_scale / excess_dispersion - 1, min_strength),
                max_strength,
            )
    return mean * strength, (1 - mean) * strength


def compute_text_stats(df: DataFrame) -> DataFrame:
    """Replace ``text`` with text statistics in a DataFrame of ``doc_id``, ``host`` and ``text``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    a trigram that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    tokenized_df = df.select(
        "doc_id",
        "host",
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    stat_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeated")),
    }
    return (
        tokenized_df.withColumn("windows", _sorted_windows(F.col("words")))
        .withColumn("repeated", _repeated_window_starts(F.col("windows")))
        .select(
            "doc_id",
            "host",
            *(expr.cast("bigint").alias(name) for name, expr in stat_exprs.items()),
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each sliding ``window`` with its ``start``, sorted so duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    shifted = (F.slice(words, shift + 1, n_windows) for shift in range(_REPEAT_WINDOW))
    starts = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows)
    return F.sort_array(
        F.arrays_zip(F.arrays_zip(*shifted).alias("window"), starts.alias("start"))
    )


def _repeated_window_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(windows, index - 1)
        next_entry = F.get(windows, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.filter(windows, has_adjacent_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
