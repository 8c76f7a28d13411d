"""Resample sources to target weights by entropy balancing (Hainmueller, 2012) in pure Spark SQL.

The maximum-entropy sampling rates that meet each source's target word count while preserving the
corpus means of selected covariates have the form ``exp(source multiplier + tilts . covariates)``,
capped at the maximum copy count. Newton's method solves the convex dual for the multipliers and
tilts, with one aggregation over the documents per step. Rates are then rounded to integer copy
counts.

Only per-source aggregates are collected to the driver, and text is never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.frames import store
from shelfcast.llm.words import word_count
from shelfcast.sources.scratch import create_small_df

# A mapping from source to weight, or a function that takes all sources (sorted by code point,
# nulls last) and returns their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Covariate balance is a soft constraint, so a solution exists even if the targets conflict with it.
_TILT_PENALTY = 0.01
# A multiplier of this magnitude saturates all of a source's rates at the cap or at zero.
_PINNED = 200.0
_TOLERANCE = 1e-4
_MAX_STEPS = 40
_KEY_BITS, _DIGIT_BITS = 32, 16
# If a source misses its target by more than this fraction, its shorter documents are rounded again.
_ROUNDING_TOLERANCE = 0.01
_MAX_ROUNDINGS = 3


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``volume`` is the output word count as a multiple of the corpus word count, and ``max_copies``
    caps the copies per document. Per-source values are broadcast, so inputs with more than
    ``max_sources`` sources are rejected.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    max_sources: int = 100_000

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise InvalidParameterError(f"A setting is out of range: {self}")


def compute_source_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    covariates: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute the sampling rate and copy count for each document.

    Returns one row per input row with ``document`` (the input row as a struct), ``size`` (its word
    count), its source's ``source_size`` and ``target``, the sampling ``rate`` and ``copies`` (the
    rate rounded down or up). Each source deviates from its target by at most half the size of one
    of its documents, and shorter documents offset a long one's rounding error where possible.
    ``covariates`` are numeric expressions over ``document`` and ``size`` whose word-weighted means
    should be preserved. The default is log size, so reweighting sources does not skew text lengths.

    Null is treated as a regular source, and sources missing from ``weights`` get weight 0. Null
    covariates are imputed with the mean. Documents with null text or no words get zero copies.
    Null IDs are preserved, duplicate rows are rounded identically, results are deterministic, and
    empty input produces empty output. Text is never truncated. Input columns are nested in
    ``document``, so their names cannot collide with the output columns.
    """
    covariates = [F.log1p("size")] if covariates is None else covariates
    doc_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(settings.seed)), 12
    )
    enriched_df = docs.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string"),
        word_count("text").alias("size"),
        ((doc_hash + 0.5) / 2**52).alias("draw"),
    ).withColumn("traits", F.array(*covariates).cast("array<double>"))
    features_df = store(enriched_df.drop("document"))

    corpus = _CorpusStats(features_df, len(covariates), settings.max_sources)
    if isinstance(weights, Mapping):
        source_weights = [weights.get(source, 0) for source in corpus.sources]
    else:
        source_weights = weights(corpus.sources)
    caps = settings.max_copies * corpus.sizes
    targets = allocate_with_caps(
        settings.volume * corpus.sizes.sum(), np.array(source_weights, float), caps
    )
    dual = _solve_dual(features_df, corpus, targets, settings.max_copies)
    rounding_passes = _compute_rounding_passes(
        corpus.rate(features_df, dual, settings.max_copies), corpus, targets
    )

    rounded_df = _with_copy_counts(
        corpus.rate(enriched_df, dual, settings.max_copies), corpus, rounding_passes
    )
    return corpus.attach(rounded_df, source_size=corpus.sizes, target=targets).select(
        "document", "size", "source_size", "target", "rate", "copies"
    )


def replicate_documents(mix_df: DataFrame) -> DataFrame:
    """Explode a ``compute_source_mix`` result into input rows, each repeated ``copies`` times."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix_df.select("document", exploded_copies).select("document.*")


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to uncapped entries."""
    if len(weights) != len(caps) or not (np.isfinite(weights) & (weights >= 0)).all():
        raise InvalidParameterError("Every source needs a finite weight of 0 or more")
    allocations = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - allocations[~is_active].sum()
        allocations[is_active] = (
            remaining * weights[is_active] / weights[is_active].sum()
        )
        exceeds_cap = allocations > caps
        if not exceeds_cap.any():
            break
        allocations[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return allocations


class _DualVariables(NamedTuple):
    multipliers: np.ndarray
    tilts: np.ndarray


class _RoundingThresholds(NamedTuple):
    """Per-source thresholds for one rounding pass.

    A document shorter than the size limit is rounded up if its rounding key is below the cutoff.
    """

    size_limits: np.ndarray
    cuts: np.ndarray


class _CorpusStats:
    """Sorted sources, their word counts and the standardized covariate expressions."""

    def __init__(self, df: DataFrame, n_covariates: int, max_sources: int) -> None:
        sizes = dict(df.groupBy("source").sum("size").take(max_sources + 1))
        if len(sizes) > max_sources:
            raise InvalidParameterError(
                f"There are more than {max_sources} sources to mix"
            )
        self.sources = sorted(sizes, key=lambda source: (source is None, source))
        self.sizes = np.array([sizes[source] for source in self.sources], np.int64)
        self.traits = [
            self._standardized(df, F.col("traits")[i]) for i in range(n_covariates)
        ]

    @staticmethod
    def _standardized(df: DataFrame, covariate: Column) -> Column:
        covariate = F.when(F.abs(covariate) < math.inf, covariate)
        weight = F.when(covariate.isNotNull(), F.col("size"))
        moments = (
            F.try_divide(F.sum(weight * covariate**power), F.sum(weight))
            for power in (1, 2)
        )
        mean, mean_square = (moment or 0.0 for moment in df.agg(*moments).first())
        if mean_square - mean**2 <= 1e-12 * mean_square:
            return F.lit(0.0)
        # Round so the result does not depend on Spark's floating-point summation order.
        mean, stddev = (
            float(f"{x:.9g}") for x in (mean, math.sqrt(mean_square - mean**2))
        )
        return F.coalesce((covariate - mean) / stddev, F.lit(0.0))

    def attach(self, df: DataFrame, **columns: np.ndarray) -> DataFrame:
        """Add per-source values as columns using a null-safe broadcast join on ``source``."""
        sql_types = {"i": "bigint", "f": "double"}
        fields = [
            f"{name} {sql_types[values.dtype.kind]}" for name, values in columns.items()
        ]
        records = zip(self.sources, *(values.tolist() for values in columns.values()))
        lookup_df = create_small_df(
            df.sparkSession, records, ", ".join(["known string", *fields])
        )
        join_condition = F.col("source").eqNullSafe(F.col("known"))
        return df.join(F.broadcast(lookup_df), join_condition).drop("known")

    def aggregate(self, df: DataFrame, *aggregates: Column) -> np.ndarray:
        """Aggregate by source into an (aggregates, sources) array, with NaN for missing values."""
        values_by_source = {
            row[0]: row[1:] for row in df.groupBy("source").agg(*aggregates).collect()
        }
        values = [
            values_by_source.get(source, [None] * len(aggregates))
            for source in self.sources
        ]
        return np.array(values, float).reshape(-1, len(aggregates)).T

    def rate(self, df: DataFrame, dual: _DualVariables, max_copies: int) -> DataFrame:
        """Add the capped sampling ``rate`` and ``exponent``, the log of the uncapped rate."""
        tilts = {
            f"tilt_{i}": np.full(len(self.sources), x) for i, x in enumerate(dual.tilts)
        }
        tilt_term = sum(
            F.col(tilt_col) * covariate
            for tilt_col, covariate in zip(tilts, self.traits)
        )
        return (
            self.attach(df, multiplier=dual.multipliers, **tilts)
            .withColumn("exponent", F.col("multiplier") + tilt_term)
            .withColumn("rate", F.least(F.exp("exponent"), F.lit(float(max_copies))))
        )


def _solve_dual(
    df: DataFrame, corpus: _CorpusStats, targets: np.ndarray, max_copies: int
) -> _DualVariables:
    """Minimize the dual objective using Newton's method with backtracking (step halving)."""
    is_free = (targets > 0) & (targets < max_copies * corpus.sizes * (1 - 1e-12))
    multipliers = np.where(targets > 0, _PINNED, -_PINNED)
    multipliers[is_free] = np.log(targets[is_free] / corpus.sizes[is_free])
    best = candidate = _DualVariables(multipliers, np.zeros(len(corpus.traits)))
    best_objective = math.inf
    for _ in range(_MAX_STEPS if is_free.any() else 0):
        objective, error, newton_step = _newton_step(
            df, corpus, candidate, targets, is_free, max_copies
        )
        if error <= _TOLERANCE:
            return candidate
        if objective < best_objective:
            best, best_objective, step = candidate, objective, newton_step
        else:
            step = _DualVariables(step.multipliers / 2, step.tilts / 2)
        candidate = _DualVariables(
            *(np.round(current + delta, 9) for current, delta in zip(best, step))
        )
    return best


def _newton_step(
    df: DataFrame,
    corpus: _CorpusStats,
    dual: _DualVariables,
    targets: np.ndarray,
    is_free: np.ndarray,
    max_copies: int,
) -> tuple[float, float, _DualVariables]:
    """Compute the dual objective, maximum relative gradient and Newton step in one aggregation.

    The source block of the Hessian is diagonal, so it is eliminated via the Schur complement,
    leaving a linear system with one equation per covariate.
    """
    covariates = corpus.traits
    n_covariates = len(corpus.traits)
    expected_words = F.col("size") * F.col("rate")
    # A capped rate is constant, so the dual objective is linear beyond the cap.
    log_excess = F.greatest(F.col("exponent") - math.log(max_copies), F.lit(0.0))
    uncapped_words = F.when(log_excess == 0, expected_words).otherwise(0.0)
    terms = [
        *(expected_words * (1 + log_excess), expected_words, uncapped_words),
        *(expected_words * covariate for covariate in covariates),
        *(uncapped_words * covariate for covariate in covariates),
        *(uncapped_words * x * y for x in covariates for y in covariates),
    ]
    sums = corpus.aggregate(corpus.rate(df, dual, max_copies), *map(F.sum, terms))
    (
        (potential, expected_totals, source_hessian),
        moments,
        cross_hessian,
        second_moments,
    ) = np.split(sums, [3, 3 + n_covariates, 3 + 2 * n_covariates])
    penalty = _TILT_PENALTY * targets.sum()
    objective = (
        potential.sum()
        - dual.multipliers @ targets
        + penalty * dual.tilts @ dual.tilts / 2
    )
    source_gradient = np.where(is_free, expected_totals - targets, 0)
    tilt_gradient = moments.sum(axis=1) + penalty * dual.tilts
    error = max(
        np.abs(source_gradient[is_free] / targets[is_free]).max(),
        np.abs(tilt_gradient).max(initial=0) / targets.sum(),
    )
    inv_source_hessian = is_free / np.maximum(source_hessian + 1e-4 * targets, 1e-12)
    schur_complement = second_moments.sum(axis=1).reshape(
        n_covariates, n_covariates
    ) + penalty * np.eye(n_covariates)
    schur_complement -= (cross_hessian * inv_source_hessian) @ cross_hessian.T
    tilt_step = np.linalg.solve(
        schur_complement,
        cross_hessian @ (inv_source_hessian * source_gradient) - tilt_gradient,
    )
    multiplier_step = -inv_source_hessian * (
        source_gradient + cross_hessian.T @ tilt_step
    )
    step_scale = max(
        1.0, np.abs(multiplier_step).max(), np.abs(tilt_step).max(initial=0)
    )
    return (
        objective,
        error,
        _DualVariables(multiplier_step / step_scale, tilt_step / step_scale),
    )


def _rounding_key() -> Column:
    """Return the sort key that determines which rates round up first, or null for integer rates.

    Implements Pareto sampling (Rosén, 1997): a key falls in the lower half of its range with
    probability equal to the fractional part of the rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    down_weight = draw * (1 - fraction)
    up_weight = fraction * (1 - draw)
    return F.when(
        fraction > 1e-12,
        F.floor(down_weight / (down_weight + up_weight) * (2**_KEY_BITS - 1)),
    )


def _with_copy_counts(
    rates_df: DataFrame,
    corpus: _CorpusStats,
    rounding_passes: Sequence[_RoundingThresholds],
) -> DataFrame:
    """Add a ``copies`` column using the last rounding pass that applies to each document."""
    threshold_columns, cutoff = {}, F.lit(0)
    for i, (size_limits, cutoffs) in enumerate(rounding_passes):
        threshold_columns |= {f"size_limit_{i}": size_limits, f"cut_{i}": cutoffs}
        is_eligible = F.col("size") < F.col(f"size_limit_{i}")
        cutoff = F.when(is_eligible, F.col(f"cut_{i}")).otherwise(cutoff)
    copies = F.floor("rate") + F.coalesce(_rounding_key() < cutoff, F.lit(False)).cast(
        "int"
    )
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return corpus.attach(rates_df, **threshold_columns).withColumn("copies", copies)


def _compute_rounding_passes(
    rates_df: DataFrame, corpus: _CorpusStats, targets: np.ndarray
) -> list[_RoundingThresholds]:
    """Compute the thresholds for each rounding pass.

    The first pass covers all documents. Later passes cover only those short enough to reduce
    their source's remaining error.
    """

    def compute_deficits(rounding_passes: Sequence[_RoundingThresholds]) -> np.ndarray:
        total_words = F.sum(F.col("copies") * F.col("size"))
        [sampled_words] = corpus.aggregate(
            _with_copy_counts(rates_df, corpus, rounding_passes), total_words
        )
        return targets - sampled_words

    rounding_passes = []
    size_limits = np.full(len(targets), math.inf)
    while len(rounding_passes) < _MAX_ROUNDINGS and size_limits.any():
        round_down_pass = _RoundingThresholds(
            size_limits, np.zeros(len(targets), np.int64)
        )
        cutoffs = _find_rounding_cutoffs(
            rates_df,
            corpus,
            size_limits,
            compute_deficits([*rounding_passes, round_down_pass]),
        )
        rounding_passes.append(_RoundingThresholds(size_limits, cutoffs))
        abs_errors = np.abs(compute_deficits(rounding_passes))
        can_improve = (abs_errors > _ROUNDING_TOLERANCE * targets) & (
            2 * abs_errors < size_limits
        )
        size_limits = np.where(can_improve, 2 * abs_errors, 0.0)
    return rounding_passes


def _find_rounding_cutoffs(
    rates_df: DataFrame,
    corpus: _CorpusStats,
    size_limits: np.ndarray,
    deficits: np.ndarray,
) -> np.ndarray:
    """Find each source's key cutoff so that rounding up below it best matches the word deficit.

    Uses radix selection over per-digit sums, so no task has to sort a source's documents.
    """
    cutoffs = np.zeros(len(deficits), np.int64)
    for shift in reversed(range(0, _KEY_BITS, _DIGIT_BITS)):
        digit = F.greatest(
            F.shiftright(_rounding_key() - F.col("cut"), shift), F.lit(-1)
        )
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy("digit")
        )
        over_target_df = (
            corpus.attach(
                rates_df, cut=cutoffs, lacking=deficits, size_limit=size_limits
            )
            .filter(_rounding_key().isNotNull() & (F.col("size") < F.col("size_limit")))
            .groupBy("source", "lacking", digit.alias("digit"))
            .agg(F.sum("size").alias("size"))
            .filter(F.col("digit") < 2**_DIGIT_BITS)
            .withColumn(
                "reached", running_total if shift else running_total - F.col("size") / 2
            )
            .filter((F.col("reached") > F.col("lacking")) & (F.col("digit") >= 0))
        )
        [digits] = corpus.aggregate(over_target_df, F.min("digit"))
        cutoffs += np.nan_to_num(digits, nan=2**_DIGIT_BITS).astype(np.int64) << shift
    return cutoffs
