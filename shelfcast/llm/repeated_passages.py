"""Remove passages that also appear in an earlier document, using difference-cover anchors.

A difference cover is a set of remainders modulo a period, such that any two positions can be
shifted into the set by the same offset, smaller than the period. Anchors are hashed only at those
positions, and are short enough that two identical windows always contain an anchor at the same
relative offset, wherever they start.

Each anchor shared by multiple documents is then extended left and right to every full window that
contains it. Windows with the same 128-bit fingerprint are a match. Occurrences are never compared
pairwise, so the cost is linear in the number of documents that share a passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    split_batches,
)
from shelfcast.llm.frames import (
    select_texts_by_id,
    join_by_id,
    sha256,
    salted_join,
    store,
    find_duplicates_by_digest,
)
from shelfcast.llm.words import WordSpans, hash_windows, hash_words, split_words

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_MAX_POSITION = 2**31 - 1


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders whose pairwise differences cover every remainder modulo ``period``.

    The default is the perfect difference set of order 5, which anchors 6 of every 31 positions.
    """

    period: int = 31
    remainders: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        }
        if len(differences) != self.period or not differences.issuperset(
            self.remainders
        ):
            raise InvalidParameterError(f"This is not a difference cover: {self}")

    @classmethod
    def of_period(cls, period: int) -> "DifferenceCover":
        """Build a cover for any period, with about ``2 * sqrt(period)`` remainders."""
        step = math.isqrt(period - 1) + 1
        multiples = {multiple % period for multiple in range(0, period + step, step)}
        return cls(period, tuple(sorted({*range(step), *multiples})))

    def position(self, anchor_index: Column) -> Column:
        """Convert a zero-based anchor index to its zero-based word position in the text."""
        remainders = sorted(set(self.remainders))
        period_index = (anchor_index / len(remainders)).cast("int")
        return (
            period_index * self.period
            + F.lit(remainders)[anchor_index % len(remainders)]
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every span of ``window`` words also found in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and repeats within a single document are
    ignored. Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    spans of word positions (end exclusive), and the remaining ``text`` with whitespace preserved.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input
    returns an empty result. Texts of any length are searched in full. Other columns are ignored.
    """
    if window < cover.period:
        raise InvalidParameterError(
            "The window must be at least as long as the cover's period"
        )
    texts = select_texts_by_id(docs)
    doc_anchors = store(_compute_anchors(texts, window - cover.period + 1, cover))
    exact_duplicates = find_duplicates_by_digest(doc_anchors)

    anchors = (
        join_by_id(doc_anchors, exact_duplicates, "left_anti")
        .select("doc_id", F.posexplode("anchors").alias("number", "anchor"))
        .select("doc_id", cover.position(F.col("number")).alias("position"), "anchor")
    )
    candidate_runs = _merge_positions_into_runs(
        _filter_shared_keys(anchors, ["anchor"]), max_gap=cover.period
    )
    candidate_docs = join_by_id(texts, store(candidate_runs), entries=F.size("runs"))
    fingerprints = store(
        _extend_anchors(candidate_docs, window, reach=cover.period - 1)
    )
    matches = _filter_shared_keys(fingerprints, ["high", "low"])
    duplicate_runs = _merge_positions_into_runs(
        matches.filter(F.col("doc_id") > F.col("first_id")), max_gap=window
    )

    full_text_run = F.array(
        F.struct(F.lit(0).alias("first"), F.lit(_MAX_POSITION).alias("last"))
    )
    duplicate_runs = store(
        duplicate_runs.union(exact_duplicates.select("doc_id", full_text_run))
    )
    return _remove_windows(
        join_by_id(texts, duplicate_runs, "left", entries=F.size("runs")), window
    )


def _compute_anchors(texts: DataFrame, width: int, cover: DifferenceCover) -> DataFrame:
    """Return ``doc_id``, the text ``digest`` and ``anchors`` (hashes of ``width`` words each)."""
    is_covered = np.isin(np.arange(cover.period), cover.remainders)

    def hash_slice_anchors(text_slice: pa.Array) -> pa.ListArray:
        words = split_words(text_slice)
        ngram_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        is_anchor = is_covered[concat_ranges(0, ngram_counts) % len(is_covered)]
        starts = concat_ranges(words.bounds[:-1], ngram_counts)[is_anchor]
        hashes = hash_windows(hash_words(words), width, starts=starts).view(np.int64)
        return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), hashes)

    @F.arrow_udf("array<bigint>")
    def hash_anchors(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                hash_slice_anchors(batch[row_slice])
                for row_slice in slices_by_size(batch)
            ]
        )

    return texts.select(
        "doc_id", sha256("text").alias("digest"), hash_anchors("text").alias("anchors")
    )


def _extend_anchors(candidate_docs: DataFrame, window: int, reach: int) -> DataFrame:
    """Fingerprint the windows that start up to ``reach`` words before a shared anchor."""

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            row_indices = np.repeat(
                np.arange(len(batch)), batch["runs"].value_lengths()
            )
            first_starts, last_starts = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            first_starts = np.maximum(first_starts - reach, 0)
            last_starts = np.minimum(
                last_starts, np.diff(words.bounds)[row_indices] - window
            )
            is_valid = first_starts <= last_starts
            row_indices, first_starts, window_counts = (
                row_indices[is_valid],
                first_starts[is_valid],
                (last_starts - first_starts + 1)[is_valid],
            )
            lengths = window_counts + window - 1
            word_hashes = hash_words(words)[
                concat_ranges(words.bounds[row_indices] + first_starts, lengths)
            ]
            starts = concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(row_indices, window_counts)
                    ),
                    "position": concat_ranges(first_starts, window_counts).astype(
                        np.int32
                    ),
                    "high": hash_windows(word_hashes, window, 1, starts).view(np.int64),
                    "low": hash_windows(word_hashes, window, 2, starts).view(np.int64),
                }
            )

    return candidate_docs.mapInArrow(
        fingerprint_windows, "doc_id bigint, position int, high bigint, low bigint"
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the smallest id as ``first_id``."""
    shared_keys = store(
        df.groupBy(*keys)
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("count"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )
    return salted_join(df, shared_keys.drop("count"), keys, counts=shared_keys)


def _merge_positions_into_runs(df: DataFrame, max_gap: int) -> DataFrame:
    """Merge each document's positions into ``runs``, splitting at gaps larger than ``max_gap``."""
    positions = F.col("positions")
    run_starts = F.filter(
        positions,
        lambda pos, i: F.coalesce(pos - F.get(positions, i - 1) > max_gap, F.lit(True)),
    )
    run_ends = F.filter(
        positions,
        lambda pos, i: F.coalesce(F.get(positions, i + 1) - pos > max_gap, F.lit(True)),
    )
    return (
        df.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .select(
            "doc_id",
            F.arrays_zip(run_starts.alias("first"), run_ends.alias("last")).alias(
                "runs"
            ),
        )
    )


def _remove_windows(texts: DataFrame, window: int) -> DataFrame:
    """Remove from each text the windows that start within its ``runs``."""

    def build_remaining_text(
        words: WordSpans, row_index: int, spans: list[tuple[int, int]]
    ) -> bytes:
        first_word, end_word = words.bounds[row_index : row_index + 2]
        text_end = words.text_starts[row_index + 1] - 1
        word_starts = np.append(words.starts[first_word:end_word], text_end)
        boundaries = [
            words.text_starts[row_index],
            *word_starts[np.ravel(spans)],
            text_end,
        ]
        return b"".join(
            words.data[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    @F.arrow_udf(
        "n_words bigint, removed array<struct<start: bigint, end: bigint>>, rest string"
    )
    def remove_spans(batch: pa.Array, runs: pa.Array) -> pa.Array:
        word_counts = []
        removed_spans = []
        remaining_texts = []
        for row_slice in slices_by_size(batch):
            words = split_words(batch[row_slice])
            for row_index, doc_runs in enumerate(runs[row_slice].to_pylist()):
                n_words = int(words.bounds[row_index + 1] - words.bounds[row_index])
                spans = [
                    (run["first"], min(run["last"] + window, n_words))
                    for run in doc_runs or ()
                    if n_words >= window
                ]
                word_counts.append(n_words)
                removed_spans.append(spans)
                remaining_texts.append(
                    build_remaining_text(words, row_index, spans) if spans else None
                )
        columns = [
            word_counts,
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(remaining_texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "removed", "rest"])

    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "cut.removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return texts.select(
        "doc_id", "text", remove_spans("text", "runs").alias("cut")
    ).select(
        "doc_id",
        "cut.n_words",
        n_removed.alias("n_removed"),
        "cut.removed",
        F.coalesce("cut.rest", "text").alias("text"),
    )
