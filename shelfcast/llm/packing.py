"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

The packing plan is built from the histogram of chunk lengths, which has at most one entry per
possible length regardless of the number of chunks. The plan lists patterns (multisets of lengths
that fit in one sequence) and their repeat counts. Spark then ranks the chunks of each length and
assigns them to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InvalidParameterError
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_buffer_and_offsets,
    concat_ranges,
    split_batches,
    from_buffer_and_offsets,
)
from shelfcast.llm.frames import store
from shelfcast.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BATCH_BYTES, TextEncoder
from shelfcast.sources.scratch import create_small_df

# Number of salt buckets used to rank chunks of the same length.
_NUM_SALTS = 1024
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def tokenize_and_chunk(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, splitting it into chunks only if it exceeds ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, binary token
    ``ids`` and ``doc_tokens``. Every input row is a document, even with a null or duplicate id, so
    duplicates are packed separately. A null or empty text produces only the EOS token. Other
    columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BATCH_BYTES):
            data, byte_offsets = to_buffer_and_offsets(encoder.encode(batch["text"]))
            token_counts = (
                np.diff(byte_offsets).astype(np.int64) // TOKEN_ID_DTYPE.itemsize
            )
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = capacity * concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": from_buffer_and_offsets(
                        data, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ),
                    "doc_tokens": token_counts[row_indices],
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others pass through. Chunks of equal length are assigned in row
    hash order, so the result is deterministic. Empty input returns an empty result.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    salted_chunks = store(
        chunks.select(
            F.col("length").cast("bigint"),
            F.struct("*").alias("piece"),
            F.xxhash64("*"),
        ).toDF("length", "piece", "draw")
    ).withColumn("salt", F.pmod("draw", _NUM_SALTS))
    bucket_counts = store(salted_chunks.groupBy("length", "salt").count())
    is_valid = F.col("length").between(1, capacity)
    histogram = dict(
        bucket_counts.groupBy(F.when(is_valid, F.col("length"))).sum("count").collect()
    )
    if None in histogram:
        raise InvalidParameterError(f"Every piece needs a length from 1 to {capacity}")
    slots = create_small_df(
        spark, _generate_slots(plan_sequences(histogram, capacity)), _SLOT_SCHEMA
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return (
        salted_chunks.join(
            bucket_counts.select("length", "salt", rank_offset.alias("earlier")),
            ["length", "salt"],
        )
        .withColumn("rank", F.col("earlier") + rank_in_bucket - 1)
        .join(F.broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + rank_in_slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, padded binary token ``ids`` and chunk ``lengths`` per sequence."""
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of chunk lengths) with its number of sequences.

    A pattern starts with the longest remaining chunk and adds the chunks that minimize slack. It
    repeats until its chunks run out, so the number of patterns depends on the capacity rather than
    on the number of chunks.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        max_length = next(iter(remaining))
        available = {**remaining, max_length: remaining[max_length] - 1}
        pattern = Counter([max_length]) + _solve_subset_sum(
            available, capacity - max_length
        )
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset with the largest sum up to ``capacity``, using a bitset subset-sum DP.

    Bit ``n`` is set if the sum ``n`` is reachable. Equal lengths are added in groups of 1, 2, 4 and
    so on (binary splitting). Long chunks are tried first and the search stops at an exact fit,
    which saves the short chunks for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        usable_count = min(count, capacity // length)
        group_size = 1
        while usable_count:
            group_size = min(group_size, usable_count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            usable_count = usable_count - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _generate_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per length in each pattern, with the range of chunk ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, sequence_id, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
