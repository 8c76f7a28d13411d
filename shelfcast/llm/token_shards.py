"""Sharded token ID storage with random access, counting and search without full decoding.

Each shard is a Zstandard-compressed Parquet file with a single record: the wavelet matrix bit
planes for a range of consecutive documents, plus their document IDs and lengths. All I/O goes
through Spark, so any storage backend works and task retries do not leave duplicate files.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_buffer_and_offsets,
    split_batches,
    from_buffer_and_offsets,
)
from shelfcast.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BATCH_BYTES, TextEncoder
from shelfcast.llm.wavelet_matrix import WaveletMatrix, build_bit_planes

# ``part`` is the writer's partition ID; ``part_offset`` is the shard's token offset within it.
SHARD_SCHEMA = (
    "part bigint, part_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, planes array<binary>"
)


def write_token_shards(
    docs: DataFrame, path: str, encoder: TextEncoder, shard_tokens: int = 1 << 22
) -> "TokenShards":
    """Tokenize documents and write the shards to a new directory, in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never
    split. Null or empty texts produce only the end token. Every row is written: null IDs sort
    first, and duplicate IDs are ordered by text. Empty input produces no shards, and extra columns
    are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard_docs in _encode_shards(batches, encoder, shard_tokens):
            buffer, byte_offsets = to_buffer_and_offsets(shard_docs["ids"])
            token_ids = np.frombuffer(buffer, TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "part_offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(shard_docs)], shard_docs["doc_id"]
                    ),
                    "doc_lengths": [
                        np.diff(byte_offsets).astype(np.int64)
                        // TOKEN_ID_DTYPE.itemsize
                    ],
                    "planes": [build_bit_planes(token_ids)],
                }
            )
            offset += len(token_ids)

    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .write.options(maxRecordsPerFile=1, **{"parquet.enable.dictionary": False})
        .parquet(path, compression="zstd")
    )
    return TokenShards(docs.sparkSession, path)


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one batch of ``doc_id`` and ``ids`` per shard."""
    pending, remaining_tokens = [], shard_tokens
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        rows = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        )
        while len(rows):
            end_offsets = (
                to_buffer_and_offsets(rows["ids"])[1][1:] // TOKEN_ID_DTYPE.itemsize
            )
            count = min(
                int(np.searchsorted(end_offsets, remaining_tokens)) + 1, len(rows)
            )
            pending.append(rows[:count])
            rows = rows[count:]
            remaining_tokens = remaining_tokens - int(end_offsets[count - 1])
            if remaining_tokens <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_tokens = [], shard_tokens
    if pending:
        yield pa.concat_batches(pending)


class _Shard:
    """Executor-side view of a shard. ``start`` is the global position of its first token."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self.start = batch["start"][row].as_py()
        self.length = batch["n_tokens"][row].as_py()
        self.doc_ids = batch["doc_ids"][row].values
        self.bounds = lengths_to_offsets(batch["doc_lengths"][row].values.to_numpy())
        self.matrix = WaveletMatrix(batch["planes"][row].as_py(), self.length)

    def locate(self, positions: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }


class TokenShards:
    """Reader for a shard directory. ``position`` is a global token offset across all documents."""

    _PLACE = "position bigint, doc_id bigint, offset bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        # The global window sees one row per writer partition, regardless of the shard count.
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col(
            "tokens"
        )
        part_starts = F.broadcast(
            part_sizes.select("part", preceding_tokens.alias("part_start"))
        )
        self._shards = shards.join(part_starts, "part").withColumn(
            "start", F.col("part_start") + F.col("part_offset")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` for each document."""

        def decode(shard: _Shard) -> dict:
            token_ids = shard.matrix.decode().astype(TOKEN_ID_DTYPE)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": from_buffer_and_offsets(
                    token_ids, shard.bounds * TOKEN_ID_DTYPE.itemsize
                ),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self._shards, decode, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token`` for ``[start, end)``."""

        def read_tokens(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.length)
            )
            return shard.locate(positions) | {"token": shard.matrix.access(positions)}

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return _map_shards(
            self._shards.filter(overlaps), read_tokens, f"{self._PLACE}, token bigint"
        )

    def count(self, token_id: int) -> int:
        """Count occurrences of a token ID, using two rank queries per bit plane in each shard."""
        counts = _map_shards(
            self._shards,
            lambda shard: {"count": [shard.matrix.count(token_id)]},
            "count bigint",
        )
        return counts.agg(F.sum("count")).first()[0] or 0

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and in-document ``offset`` for each matching token."""
        return _map_shards(
            self._shards,
            lambda shard: shard.locate(shard.matrix.occurrences(token_id)),
            self._PLACE,
        )


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch(func(_Shard(batch, row)))

    return shards.mapInArrow(map_partition, schema)
