"""Intermediate results, written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import InvalidParameterError
from shelfcast.sources.folders import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-process session may do without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InvalidParameterError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory."""
    return str(
        output_dir or f"{get_shared_dir(spark)}/shelfcast-output-{uuid.uuid4().hex}"
    )


def allocate_scratch_dir(spark: SparkSession) -> str:
    """Return a new path in the shared directory, deleted when the enclosing ``scratch_scope`` exits."""
    scratch_dir = f"{get_shared_dir(spark)}/shelfcast-scratch-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories allocated inside the block.

    This invalidates DataFrames that read from them, so write or consume those inside the block.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputation on reuse.

    Uses Parquet rather than a checkpoint so that readers can prune columns and row groups, and
    Spark can choose a join strategy based on the actual size.
    """
    spark = rows.sparkSession
    scratch_dir = allocate_scratch_dir(spark)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python tasks that a list-backed one needs."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
