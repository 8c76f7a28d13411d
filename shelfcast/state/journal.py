"""Change data capture (CDC) journal for all three change logs."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.changes import get_latest_changes
from shelfcast.sources.folders import read_text, write_text
from shelfcast.sources.inputs import has_table, table_path
from shelfcast.sources.schemas import (
    LOG_NAMES,
    SCHEMAS,
    TABLE_KEYS,
    TABLE_NAMES,
    SalesTables,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import AppendTable
from shelfcast.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)


def combine_logs(
    logs: Iterable[DataFrame], log_names: Sequence[str] = LOG_NAMES
) -> DataFrame:
    """Union change logs, tagging each row with its source ``log`` and primary key (``row_key``)."""
    key_columns = dict(zip(LOG_NAMES, TABLE_KEYS))
    tagged_logs = (
        log.withColumns({"log": F.lit(name), "row_key": F.col(key_columns[name])})
        for log, name in zip(logs, log_names, strict=True)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_logs,
    )


class ChangeJournal:
    """Versioned batches of changes on top of the base table snapshot at ``base_version``.

    A change is recorded only if it is newer than every recorded change for its key, including
    deletes. Logs may therefore be cumulative, rotated, overlapping, duplicated or out of order.

    A snapshot is identified by ``snapshot_id`` if given, otherwise by the paths, sizes and
    modification times of its files. A new snapshot is assumed to include all changes recorded so
    far, so the journal is reset at the next version.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        snapshot_id: str | None = None,
    ) -> None:
        """Open the journal stored in ``output_dir`` for the base tables in ``data_dir``."""
        snapshot_id = snapshot_id or _fingerprint_base_tables(spark, data_dir)
        base = _open_base_version(spark, f"{output_dir}/change_journal", snapshot_id)
        self.base_version = base.number
        self._log_schemas = {
            name: StructType.fromDDL(SCHEMAS[name]) for name in LOG_NAMES
        }
        fields = {
            field.name: field
            for schema in self._log_schemas.values()
            for field in schema
        }
        schema = (
            StructType(list(fields.values()))
            .add("log", "string")
            .add("row_key", "long")
        )
        self._table = AppendTable(spark, base.path, schema)

    @property
    def version(self) -> int:
        return self._table.version or self.base_version

    def record(self, changes: DataFrame) -> None:
        """Deduplicate the output of ``combine_logs`` and append any new changes as the next batch."""
        recorded = self._table.read().select(
            F.struct("log", "row_key", "change_id").alias("recorded")
        )
        is_outdated = [
            F.col("log") == F.col("recorded.log"),
            F.col("row_key") == F.col("recorded.row_key"),
            F.col("change_id") <= F.col("recorded.change_id"),
        ]
        latest_changes = get_latest_changes(changes, "log", "row_key")
        new_changes = materialize(
            latest_changes.join(recorded, is_outdated, "left_anti")
        )
        if not new_changes.isEmpty():
            self._table.append(new_changes, self.version + 1)

    def changes(self, max_version: int | None = None) -> SalesTables:
        """Return the recorded changes as three logs, optionally only up to ``max_version``."""
        return self._split(self._table.read(max_version))

    def changes_after(self, version: int) -> SalesTables:
        return self._split(self._table.appended_after(version))

    def _split(self, changes: DataFrame) -> SalesTables:
        return SalesTables(
            *(
                changes.filter(F.col("log") == name).select(*schema.names)
                for name, schema in self._log_schemas.items()
            )
        )


def _fingerprint_base_tables(spark: SparkSession, data_dir: str) -> str:
    """Return a checksum of the base tables' file metadata without reading file contents."""
    paths = [
        table_path(data_dir, n) for n in TABLE_NAMES if has_table(spark, data_dir, n)
    ]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def _open_base_version(
    spark: SparkSession, journal_dir: str, snapshot_id: str
) -> Version:
    """Get or create a snapshot's directory, versioned after all changes to earlier snapshots."""
    base_versions = VersionedFolder(spark, journal_dir)
    latest, next_version = base_versions.latest(), 0
    if latest:
        if read_text(spark, f"{latest.path}/_snapshot") == snapshot_id:
            return latest
        logger.warning(
            "The base tables are new, so the journal in %s begins afresh", journal_dir
        )
        next_version = max(
            latest.number + 1, VersionedFolder(spark, latest.path).next_number()
        )
    with base_versions.commit(number=next_version) as base:
        write_text(spark, f"{base.path}/_snapshot", snapshot_id)
    return base
