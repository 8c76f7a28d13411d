"""Versioned Parquet tables that support overwrite, append or upsert.

Every write commits one version of a ``VersionedFolder``. A writer may supply the version number,
such as its micro-batch ID. A write is skipped if the table has already reached that version, which
makes replays idempotent.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sizing import with_lookup_join_hint
from shelfcast.sources.folders import exists, list_names, read_text, write_text
from shelfcast.sources.outputs import write_partitioned
from shelfcast.sources.scratch import create_small_df
from shelfcast.sources.versions import (
    DELTA_VERSION,
    FULL_VERSION,
    Version,
    VersionedFolder,
)

QUARANTINE = "set_aside"

_MERGED = "merged"
# Spark skips subdirectories with a leading underscore unless their path is given explicitly.
_SPLIT = "_split"
_PARTITION_MANIFEST = "_partitions.json"


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._root = folder
        self._folder = VersionedFolder(spark, folder)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def version(self) -> int | None:
        """The latest committed version number, or ``None`` before the first write."""
        latest = self._folder.latest()
        return latest.number if latest else None

    @property
    def first_version(self) -> int | None:
        return min((commit.number for commit in self._folder.versions()), default=None)

    def has_reached(self, version: int | None) -> bool:
        current = self.version
        return version is not None and current is not None and version <= current

    def _up_to(self, version: int | None) -> list[Version]:
        return [
            v for v in self._folder.versions() if version is None or v.number <= version
        ]

    def _parts_after(self, version: int) -> list[str]:
        return [
            v.path
            for v in self._folder.versions()
            if v.kind == DELTA_VERSION and v.number > version
        ]

    def _write(self, df: DataFrame, kind: str, version: int | None) -> int:
        with self._folder.commit(kind, version) as target:
            df.to(self._schema).write.parquet(target.path)
        return target.number

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema
        if not paths:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)


class StoredTable(_VersionedTable):
    """A table where each write is a full snapshot."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        if not self.has_reached(version):
            self._write(df, FULL_VERSION, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). It is empty before the first write."""
        return self._scan([commit.path for commit in self._up_to(version)[-1:]])


class AppendTable(_VersionedTable):
    """An append-only table with tiered compaction.

    Every ``fan_in`` batches are compacted into one directory, as are every ``fan_in`` of those, and
    so on. Both the number of directories to read and write amplification therefore grow
    logarithmically with the batch count. Compaction retains only the rows that ``keep`` returns.

    A batch may include the boolean ``QUARANTINE`` column. Rows where it is true are stored alongside
    the batch but excluded from the table, so a single pass over a plan can produce both outputs.
    """

    fan_in = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, folder, schema)
        self._keep = keep

    def append(self, df: DataFrame, version: int | None = None) -> None:
        if self.has_reached(version):
            return
        new_version = self._write(df, DELTA_VERSION, version)
        tier = 0
        while len(paths := self._tiers(new_version).get(tier, [])) >= self.fan_in:
            tier += 1
            self._write(
                self._keep(self._scan(paths)), f"{_MERGED}{tier:02d}", new_version
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._scan(
            [path for paths in self._tiers(version).values() for path in paths]
        )

    def appended_after(self, version: int) -> DataFrame:
        """Return the rows appended after ``version``."""
        return self._scan(self._parts_after(version))

    def set_aside_after(self, version: int) -> DataFrame:
        """Return the rows quarantined after ``version``."""
        quarantine_dirs = [
            self._side(path, "true") for path in self._parts_after(version)
        ]
        return super()._scan([directory for directory in quarantine_dirs if directory])

    def _write(self, df: DataFrame, kind: str, version: int | None) -> int:
        if QUARANTINE not in df.columns:
            return super()._write(df, kind, version)
        flagged_df = df.fillna(False, QUARANTINE)
        schema = StructType(list(self._schema)).add(QUARANTINE, "boolean")
        with self._folder.commit(kind, version) as target:
            write_partitioned(
                flagged_df.to(schema), f"{target.path}/{_SPLIT}", [QUARANTINE]
            )
        return target.number

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return super()._scan(
            [self._side(path, "false") or path for path in paths], schema
        )

    def _side(self, path: str, quarantine_value: str) -> str | None:
        """Return a batch's partition path for ``quarantine_value``, or ``None`` if there is none."""
        partition_path = f"{path}/{_SPLIT}/{QUARANTINE}={quarantine_value}"
        return partition_path if exists(self._spark, partition_path) else None

    def _tiers(self, version: int | None) -> dict[int, list[str]]:
        """Return the active directories, grouped by compaction tier."""
        tiers: dict[int, list[str]] = {}
        for commit in self._up_to(version):
            tier = (
                0
                if commit.kind == DELTA_VERSION
                else int(commit.kind.removeprefix(_MERGED))
            )
            tiers.pop(tier - 1, None)
            tiers.setdefault(tier, []).append(commit.path)
        return tiers


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key and null-safe key matching.

    An upsert writes only the changed rows as a delta, and reads merge deltas into the latest
    snapshot. Snapshots are partitioned by ``partition``, an integer expression over the keys that
    must be low-cardinality and non-null. After ``max_parts`` upserts, compaction rewrites the
    affected partitions, and the new snapshot's manifest references the others in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | int = 0,
        max_parts: int = 50,
    ) -> None:
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._partition = F.lit(partition)
        self._max_parts = max_parts
        self._part_schema = (
            StructType(list(self._schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        if not self.has_reached(version):
            self._write_whole(df, version, {})

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_where: Column | bool = False,
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``delete_where``."""
        if self.has_reached(version):
            return
        with self._folder.commit(DELTA_VERSION, version) as target:
            is_deleted = F.lit(delete_where).eqNullSafe(True)
            metadata_columns = {
                "_deleted": is_deleted,
                "_version": F.lit(target.number),
            }
            df.withColumns(metadata_columns).to(self._part_schema).write.parquet(
                target.path
            )
        manifest, delta_paths = self._layout(target.number)
        if len(delta_paths) >= self._max_parts:
            changed = self.partitions_of(self._scan(delta_paths, self._part_schema))
            unchanged = {
                partition_id: manifest[partition_id]
                for partition_id in manifest.keys() - changed
            }
            self._write_whole(self.read(partitions=changed), target.number, unchanged)

    def read(
        self, version: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally pruned to ``partitions``."""
        return self._overlay(*self._layers(version, partitions))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, reading only those keys' partitions."""
        layers = self._layers(version, self.partitions_of(keys_df))
        return self._overlay(
            *(self._match(layer, keys_df, "left_semi") for layer in layers)
        )

    def partitions_of(self, keys_df: DataFrame) -> set[int]:
        return {row[0] for row in keys_df.select(self._partition).distinct().collect()}

    def keys_upserted_after(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted after ``version``, one row per key and version."""
        return self._scan(self._parts_after(version), self._part_schema).select(
            *self._keys
        )

    def upserted_after(self, version: int) -> DataFrame:
        """Return the current rows for keys upserted after ``version``."""
        return self._newest(self._scan(self._parts_after(version), self._part_schema))

    def _write_whole(
        self, df: DataFrame, version: int | None, unchanged: dict[int, str]
    ) -> None:
        with self._folder.commit(FULL_VERSION, version) as target:
            snapshot_df = df.to(self._schema).withColumn("partition", self._partition)
            write_partitioned(snapshot_df, target.path, ["partition"])
            written = {
                int(name.removeprefix("partition=")): target.path.rpartition("/")[2]
                for name in list_names(self._spark, target.path)
                if name.startswith("partition=")
            }
            write_text(
                self._spark,
                f"{target.path}/{_PARTITION_MANIFEST}",
                json.dumps(unchanged | written),
            )

    def _layout(self, version: int | None) -> tuple[dict[int, str], list[str]]:
        """Return the latest snapshot's partition manifest and the paths of subsequent deltas."""
        snapshot, delta_paths = None, []
        for commit in self._up_to(version):
            snapshot, delta_paths = (
                (commit, [])
                if commit.kind == FULL_VERSION
                else (snapshot, [*delta_paths, commit.path])
            )
        manifest = (
            json.loads(read_text(self._spark, f"{snapshot.path}/{_PARTITION_MANIFEST}"))
            if snapshot
            else {}
        )
        return {
            int(partition_id): name for partition_id, name in manifest.items()
        }, delta_paths

    def _layers(
        self, version: int | None, partitions: Collection[int] | None
    ) -> tuple[DataFrame, DataFrame]:
        manifest, delta_paths = self._layout(version)
        deltas_df = self._scan(delta_paths, self._part_schema)
        if partitions is not None:
            manifest = {
                partition_id: manifest[partition_id]
                for partition_id in manifest
                if partition_id in partitions
            }
            deltas_df = deltas_df.filter(self._partition.isin(*partitions))
        paths = [
            f"{self._root}/{name}/partition={partition_id}"
            for partition_id, name in manifest.items()
        ]
        return self._scan(paths), deltas_df

    def _overlay(self, snapshot_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return self._match(snapshot_df, deltas_df, "left_anti").union(
            self._newest(deltas_df)
        )

    def _newest(self, deltas_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._part_schema.names if name not in self._keys
        ]
        return (
            deltas_df.groupBy(*self._keys)
            .agg(*(F.max_by(name, "_version").alias(name) for name in value_columns))
            .filter(~F.col("_deleted"))
            .select(*self._schema.names)
        )

    def _match(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        keys_df = right_df.select(*(F.col(key).alias(f"_{key}") for key in self._keys))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self._keys]
        return left_df.join(with_lookup_join_hint(keys_df), join_condition, how)
