"""Parquet table storage with atomic multi-table commits.

Every write goes to a new directory, and a commit is a small JSON file listing each table's
directories. Readers use the latest commit, so they see all of a load or none of it, and an
interrupted run needs no recovery. Data directories are never modified or deleted.

Keyed tables are hash-partitioned, and an update reads and rewrites only the affected partitions.
The partition count depends on the stored size and is recomputed whenever no partition is retained.

    <root>/_commits/0000000001.json
    <root>/<table>/<write id>/part-*.parquet
    <root>/<keyed table>/<write id>/partition=<number>/part-*.parquet
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wellstead.runtime import checkpoint, table_partitions
from wellstead.schema import Table
from wellstead.sources.files import HadoopFileSystem

# A set of partition ids, or None for the entire table.
Partitions = frozenset[int] | None


class DataDirectory(NamedTuple):
    """A data directory and, if it is partitioned, the ids of its active partitions."""

    folder: str
    partitions: tuple[int, ...] = ()


class TableManifest(NamedTuple):
    """The data directories that make up a table. Paths under the root are relative to it.

    ``largest_id`` is set only if the last writer provided it.
    """

    table: Table
    parts: tuple[DataDirectory, ...] = ()
    n_partitions: int | None = None
    largest_id: int | None = None


class ConcurrentCommitError(RuntimeError):
    """A concurrent writer changed a table that this writer has read or written."""


class TableStore:
    """A snapshot of the last committed tables under ``root``, plus its own uncommitted writes.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.version = self._newest_version()
        self.layouts, self.last_batches = self._load()
        self._committed = dict(self.layouts)
        self._used: set[str] = set()

    def __contains__(self, table: Table) -> bool:
        return table.name in self.layouts

    def reopen(self) -> Self:
        """Return a new instance of the store at the latest commit."""
        return type(self)(self.spark, self.root)

    def branch(self, root: str, only: Sequence[Table] | None = None) -> Self:
        """Open the store at ``root``, initializing it as a shallow clone of this one if empty."""
        branch = type(self)(self.spark, root)
        if not branch.layouts:
            for name, manifest in self.layouts.items():
                if only is None or name in (table.name for table in only):
                    absolute_dirs = (
                        DataDirectory(self._locate(path), active_ids)
                        for path, active_ids in manifest.parts
                    )
                    branch.layouts[name] = manifest._replace(parts=tuple(absolute_dirs))
            branch.commit()
        return branch

    def is_partitioned(self, table: Table) -> bool:
        """Return whether the table has data directories and all of them are partitioned."""
        data_dirs = self._layout(table).parts
        return bool(data_dirs) and all(data_dir.partitions for data_dir in data_dirs)

    def partitions_of(self, table: Table, keys: DataFrame) -> Partitions:
        """Return the partition ids for the ``partitioned_by`` values in ``keys``."""
        if not self.is_partitioned(table):
            return None
        partitions_df = keys.select(
            _compute_partition_id(table, self._layout(table).n_partitions)
        )
        return frozenset(
            partition_id for (partition_id,) in partitions_df.distinct().collect()
        )

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if table not in self:
            raise LookupError(f"There is no table {table.name} under {self.root}.")
        return self._scan(table, *self._folders(table, partitions))

    def read_around(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read only the partitions that may contain any of ``keys``."""
        return self.read(table, self.partitions_of(table, keys))

    def largest_id(self, table: Table) -> int | None:
        """Return the table's maximum id, skipping the scan if the manifest records it."""
        max_id = self._layout(table).largest_id
        return (
            self.read(table).agg(F.max(table.id)).first()[0]
            if max_id is None
            else max_id
        )

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not already exist."""
        self.layouts[table.name] = self._layout(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._write(table, df, self._layout(table).parts)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions = None,
        largest_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from the same table."""
        retained_dirs = [
            DataDirectory(path, remaining_ids)
            for path, active_ids in self._layout(table).parts
            if partitions is not None
            and (remaining_ids := tuple(sorted(set(active_ids) - partitions)))
        ]
        self._write(table, df, retained_dirs, largest_id)

    def put(self, table: Table, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df`` by natural key.

        Pass ``keys`` to list all keys to replace; those with no row in ``df`` are deleted.
        """
        df = df.select(*table.columns)
        if not self._layout(table).parts:
            self.append(table, df)
            return
        if keys is None:
            df = keys = checkpoint(df)
        affected_partitions = self.partitions_of(table, keys)
        if affected_partitions != frozenset():
            unchanged_df = self.read(table, affected_partitions).join(
                keys, list(table.natural_key), "left_anti"
            )
            self.replace(table, unchanged_df.unionByName(df), affected_partitions)

    def commit(self) -> None:
        """Atomically publish all pending writes.

        Writers may run concurrently as long as none changes a table that another reads or writes.
        """
        while not self._publish(self.version + 1):
            latest = self.reopen()
            concurrent_changes = {
                n: m for n, m in latest.layouts.items() if m != self._committed.get(n)
            }
            if conflicts := sorted(concurrent_changes.keys() & self._used):
                raise ConcurrentCommitError(
                    f"{', '.join(conflicts)} changed; run the job again."
                )
            self.version = latest.version
            self.layouts |= concurrent_changes
            for stream, batch_id in latest.last_batches.items():
                self.last_batches[stream] = max(
                    batch_id, self.last_batches.get(stream, batch_id)
                )
        self.version += 1
        self._committed = dict(self.layouts)

    def _publish(self, version: int) -> bool:
        """Write a commit file and rename it into place. Return False if the version exists."""
        tables = {
            name: {
                "ddl": table.ddl,
                "natural_key": table.natural_key,
                "partitioned_by": table.partitioned_by,
                "parts": data_dirs,
                "n_partitions": n_partitions,
                "largest_id": largest_id,
            }
            for name, (
                table,
                data_dirs,
                n_partitions,
                largest_id,
            ) in self.layouts.items()
        }
        staging_path = f"{self.root}/_commits/draft-{uuid.uuid4().hex}"
        commit = {"tables": tables, "last_batches": self.last_batches}
        self._files.write_text(staging_path, json.dumps(commit, indent=1))
        try:
            self._files.rename(staging_path, self._commit_path(version))
        except FileExistsError:
            return False
        return True

    def _load(self) -> tuple[dict[str, TableManifest], dict[str, int]]:
        """Load each table's manifest and each stream's last applied micro-batch id."""
        if not self.version:
            return {}, {}
        commit = json.loads(self._files.read_text(self._commit_path(self.version)))
        manifests = {
            name: TableManifest(
                Table(
                    name,
                    entry["ddl"],
                    tuple(entry["natural_key"]),
                    partitioned_by=tuple(entry.get("partitioned_by", ())),
                ),
                tuple(
                    DataDirectory(path, tuple(active_ids or ()))
                    for path, active_ids in entry["parts"]
                ),
                entry.get("n_partitions"),
                entry.get("largest_id"),
            )
            for name, entry in commit["tables"].items()
        }
        return manifests, commit["last_batches"]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, stride = 0, 1
        while stride:
            if self._files.exists(self._commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _layout(self, table: Table) -> TableManifest:
        self._used.add(table.name)
        return self.layouts.get(table.name, TableManifest(table))

    def _folders(self, table: Table, partitions: Partitions = None) -> list[str]:
        paths = []
        for path, active_ids in self._layout(table).parts:
            selected_ids = (
                p for p in active_ids if partitions is None or p in partitions
            )
            paths += (
                [f"{path}/partition={p}" for p in selected_ids]
                if active_ids
                else [path]
            )
        return [self._locate(path) for path in paths]

    def _n_partitions(
        self, table: Table, retained_dirs: Sequence[DataDirectory]
    ) -> int:
        if any(data_dir.partitions for data_dir in retained_dirs):
            return self._layout(table).n_partitions
        stored_bytes = sum(
            HadoopFileSystem(self.spark, path).size(path)
            for path in self._folders(table)
        )
        return table_partitions(self.spark, stored_bytes)

    def _locate(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.dtypes
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_dirs: Sequence[DataDirectory],
        largest_id: int | None = None,
    ) -> None:
        """Write ``df`` to a new directory and point the manifest at it and ``retained_dirs``."""
        df = df.select(*table.columns)
        if type_mismatches := sorted(set(df.dtypes) - set(table.dtypes)):
            raise TypeError(
                f"{table.name} is ({table.ddl}) and cannot take {type_mismatches}."
            )
        relative_path = f"{table.name}/{uuid.uuid4().hex}"
        path = self._locate(relative_path)
        data_dirs = (*retained_dirs, DataDirectory(relative_path))
        n_partitions = None
        if table.partitioned_by:
            n_partitions = self._n_partitions(table, retained_dirs)
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rebalanced_df = df.select(
                "*", _compute_partition_id(table, n_partitions)
            ).hint("rebalance", "partition")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "partition", *table.natural_key
            )
            sorted_df.write.partitionBy("partition").parquet(path)
            parsed_names = (name.partition("=") for name in self._files.names_in(path))
            written_ids = tuple(
                sorted(int(value) for _, _, value in parsed_names if value)
            )
            data_dirs = (
                (*retained_dirs, DataDirectory(relative_path, written_ids))
                if written_ids
                else tuple(retained_dirs)
            )
        else:
            df.write.parquet(path)
        self.layouts[table.name] = TableManifest(
            table, data_dirs, n_partitions, largest_id
        )


def _compute_partition_id(table: Table, n_partitions: int) -> Column:
    dtypes = dict(table.dtypes)
    key_hash = xxhash64(
        *(col(name).cast(dtypes[name]) for name in table.partitioned_by)
    )
    return pmod(key_hash, lit(n_partitions)).alias("partition")
