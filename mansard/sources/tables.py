"""Parquet tables with atomic commits, so a failed or interrupted run cannot corrupt them.

Spark's overwrite mode deletes the old output before the new one exists. Here every write goes to a
new subfolder instead, and becomes visible only once a marker in ``_commits`` references it. Writes
are atomic even on object stores, which cannot rename folders. A table supports one writer at a
time. Files are never deleted: :meth:`Table.unused_folders` lists the folders that can be removed.

For tables that external tools must read from a fixed path, see :mod:`mansard.sources.releases`.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mansard.functions.numbers import is_not_true
from mansard.sources.folders import Folder
from mansard.sources.literals import create_small_dataframe


@dataclass(frozen=True)
class Commit:
    """Metadata for one committed write."""

    folder: str
    schema: str
    n_rows: int
    replaces_table: bool
    batch: str | None = None
    partition: str | None = None
    sources: Sequence[str] = ()


def _commit_marker_name(version: int) -> str:
    return f"{version:08d}.json"


def _batch_marker_name(batch: str) -> str:
    return f"{hashlib.sha256(batch.encode()).hexdigest()}.json"


class Table:
    """A Parquet table that supports overwrites and appends, idempotent for named batches.

    If ``schema`` is provided, the table reads as empty until the first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.path = str(path)
        self._markers = Folder(spark, f"{path}/_commits")
        self._batches = Folder(spark, f"{path}/_batches")
        self._known: dict[int, Commit] = {}

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid listing the markers."""
        latest, step = max(self._known, default=0), 1
        while self._markers.holds(_commit_marker_name(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * self._markers.holds(_commit_marker_name(latest + step))
        return latest

    def commits(self) -> list[Commit]:
        """Return the full commit history, oldest first. Reads and writes do not need it."""
        return [self._read_commit(version) for version in range(1, self.version() + 1)]

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot: the last overwrite and all later commits."""
        commits = []
        for version in range(self.version(), 0, -1):
            commits.append(self._read_commit(version))
            if commits[-1].replaces_table:
                break
        return commits[::-1]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._markers.holds(_commit_marker_name(1))

    def finished(self, batch: str) -> Commit | None:
        """Return the commit for ``batch``, or None if it has not been committed."""
        for commit in self.live_commits():
            if commit.batch == batch:
                return commit
        if self._batches.holds(name := _batch_marker_name(batch)):
            return Commit(**json.loads(self._batches.read_text(name)))
        return None

    def sources(self) -> set[str]:
        """Return the sources recorded by the commits in the current snapshot."""
        return {source for commit in self.live_commits() for source in commit.sources}

    def finished_batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {commit.batch for commit in self.commits() if commit.batch is not None}

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        return [f"{self.path}/{commit.folder}" for commit in self.live_commits()]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted data folders, safe to delete while no job is running."""
        all_folders = (
            f"{self.path}/{name}" for name in Folder(self.spark, self.path).names()
        )
        return sorted(set(all_folders) - set(self.folders()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self.live_commits()
        if commits:
            return self._combine(commits)
        if self.schema is None:
            raise FileNotFoundError(
                f"Nothing has been written to the table {self.path}"
            )
        return create_small_dataframe(self.spark, [], self.schema)

    def replace(
        self, df: DataFrame, batch: str | None = None, sources: Sequence[str] = ()
    ) -> Commit:
        """Overwrite the table with ``df``, unless ``batch`` is already committed."""
        return self._commit(df, replaces_table=True, batch=batch, sources=sources)

    def append(
        self, df: DataFrame, batch: str | None = None, sources: Sequence[str] = ()
    ) -> Commit:
        """Append ``df`` to the table, unless ``batch`` is already committed."""
        return self._commit(df, replaces_table=False, batch=batch, sources=sources)

    def _read_commit(self, version: int) -> Commit:
        if version not in self._known:
            self._known[version] = Commit(
                **json.loads(self._markers.read_text(_commit_marker_name(version)))
            )
        return self._known[version]

    def _commit(
        self, df: DataFrame, replaces_table: bool, batch: str | None = None, **metadata
    ) -> Commit:
        if batch is not None and (existing_commit := self.finished(batch)):
            return existing_commit
        version = self.version() + 1
        folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        observed_df = self._arranged(df).observe(observation, F.count("*").alias("n"))
        self._write(observed_df, f"{self.path}/{folder}")
        if replaces_table:
            self._remember_batches()
        commit = Commit(
            folder,
            df.schema.json(),
            observation.get["n"],
            replaces_table,
            batch,
            **metadata,
        )
        self._markers.add_text(_commit_marker_name(version), json.dumps(asdict(commit)))
        self._known[version] = commit
        return commit

    def _remember_batches(self) -> None:
        """Index the live batches by name so they can still be looked up after an overwrite."""
        for commit in self.live_commits():
            if commit.batch and not self._batches.holds(
                name := _batch_marker_name(commit.batch)
            ):
                self._batches.add_text(name, json.dumps(asdict(commit)))

    def _combine(self, commits: list[Commit]) -> DataFrame:
        schema = StructType.fromJson(json.loads(commits[-1].schema))
        return self._scan(
            [f"{self.path}/{commit.folder}" for commit in commits], schema
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


class SplitTable(Table):
    """Several tables committed together as partitions, routed by the ``part`` expression."""

    _PART = "part"

    def __init__(self, spark: SparkSession, path: str, part: Column):
        super().__init__(spark, path)
        self.part = part

    def read(self) -> DataFrame:
        """Read all partitions."""
        return super().read().drop(self._PART)

    def read_part(self, name: str | Column) -> DataFrame:
        """Read one partition, using partition pruning to skip the others."""
        return super().read().filter(F.col(self._PART) == name).drop(self._PART)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._PART, self.part)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(self._PART).parquet(folder)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema.add(self._PART, StringType()))
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)


class PartitionedTable(SplitTable):
    """A table partitioned by a code column, with per-partition reads and overwrites."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.code = F.col(column)
        super().__init__(spark, path, self._part_of(self.code))

    def read_partition(self, code: str) -> DataFrame:
        """Read the rows whose partition column equals ``code``."""
        return self.read_part(self._part_of(F.lit(code))).filter(self.code == code)

    def replace_partition(self, code: str, df: DataFrame) -> Commit:
        """Overwrite partition ``code`` from ``df``, which may be empty. Others are untouched."""
        return self._commit(
            df.filter(self.code == code), replaces_table=False, partition=code
        )

    @staticmethod
    def _part_of(code: Column) -> Column:
        """Map a code to a folder. Padded or malformed codes are not path-safe and go to "other"."""
        return F.when(code.rlike(r"^[0-9A-Z]{1,16}\z"), code).otherwise("other")

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance to split skewed partitions across tasks and avoid many small files.
        return super()._arranged(df).hint("rebalance", self._PART)

    def _combine(self, commits: list[Commit]) -> DataFrame:
        dfs, replaced = [], []
        for commit in reversed(commits):
            df = super()._combine([commit])
            dfs.append(
                df.filter(is_not_true(self.code.isin(replaced))) if replaced else df
            )
            if commit.partition is not None:
                replaced.append(commit.partition)
        return reduce(DataFrame.unionByName, dfs)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the affected keys.

    Reads return the latest version of each key. After ``max_writes`` upserts the table is compacted
    into a single folder, which bounds both the read cost and the number of rows stored per key.
    """

    _VERSION, _DELETED = "_version", "_deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        max_writes: int = 32,
    ):
        self.log = Table(spark, path, schema)
        self.keys = list(keys)
        self.max_writes = max_writes

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.exists()

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``wanted``."""
        df, n_commits = self.log.read(), len(self.log.live_commits())
        if not n_commits:
            return df
        if wanted is not None:
            join_cond = [
                F.col(f"held.{k}").eqNullSafe(F.col(f"wanted.{k}")) for k in self.keys
            ]
            df = df.alias("held").join(wanted.alias("wanted"), join_cond, "left_semi")
        if n_commits > 1:
            value_columns = [name for name in df.columns if name not in self.keys]
            latest = F.max_by(F.struct(*value_columns), self._VERSION).alias("latest")
            latest_df = (
                df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
            )
            df = latest_df.select(*df.columns)
        return df.filter(~F.col(self._DELETED)).drop(self._VERSION, self._DELETED)

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``df``, unless ``batch`` is already committed."""
        self.log.replace(self._stamped(df, deleted=False), batch)

    def upsert(
        self, df: DataFrame, batch: str | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes`` in one atomic commit.

        Keys must be unique across both inputs. An already committed ``batch`` is skipped.
        """
        changes = self._stamped(df, deleted=False)
        if deletes is not None:
            tombstones = self._stamped(deletes.select(*self.keys), deleted=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.log.append(changes, batch)
        if len(self.log.live_commits()) > self.max_writes:
            self.replace(self.read())

    def _stamped(self, df: DataFrame, deleted: bool) -> DataFrame:
        version = self.log.version()
        return df.withColumns(
            {self._VERSION: F.lit(version), self._DELETED: F.lit(deleted)}
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the new snapshot."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()
