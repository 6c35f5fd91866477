"""A Parquet table with atomic, idempotent batch commits."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, unix_millis, xxhash64

from shoptrail.functions.times import MS_PER_DAY
from shoptrail.operators.skew import join_lookup_table
from shoptrail.sources import files
from shoptrail.sources.datasets import from_records

COMMITS_DIR = "_commits"
OWNER_FILE = "_stream.json"
METADATA_SCHEMA = "retired boolean, version int"
# Number of hash partitions for a keyed table with no time column. Existing tables depend on this value.
KEY_BUCKETS = 16


class _Commit(NamedTuple):
    """A committed directory, named ``<version>_<attempt>_<batch id>``. Compactions have no batch ID."""

    folder: str
    version: int
    batch_id: str

    @classmethod
    def named(cls, folder: str) -> Self:
        version, _, batch_id = folder.split("_", 2)
        return cls(folder, int(version), unquote(batch_id))


@dataclass
class BatchTable:
    """A single-writer, merge-on-read table that supports appends and updates on plain Parquet.

    Each batch writes its inserts and tombstones (``retired`` rows) to a new directory, then writes a
    commit marker. Readers only see committed directories, so an interrupted batch leaves the table
    intact. A batch reads and compacts only the partitions it touches. Files are never deleted.

    Attributes:
        key: Key columns. A tombstone hides all earlier rows with its key. Without a key, the table is append-only.
        time: Timestamp column used to partition by UTC day. If unset, rows are partitioned by key hash.
            It must be part of the key, if there is one.
        compact_after: A partition is compacted once it spans more than this many directories.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    time: str | None = None
    compact_after: int = 64
    _listings: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def claim(self, stream_id: str) -> None:
        """Reserve the table for one stream. Another stream's batch IDs would restart at 0 and be skipped as replays."""
        path = files.join(self.path, OWNER_FILE)
        if not files.exists(self.spark, path) and not any(
            map(str.isdigit, self.batch_ids())
        ):
            files.write_json(self.spark, path, stream_id)
        if (
            not files.exists(self.spark, path)
            or files.read_json(self.spark, path) != stream_id
        ):
            raise ValueError(
                f"{self.path} is fed by another stream; use that stream's checkpoint, or a new table"
            )

    def batch_ids(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return [commit.batch_id for commit in self._commits() if commit.batch_id]

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return str(batch_id) in self.batch_ids()

    def commit(
        self, batch_id: int | str, inserted: DataFrame, retired: DataFrame | None = None
    ) -> None:
        """Commit a batch, skipping it if its ID has already been committed."""
        if batch_id == "":
            raise ValueError("A batch needs an id")
        if self.has_batch(batch_id):
            return
        changes = inserted.withColumn("retired", lit(False))
        if retired is not None:
            changes = changes.unionByName(retired.withColumn("retired", lit(True)))
        self._write(str(batch_id), changes)
        if fragmented := {
            partition
            for partition, folders in self._live_folders().items()
            if len(folders) > self.compact_after
        }:
            self._write(
                "",
                self._current(self._changes_in(fragmented)).withColumn(
                    "retired", lit(False)
                ),
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._changes_in(self._live_folders()))

    def matching(self, batch: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Join the current rows to the distinct rows of ``batch`` on ``join_keys``.

        ``join_keys`` must determine the partition and be a subset of the table key, if there is one. Only
        the batch's partitions are scanned, and the join runs before tombstones are applied.
        """
        partitions = {
            f"part={partition}"
            for (partition,) in batch.select(self._partition()).distinct().collect()
        }
        return self._current(
            join_lookup_table(self._changes_in(partitions), batch.distinct(), join_keys)
        )

    def changes(self, batch_id: int | str) -> DataFrame:
        """Return a batch's inserts and tombstones, distinguished by the ``retired`` column."""
        commits = [
            commit for commit in self._commits() if commit.batch_id == str(batch_id)
        ]
        return self._scan(
            [folder for commit in commits for folder in self._folders(commit).values()]
        ).drop("version")

    def _partition(self) -> Column:
        if self.time:
            return coalesce(floor(unix_millis(self.time) / MS_PER_DAY), lit(0))
        return pmod(xxhash64(*self.key), lit(KEY_BUCKETS)) if self.key else lit(0)

    def _current(self, changes: DataFrame) -> DataFrame:
        df = changes.filter(~col("retired"))
        if self.key:
            tombstones = (
                changes.filter("retired")
                .groupBy(*self.key)
                .agg(F.max("version").alias("retired_at"))
            )
            df = join_lookup_table(df, tombstones, self.key, "left").filter(
                "retired_at IS NULL OR retired_at <= version"
            )
        return df.drop("retired", "retired_at", "version")

    def _commits(self) -> list[_Commit]:
        return [
            _Commit.named(name)
            for name in files.list_directory(
                self.spark, files.join(self.path, COMMITS_DIR)
            )
        ]

    def _folders(self, commit: _Commit) -> dict[str, str]:
        """Map each partition in a commit to its directory. Commits are immutable, so listings are cached."""
        path = files.join(self.path, commit.folder)
        if path not in self._listings:
            self._listings[path] = files.list_directory(self.spark, path)
        return {
            name: files.join(path, name)
            for name in self._listings[path]
            if name.startswith("part=")
        }

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each partition to its directories, starting from its latest compaction."""
        live_folders = defaultdict(list)
        for commit in self._commits():
            for partition, folder in self._folders(commit).items():
                live_folders[partition] = (
                    [*live_folders[partition], folder] if commit.batch_id else [folder]
                )
        return live_folders

    def _changes_in(self, partitions: Collection[str]) -> DataFrame:
        live_folders = self._live_folders()
        return self._scan(
            [folder for partition in partitions for folder in live_folders[partition]]
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {METADATA_SCHEMA}"
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else from_records(self.spark, [], schema)
        )

    def _write(self, batch_id: str, changes: DataFrame) -> None:
        version = len(self._commits())
        folder = f"{version:010d}_{uuid.uuid4().hex[:8]}_{quote(batch_id, safe='')}"
        versioned = changes.withColumns(
            {"version": lit(version), "part": self._partition()}
        )
        versioned.hint("rebalance", "part").write.partitionBy("part").parquet(
            files.join(self.path, folder)
        )
        files.write_json(self.spark, files.join(self.path, COMMITS_DIR, folder), {})
