"""Versioned state tables with atomic commits for incremental and streaming jobs.

Each write goes to a new versioned folder and becomes visible once Spark's ``_SUCCESS`` marker
exists. Rows are partitioned by a hash bucket of the first key column, and by decade if they have a
year, so that an update reads and compacts only the affected partitions::

    releases/v0000000001-append-3f9c1a2b/_part=5of8-199/
    releases/v0000000002-replace-77d0e4c1/_part=5of8-202/

Files are never deleted; `StoredTable.superseded` lists the folders a retention job may expire. A
table supports one writer at a time and any number of readers.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    pmod,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cyclefloor.operators.spreading import (
    can_broadcast,
    repartition_by_range,
    estimate_partition_count,
)
from cyclefloor.sources.filesystem import glob_paths
from cyclefloor.sources.formats import read_files

# Hash bucket count for new tables, defaulting to one bucket per CORES_PER_BUCKET cluster cores.
# Existing tables keep their original bucket count.
BUCKETS_SETTING = "spark.cyclefloor.stateBuckets"
CORES_PER_BUCKET = 4

# Commit kinds. A compaction (TIDY) fully rewrites some partitions and sorts after the last change
# it includes.
APPEND = "append"
REPLACE = "replace"
TIDY = "tidy"
WHOLE = "whole"
SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/v(?P<version>\d+)-(?P<kind>[a-z]+)-\w+)/_SUCCESS"
)
PART, VERSION_DIGITS = "_part", 10

# Marks tombstone rows, which delete all earlier rows with the same key.
TOMBSTONE_COLUMN = "_clears_key"


class Commit(NamedTuple):
    """A completed write."""

    version: int
    kind: str
    folder: str


def list_commits(spark: SparkSession, path: str) -> list[Commit]:
    """Return the commits under ``path``, oldest first."""
    markers = glob_paths(spark, f"{path}/v*-*-*/_SUCCESS")
    matches = filter(None, map(SUCCESS_MARKER_PATTERN.fullmatch, markers))
    return sorted(Commit(int(m["version"]), m["kind"], m["folder"]) for m in matches)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path`` that supports overwrite, append and replace by ``key``.

    ``year`` is a SQL expression that derives a row's year from its key. Writes take an optional
    ``version`` and are skipped if it already exists, which makes replaying a micro-batch
    idempotent. Partitions with more than ``max_changes`` commits are compacted. A table without a
    key is not partitioned.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    year: str = "0"
    max_changes: int = 16

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(list_commits(self.spark, self.path))

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``; empty if none exists.

        If ``near`` is given, prune the read to the partitions that its rows map to.
        """
        live_commits = self._live(before)
        if near is not None:
            target_parts = (
                near.select(self._partition(live_commits)).distinct().collect()
            )
            live_commits = {
                part: live_commits[part]
                for (part,) in target_parts
                if part in live_commits
            }
        return self._resolve(
            [commit for commits in live_commits.values() for commit in commits]
        )

    def lay_out(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Add the `PART` column and range-partition ``df`` to match the storage order.

        Grouping by `PART` and the key, then writing the result, needs no further shuffle.
        """
        with_part_df = df.withColumn(PART, self._partition(self._live()))
        return repartition_by_range(with_part_df, [PART, *self.key], n_partitions)

    def overwrite(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(self._to_store(df), WHOLE, version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._write(self._to_store(df), APPEND, version)

    def replace(
        self, keys: DataFrame, df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Replace all rows matching the non-null ``keys`` with ``df`` and read the new rows back.

        Keys with no rows in ``df`` are deleted. Only the delta is written.
        """
        if not self.exists():
            return self.overwrite(df, version)
        tombstones = keys.select(*self.key, lit(True).alias(TOMBSTONE_COLUMN))
        delta_df = df.select(*self._columns).unionByName(
            tombstones, allowMissingColumns=True
        )
        return self._write(delta_df, REPLACE, version)

    def superseded(self) -> list[str]:
        """Return the folders needed by neither the current nor the previous version."""
        all_commits = [
            commit for commits in self._pieces().values() for commit in commits
        ]
        latest = max((commit.version for commit in all_commits), default=0)
        retained = {
            c
            for before in (latest, None)
            for cs in self._live(before).values()
            for c in cs
        }
        return [
            c.folder for c in all_commits if c.version < latest and c not in retained
        ]

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _to_store(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._columns, *([PART] if self.key and PART in df.columns else [])
        )

    def _pieces(
        self, before: int | None = None, since_whole: bool = False
    ) -> dict[str, list[Commit]]:
        """Return each partition's committed folders, oldest first."""
        commits = list_commits(self.spark, self.path)
        commits = [
            commit for commit in commits if before is None or commit.version < before
        ]
        if since_whole:
            del commits[
                : max((i for i, c in enumerate(commits) if c.kind == WHOLE), default=0)
            ]
        if not self.key:
            return {"": commits}
        by_folder = {commit.folder: commit for commit in commits}
        by_partition = defaultdict(list)
        for folder in sorted(glob_paths(self.spark, f"{self.path}/v*/{PART}=*")):
            parent, part = folder.rsplit(f"/{PART}=", 1)
            if parent in by_folder:
                by_partition[part].append(by_folder[parent]._replace(folder=folder))
        return dict(by_partition)

    def _live(self, before: int | None = None) -> dict[str, list[Commit]]:
        """Return each partition's commits, starting at its latest overwrite or compaction."""
        return {
            part: commits[
                max((i for i, c in enumerate(commits) if c.kind == TIDY), default=0) :
            ]
            for part, commits in self._pieces(before, since_whole=True).items()
        }

    def _partition(self, live_commits: dict[str, list[Commit]]) -> Column:
        existing_counts = (re.search(r"of(\d+)", part)[1] for part in live_commits)
        default_count = str(
            math.ceil(self.spark.sparkContext.defaultParallelism / CORES_PER_BUCKET)
        )
        n_buckets = int(
            next(existing_counts, self.spark.conf.get(BUCKETS_SETTING, default_count))
        )
        bucket = pmod(xxhash64(self.key[0]), lit(n_buckets))
        return concat(bucket, lit(f"of{n_buckets}-"), expr(f"({self.year}) DIV 10"))

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge ``commits`` on read, dropping rows deleted by a later commit's tombstones."""
        schema = f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        df = read_files(
            self.spark, [commit.folder for commit in commits], schema, "parquet"
        )
        replace_paths = [commit.folder for commit in commits if commit.kind == REPLACE]
        if replace_paths and len({commit.version for commit in commits}) > 1:
            relative_path = substring_index("_metadata.file_path", "/", -3)
            version = substring(relative_path, 2, VERSION_DIGITS).cast("long")
            df = df.withColumn("_version", version)
            tombstones = read_files(
                self.spark, replace_paths, schema, "parquet"
            ).filter(TOMBSTONE_COLUMN)
            if can_broadcast(tombstones):
                latest_tombstones = tombstones.groupBy(*self.key).agg(
                    F.max(version).alias("_cleared_in")
                )
                df = df.join(broadcast(latest_tombstones), list(self.key), "left")
            else:
                is_tombstone = reduce(
                    and_, map(isnotnull, self.key), col(TOMBSTONE_COLUMN)
                )
                delete_version = F.max(when(is_tombstone, col("_version"))).over(
                    Window.partitionBy(*self.key)
                )
                df = repartition_by_range(df, self.key, estimate_partition_count(df))
                df = df.withColumn("_cleared_in", delete_version)
            df = df.filter("_cleared_in IS NULL OR _version >= _cleared_in")
        return df.filter(col(TOMBSTONE_COLUMN).isNull()).select(*self._columns)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        """Commit a version unless it already exists, compact if needed, and read it back."""
        commits = {
            commit.version: commit
            for commit in list_commits(self.spark, self.path)[::-1]
        }
        if version is None:
            version = max(commits, default=-1) + 1
        if version not in commits:
            if self.key and PART not in df.columns:
                df = df.withColumn(PART, self._partition(self._live())).hint(
                    "rebalance", PART
                )
            commits[version] = self._save(df, kind, version)
            if self.key and len(commits) > self.max_changes:
                self._tidy(version)
        return self._resolve([commits[version]])

    def _tidy(self, version: int) -> None:
        to_compact = {
            part: cs for part, cs in self._live().items() if len(cs) > self.max_changes
        }
        if to_compact:
            df = self._resolve(
                [commit for commits in to_compact.values() for commit in commits]
            )
            # A null-key tombstone deletes nothing but ensures that empty partitions get a folder.
            placeholders = self.spark.createDataFrame(
                [(part, True) for part in to_compact], [PART, TOMBSTONE_COLUMN]
            )
            df = df.withColumn(PART, self._partition(to_compact))
            df = df.unionByName(placeholders, allowMissingColumns=True)
            self._save(df.hint("rebalance", PART), TIDY, version)

    def _save(self, df: DataFrame, kind: str, version: int) -> Commit:
        writer = df.write
        if self.key:
            writer = df.sortWithinPartitions(PART, *self.key).write.partitionBy(PART)
        folder = (
            f"{self.path}/v{version:0{VERSION_DIGITS}d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        return Commit(version, kind, folder)
