"""Full tables published at fixed paths, readable by any Parquet or CSV reader.

An in-place overwrite deletes the folder first, so a job that fails midway leaves neither the old
table nor the new one. Instead, tables are written to a staging folder and promoted by renaming::

    gap_table/                          the current version only
    .versions/gap_table/next/           a fully written version whose promotion was interrupted
    .versions/gap_table/retired-<when>/ a previous version, kept until a retention job expires it

Concurrent writers are not supported. The file system should support atomic folder renames, as HDFS
and POSIX file systems do.
"""

import uuid
from datetime import UTC, datetime
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclefloor.errors import InputError
from cyclefloor.sources.filesystem import resolve_hadoop_path
from cyclefloor.sources.formats import build_file_writer, read_files
from cyclefloor.workspace import run_concurrently

# Marks a folder as written by this module. Non-empty folders without it are never moved.
PUBLISHED_MARKER = "_PUBLISHED"


class PublishedTable:
    """A versioned table at ``path``. Set ``compact`` if it is overwritten frequently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        compact: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.compact = compact
        self._storage, table_path = resolve_hadoop_path(spark, path)
        self._current = self._storage.makeQualified(table_path)
        self._versions = self._current.getParent().suffix(
            f"/.versions/{self._current.getName()}"
        )
        self._next = self._versions.suffix("/next")
        self._mark = self._current.suffix(f"/{PUBLISHED_MARKER}")

    def exists(self) -> bool:
        """Complete any interrupted promotion, then return whether the table exists."""
        self._promote()
        return self._storage.exists(self._mark)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current version. The DataFrame is valid until the table is overwritten."""
        return read_files(self.spark, [self.path], schema, self.file_format)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read it back."""
        self._require_own_folder()
        self._promote()
        staging_path = self._versions.suffix(f"/draft-{uuid.uuid4().hex}")
        try:
            build_file_writer(rows, self.file_format, self.compact).save(
                staging_path.toString()
            )
            self._storage.createNewFile(staging_path.suffix(f"/{PUBLISHED_MARKER}"))
            self._rename(staging_path, self._next)
        finally:
            self._storage.delete(staging_path, True)
        self._promote()
        return self.read(rows.schema)

    def _promote(self) -> None:
        if not self._storage.exists(self._next):
            return
        self._require_own_folder()
        if self._storage.exists(self._current):
            retired_name = (
                f"retired-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            )
            self._rename(self._current, self._versions.suffix(f"/{retired_name}"))
        self._rename(self._next, self._current)

    def _require_own_folder(self) -> None:
        is_unmarked = self._storage.exists(self._current) and not self._storage.exists(
            self._mark
        )
        if is_unmarked and len(self._storage.listStatus(self._current)):
            raise InputError(
                f"{self.path} holds files that no job of this package published"
            )

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._storage.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", compact: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return PublishedTable(rows.sparkSession, path, file_format, compact).overwrite(rows)


def publish_with_rejects(
    rows: DataFrame,
    path: str,
    rejects: DataFrame,
    rejects_path: str,
    strict: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Publish a table to ``path`` and its rejected input rows to ``rejects_path``.

    If ``strict`` is set, any rejected row raises `InputError` before the table is modified.
    """
    publish_rows = partial(publish, rows, path, compact=compact)
    if not strict:
        writes = (publish_rows, partial(publish, rejects, rejects_path))
        return run_concurrently(rows.sparkSession, *writes)[0]
    if (first_reject := publish(rejects, rejects_path).first()) is not None:
        raise InputError(
            f"input was rejected, such as {first_reject.asDict()}; see {rejects_path}"
        )
    return publish_rows()
