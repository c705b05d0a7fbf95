"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclefloor.definitions import build_definition_sql
from cyclefloor.sources.inputs import SCHEMAS
from cyclefloor.sources.published import PublishedTable
from cyclefloor.sources.stored import StoredTable, list_commits

# Peaks at rows 1, 5 and 9 and troughs at rows 3 and 7, with a multiplier of 1.
THREE_PEAKS = [5.0, 3.0, 6.0, 7.0, 4.0, 2.0, 6.0, 8.0, 5.0, 4.0, 7.0, 9.0]


def quarter(number: int, first_year: int = 2000) -> str:
    """Return the label of the quarter ``number`` quarters after the start of ``first_year``."""
    return f"{first_year + number // 4}Q{number % 4 + 1}"


def make_quarterly_rows(
    country: str, rates: Iterable[float | None], first_year: int = 2000
) -> list[tuple]:
    """Build panel rows for consecutive quarters, skipping those whose rate is ``None``."""
    return [
        (country, quarter(i, first_year), float(rate))
        for i, rate in enumerate(rates)
        if rate is not None
    ]


def parameters(*countries: str) -> list[tuple]:
    """Build one parameter row per country, with a multiplier of 1 and no start bound."""
    return [
        (line_number, country, 1.0, None)
        for line_number, country in enumerate(countries, start=1)
    ]


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    assert rows_by_table.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a log from its commits, or a published table as plain Parquet like any consumer."""
    return spark.read.parquet(
        *[commit.folder for commit in list_commits(spark, path)] or [path]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(table: str, version: int | None = None) -> Iterator[None]:
    """Simulate a crash just before ``table`` is written, optionally only for ``version``."""
    original_save = StoredTable._save
    original_overwrite = PublishedTable.overwrite

    def crash_if_target(path: str, number: int | None = None) -> None:
        if path.endswith(f"/{table}") and version in (None, number):
            raise SimulatedCrash(f"stopped before {table}")

    def patched_save(
        self: StoredTable, df: DataFrame, kind: str, number: int
    ) -> object:
        crash_if_target(self.path, number)
        return original_save(self, df, kind, number)

    def patched_overwrite(self: PublishedTable, df: DataFrame) -> DataFrame:
        crash_if_target(self.path)
        return original_overwrite(self, df)

    with (
        mock.patch.object(StoredTable, "_save", patched_save),
        mock.patch.object(PublishedTable, "overwrite", patched_overwrite),
    ):
        yield


def column(df: DataFrame, col_name: str, order: str = "quarter") -> list:
    return [row[col_name] for row in df.orderBy(order).collect()]


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(build_definition_sql(name)))


def assert_matches_reference(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that a result matches its SQL definition and return the number of rows compared."""
    actual = result.toArrow()
    expected = run_reference_query(name, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual.num_rows


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal in any order, comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(values.to_pylist() for values in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        str(value) for value in row if not isinstance(value, float | None)
    ]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
