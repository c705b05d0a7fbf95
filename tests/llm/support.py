"""Synthetic documents and helpers for testing the training-data operators."""

import random
import re
import zlib

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cyclefloor.definitions import build_definition_sql
from cyclefloor.llm.tables import SCHEMAS

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "digest",
    "score",
    "rank",
    "host",
    "row",
    "words",
    "length",
    "language",
)


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "changed") -> str:
    """Replace the word at each of ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else old for i, old in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(words: list[str], size: int = 5) -> list[tuple[str, ...]]:
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def kept_clashing_columns(row, but_for: str = "") -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS if name != but_for)


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        conn.create_function("crc32", _crc32, ["VARCHAR"], "BIGINT")
        return conn.sql(build_definition_sql(name)).fetchall()


def _crc32(text: str) -> int:
    return zlib.crc32(text.encode())
