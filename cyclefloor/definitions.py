"""Reference definitions of the queries, written in plain DuckDB SQL.

The ``.sql`` files next to the code favour clarity over scale. No job runs them: the tests compare
each query with its definition. A ``${name}`` placeholder expands to the definition with that name.
To run a definition on other data, alias that data to the name of the table the definition reads.
"""

from collections.abc import Set
from functools import cache
from pathlib import Path
from string import Template


def list_definition_names() -> Set[str]:
    """Return the names of all SQL definitions."""
    return _find_sql_files().keys()


def build_definition_sql(name: str) -> str:
    """Expand placeholders recursively into one self-contained query over the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: build_definition_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
