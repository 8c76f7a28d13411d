"""Reference SQL definitions of the job outputs.

The ``sql`` directories contain one DuckDB query per output, implemented naively with a dense panel
and window functions. Jobs never run these queries; they serve as documentation and test oracles.

A ``-- uses: a, b`` line declares a query's dependencies on other definitions.
``NAME_after_changes`` evaluates NAME on the three sales tables with their change logs applied.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

from shelfcast.sources.schemas import TABLE_NAMES

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_AFTER_CHANGES_SUFFIX = "_after_changes"


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies inlined as CTEs."""
    query, dependencies = _load(name)
    return _build_cte_query(_steps(dependencies), query)


def _load(name: str) -> tuple[str, list[str]]:
    """Return a definition's query and the names of its direct dependencies."""
    if name.endswith(_AFTER_CHANGES_SUFFIX):
        overrides = {table: f"SELECT * FROM merged_{table}" for table in TABLE_NAMES}
        query = _build_cte_query(
            overrides, build_definition_sql(name.removesuffix(_AFTER_CHANGES_SUFFIX))
        )
        return query, [f"merged_{table}" for table in TABLE_NAMES]
    [path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    query = path.read_text(encoding="utf-8")
    return query, [
        dep for names in _USES_PATTERN.findall(query) for dep in names.split(", ")
    ]


def _steps(names: Iterable[str]) -> dict[str, str]:
    """Return the queries for ``names`` and their transitive dependencies in topological order."""
    ctes = {}
    for name in names:
        query, dependencies = _load(name)
        ctes |= _steps(dependencies) | {name: query}
    return ctes


def _build_cte_query(ctes: Mapping[str, str], query: str) -> str:
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query
