"""Plain SQL reference implementation of the billing rules, used to cross-check the Spark jobs.

Each ``<name>.sql`` file in the package defines one DuckDB relation, using the standard policy and
default dates. The queries are deliberately naive (for example, one row per lease and day) and share
none of the jobs' optimizations. A ``-- uses:`` line lists the relations that a file depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return [
        *(relation for dep in direct_deps for relation in _resolve_dependencies(dep)),
        name,
    ]


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def build_query(name: str) -> str:
    """Build a self-contained query for a relation, over views named after the input tables."""
    relations = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{relation} AS (\n{_load_definitions()[relation]})" for relation in relations
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
