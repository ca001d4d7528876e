"""Reference SQL definitions for validating job results on a small sample.

Each `.sql` file alongside the jobs is one DuckDB query, written for clarity rather than scale. It
references input tables and other definitions by name. No job depends on these files.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("tickerloom.plans", "tickerloom.streaming")
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }


def build_order(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by `name`."""
    deps = [
        table
        for table in _RELATION.findall(definitions()[name])
        if table in definitions()
    ]
    return list(
        dict.fromkeys([*(step for dep in deps for step in build_order(dep)), name])
    )


def standalone_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as CTEs."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{definitions()[step]})"
        for step in build_order(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
