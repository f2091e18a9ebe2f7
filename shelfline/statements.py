"""DuckDB reference queries used to independently validate the job outputs.

Each ``NAME.sql`` file is stored next to the code it describes and refers to input tables or other
statements by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    sources = [
        source
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", _load_statements()[name])
        if source in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                dependency
                for source in sources
                for dependency in _resolve_dependencies(source)
            ]
            + [name]
        )
    )


def statement_names() -> list[str]:
    """Return the names of all statements, including intermediate ones."""
    return sorted(_load_statements())


def load_statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
