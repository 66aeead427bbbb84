"""Reference SQL definitions for the reports.

A ``.sql`` file next to each job defines its expected result for the default parameters, in plain
DuckDB SQL over the source tables. Analysts use it as the report's specification, and tests validate
the Spark job against it. A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, ending with ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def get_definition_names() -> set[str]:
    """Return the names of all definitions."""
    return set(_load_definitions())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
