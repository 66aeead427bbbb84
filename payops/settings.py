"""Database settings loaded from a TOML file, to keep URLs and credentials out of the code.

Each ``[databases.<name>]`` section has a ``url`` and may have ``options``, ``connections``,
``rows_per_query`` and ``tables``, which maps source tables to their names in that database.
``${NAME}`` in a URL or option expands to the value of that environment variable.
"""

import os
import re
import tomllib
from dataclasses import dataclass
from pathlib import Path

from payops.sources.database import Database
from payops.sources.schemas import SCHEMAS


def _expand_env_vars(value: object) -> str:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise ValueError(
                f"the database settings need the environment variable {match[1]}"
            )
        return os.environ[match[1]]

    return re.sub(r"\$\{(\w+)\}", resolve_env_var, str(value))


@dataclass(frozen=True)
class DatabaseSettings:
    """Databases keyed by name, and each source table's database and physical table name."""

    databases: dict[str, Database]
    locations: dict[str, tuple[Database, str]]

    @classmethod
    def load(cls, path: str | Path) -> "DatabaseSettings":
        """Load settings from a TOML file."""
        databases, locations = {}, {}
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
            "databases", {}
        )
        for name, section in sections.items():
            tables = section.pop("tables", {})
            if unknown := sorted(set(tables) - set(SCHEMAS)):
                raise ValueError(
                    f"database {name} lists unknown tables: {', '.join(unknown)}"
                )
            options = {
                key: _expand_env_vars(value)
                for key, value in section.pop("options", {}).items()
            }
            databases[name] = Database(
                _expand_env_vars(section.pop("url")), options, **section
            )
            locations |= {
                table: (databases[name], db_table) for table, db_table in tables.items()
            }
        return cls(databases, locations)
