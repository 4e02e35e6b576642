"""Plain SQL statements of what some jobs compute, for independent checking.

Each `sql/<job>.sql` file is a DuckDB query over the stored tables registered as
views under their table names (passages, hub_messages, container_files). They
state the results in a different engine and a different style, so tests can
compare a job's rows with them.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """SQL text per job name, from the `sql` folder beside this module."""
    folder = resources.files(__package__) / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
