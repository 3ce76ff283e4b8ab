"""What several jobs return, stated in plain SQL over the input tables.

Each ``NAME.sql`` file states the result of the job ``NAME`` for the example run
(``as_of`` 2024-03-15, ``now`` 2024-03-15 17:00:00, 180 days back) in DuckDB's dialect,
with the input tables as views under their own names. Tests compare the Spark jobs
with these; jobs that parse XML have no SQL statement here.
"""

from __future__ import annotations

from importlib import resources


def stated_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
