"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file is an independent statement of one job's result
over the raw tables registered as views under their names. The tests compare
the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("ecoscope.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
