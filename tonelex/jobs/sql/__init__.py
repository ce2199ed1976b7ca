"""SQL statements of what some jobs return, over the input tables as views.

They are written for DuckDB and serve as independent checks of the Spark
jobs: each file is named after the job whose result it states.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file of this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
