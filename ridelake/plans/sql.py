"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<name>.sql`` file beside the plans is one SELECT over ``trips`` and
``zones``; ``reference_sql`` prefixes it with the definitions of those two
relations over the landed tables (``trips.sql``), so the statement runs over
the same inputs as the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prelude = _text("trips").strip()
    body = _text(name).strip().rstrip(";")
    m = re.match(r"(?is)^\s*(--[^\n]*\n\s*)*with\s+", body)
    if m:
        return f"WITH {prelude},\n{body[m.end():]}"
    return f"WITH {prelude}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "trips")
