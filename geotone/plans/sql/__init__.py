"""Reference SQL (DuckDB dialect) stating what some log reports return.

Each file is named after the report it computes and reads the stored tables
as views under their own names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
