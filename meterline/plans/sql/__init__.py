"""DuckDB statements of what some reports return, used to check them.

Each ``<report>.sql`` holds the final SELECT of one report; it runs after the
shared stages in ``trip_stages.sql`` (a report may add its own stages, starting with a comma) over views named like the delivered
tables. The statements are independent of the Spark plans: they state the
rules directly (window dedup, integer-cent means), so agreement between the
two engines is evidence that both follow the rules.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "trip_stages")


def statement(name: str) -> str:
    """The full DuckDB query of one report: shared stages, then its SELECT."""
    stages = (_HERE / "trip_stages.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{stages}\n{body}"


def stages() -> str:
    """The shared stages alone, to be followed by any SELECT over them."""
    return (_HERE / "trip_stages.sql").read_text()
