"""Expected-result SQL (DuckDB dialect) stating what a report returns.

Each file ``<report>.sql`` reads the tables as views under their own names
(``order_lines``, ``product_listings``) and is used by the tests to check the
Spark operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have expected-result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
