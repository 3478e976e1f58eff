"""Reference SQL for the report queries, one ``<query>.sql`` file each.

Each file states what its query returns in plain SQL over the seven extracts
registered as views under their own names (``trading``, ``logistics``, ...).
The statements are written for DuckDB and serve as an independent check of
the Spark operators on small inputs; the Spark plans never use them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
