"""Reference SQL shipped beside the queries, and a way to compare a query with it.

Some queries have a second statement of their result written in plain SQL
for DuckDB over the raw tables (each ``<query>.sql`` file in this package).
The statements favour clarity over speed -- for instance they build the full
customer-by-product grid -- so they make an independent check of the Spark
plans on small data.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

ROOT = Path(__file__).parent
TABLES = ("basket_lines", "web_orders", "taxonomy_lines", "orders", "lineitem", "part")


def statements() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {path.stem: path.read_text() for path in sorted(ROOT.rglob("*.sql"))}


def run_reference(name: str, data_dir: str):
    """Rows and column names of the reference SQL over the tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(statements()[name])
    columns = [d[0] for d in cursor.description]
    return cursor.fetchall(), columns


def canonical(value, digits: int = 6):
    """A comparable, hashable form: rounded floats, tuples for lists, naive UTC timestamps."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v, digits) for v in value.values())
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(canonical(v, digits) for v in value)
    return value


def differences(expected_rows, actual_rows, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the reference and rows only in the query, as multisets."""
    want = Counter(tuple(canonical(v, digits) for v in row) for row in expected_rows)
    have = Counter(tuple(canonical(v, digits) for v in row) for row in actual_rows)
    return want - have, have - want
