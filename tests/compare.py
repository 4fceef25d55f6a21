"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

JSON_COLUMNS = {"document", "first_result", "metadata"}


def _norm(value, column: str | None = None):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return "json:" + json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), column)
    return value


def normalize(rows, columns) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in rows)


def diff(spark_rows, spark_cols, duck_rows, duck_cols, limit: int = 5) -> str | None:
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a, b = normalize(spark_rows, spark_cols), normalize(duck_rows, duck_cols)
    if a == b:
        return None
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (
        f"rows differ: spark {sum(a.values())} vs duckdb {sum(b.values())}\n"
        f"  only in spark: {str(only_a)[:1500]}\n  only in duckdb: {str(only_b)[:1500]}"
    )


def duck_run(sql: str, folder: str, tables=("reviews", "podcasts", "categories", "lookup_responses")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return rows, cols
