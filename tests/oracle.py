"""Compare a Spark job's rows with the DuckDB SQL stating its expected result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from waybill.expected_sql import expected_sql
from waybill.sources.tables import BASE_TABLES


def duck_rows(folder: str, name: str):
    con = duckdb.connect()
    for t in BASE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(expected_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, folder: str, name: str):
    """Return a list of differences (empty when equal as multisets)."""
    cols, expected = duck_rows(folder, name)
    got_cols = spark_df.columns
    problems = []
    if list(cols) != list(got_cols):
        problems.append(f"columns differ: spark={got_cols} sql={cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()])
    exp = normalise(expected)
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} sql={len(exp)}")
    from collections import Counter
    gc, ec = Counter(got), Counter(exp)
    missing = list((ec - gc).elements())
    extra = list((gc - ec).elements())
    if missing or extra:
        problems.append(f"{len(missing)} rows only in SQL, e.g. {missing[:3]}")
        problems.append(f"{len(extra)} rows only in Spark, e.g. {extra[:3]}")
    return problems
