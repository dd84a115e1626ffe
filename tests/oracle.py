"""Helpers to compare a Spark result with DuckDB running reference SQL over
the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("movies", "ratings", "incoming_ratings", "web_pages", "crawl_seeds", "rec_requests")


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql, base_dir):
    names, expected = duck_rows(sql, base_dir)
    assert df.columns == names, (df.columns, names)
    got = normalise(spark_rows(df))
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
