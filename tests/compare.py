"""Helpers to compare a Spark result with a DuckDB result row by row."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_posts", "tick_messages", "signal_messages", "log_events", "text_lines", "movies",
          "ratings", "tag_sessions", "tag_secrets", "digit_images", "housing_blocks"]


def data_dir(scale="sf0.01"):
    """The folder of the test tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root):
    """A DuckDB connection with a view for every table of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df, cols, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c], digits) for c in cols))
    return sorted(out, key=repr)


def assert_same(df, con, sql, digits=6):
    cols = df.columns
    a = rows_of_spark(df, cols, digits)
    b = rows_of_duck(con, sql, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} duckdb {y}"
