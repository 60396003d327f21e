"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
import time
from collections import Counter

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from shelfline.session import build_session

    s = build_session("local[4]", app="shelfline-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="shelfline-tests-"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables; the base folder comes from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def canon(v):
    """A hashable, comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def rows_of_duckdb(root: str, sql: str, columns: list[str]) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return Counter(tuple(canon(x) for x in r) for r in rel.fetchall())


def assert_same_rows(got: Counter, want: Counter, name: str) -> None:
    if got == want:
        return
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    raise AssertionError(
        f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {extra}; missing {missing}")
