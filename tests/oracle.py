"""Compare a Spark result with a DuckDB query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions import timecols

TABLES = ["topic_messages", "playlist_pages", "video_pages", "stored_videos", "export_lines",
          "playlists"]


def duckdb_rows(sql: str, tables_dir: str, extra_views: dict | None = None) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra_views or {}).items():
        con.register(name, df)
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    wrapped = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if ty.startswith("TIMESTAMP") else f'"{c}"'
        for c, ty in zip(cols, types))
    rows = con.sql(f"SELECT {wrapped} FROM ({sql})").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list, list]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(timecols.ntz_micros(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v, ndigits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{ndigits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df: DataFrame, sql: str, tables_dir: str, columns: list[str] | None = None,
                extra_views: dict | None = None, ndigits: int = 9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir, extra_views)
    if columns is not None:
        assert s_cols == columns, (s_cols, columns)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    sc = Counter(tuple(_norm(v, ndigits) for v in r) for r in s_rows)
    dc = Counter(tuple(_norm(v, ndigits) for v in r) for r in d_rows)
    only_spark = list((sc - dc).elements())[:5]
    only_duck = list((dc - sc).elements())[:5]
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_duck}")
    return len(s_rows)
