"""Comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from cadenza.schemas import TABLES

TABLE_NAMES = list(TABLES)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    got_bag, want_bag = Counter(got), Counter(want)
    missing = list((want_bag - got_bag).elements())
    extra = list((got_bag - want_bag).elements())
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing[:3]}; extra {extra[:3]}"
    )
