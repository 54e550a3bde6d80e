"""Compare a Spark DataFrame with a DuckDB statement (or with expected rows) as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from strata.plans import sql as sql_files

TABLES = ("movies_info", "movies_financials", "movies_metrics", "credits_tags", "movie_reviews",
          "usd_quotes", "quote_payloads", "landing_files")


def oracle_text(name: str) -> str:
    with open(os.path.join(os.path.dirname(sql_files.__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def run_oracle(name: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(oracle_text(name))
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    assert df.columns == expected_cols, f"columns {df.columns} != {expected_cols}"
    got, want = normalize(spark_rows(df)), normalize(expected_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
