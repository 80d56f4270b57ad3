"""Compare a Spark result with reference SQL run by DuckDB.

The raw parquet tables of a folder are registered as DuckDB views under
their own names; both results are compared as multisets of rows, with
doubles compared to a relative tolerance and infinities and nulls exactly.
"""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        if pd.isna(value):
            return ("null",)
        if value.hour == value.minute == value.second == 0 and not value.microsecond:
            return ("val", value.date().isoformat())
        return ("val", value.isoformat())
    if isinstance(value, datetime.date):
        return ("val", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("null",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if pd.isna(value) if not isinstance(value, (list, tuple, dict)) else False:
        return ("null",)
    return ("val", str(value))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((t[0], round(t[1], 6) if t[0] == "num" else t[1:]) for t in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame,
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if va[0] == "num" and ve[0] == "num":
                assert math.isclose(va[1], ve[1], rel_tol=rel, abs_tol=abs_tol), (i, c, ra, re_)
            else:
                assert va == ve, (i, c, ra, re_)


def assert_matches_sql(spark_df, sql: str, data_dir: str, **tol) -> None:
    actual = spark_df.toPandas()
    expected = duckdb_frame(sql, data_dir)
    assert_frames_match(actual, expected, **tol)
