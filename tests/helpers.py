"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["checkin_events", "checkin_messages", "dump_lines", "offset_commits",
          "location_min_max_store"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if pd.api.types.infer_dtype(s) == "date":
            s = pd.to_datetime(s)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            micros = s.astype("datetime64[us]").astype("int64")
            s = pd.Series([int(m) if ok else None for m, ok in zip(micros, s.notna())], dtype=object)
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s) \
                or str(s.dtype).startswith(("Int", "UInt", "Float")):
            s = pd.Series([_number(v) for v in s.astype(object)], dtype=object)
        else:
            s = pd.Series([None if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))
                           else bytes(v) if isinstance(v, (bytearray, memoryview)) else v
                           for v in s.astype(object)], dtype=object)
        out[col] = s
    return out


def _number(v):
    if v is None or v is pd.NA:
        return None
    f = float(v)
    if math.isnan(f):
        return None
    return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f


def _key(row):
    return tuple((v is None, "" if v is None else (isinstance(v, (int, float)) and 0 or 1,
                                                  v if isinstance(v, (int, float)) else str(v)))
                 for v in row)


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows = sorted((tuple(r) for r in _normalise(actual).itertuples(index=False)), key=_key)
    e_rows = sorted((tuple(r) for r in _normalise(expected).itertuples(index=False)), key=_key)
    for a, e in zip(a_rows, e_rows):
        for x, y in zip(a, e):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, e)
            else:
                assert x == y, (a, e)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
