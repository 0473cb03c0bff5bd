"""Helpers for comparing a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("taxi_trips", "trip_files", "trip_text_feed", "zones")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_bool_dtype(s):
            s = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64").round(6)
        elif pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]")
        out[c] = s
    return pd.DataFrame(out, columns=pdf.columns)


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf.astype(str)
    order = key.sort_values(list(key.columns)).index
    return pdf.loc[order].reset_index(drop=True)


def frames_equal(spark_df: DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> str | None:
    """None if both hold the same rows (any order), else a description of the first difference."""
    left = spark_df.toPandas()
    if list(left.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(left.columns)} vs {list(duck_pdf.columns)}"
    if len(left) != len(duck_pdf):
        return f"row counts differ: spark {len(left)} vs reference {len(duck_pdf)}"
    a = _sorted(_normalise(left))
    b = _sorted(_normalise(duck_pdf))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            same = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            same = np.array([(u == v) or (pd.isna(u) and pd.isna(v)) for u, v in zip(x, y)])
        if not same.all():
            i = int(np.argmin(same))
            return f"column {c} differs at sorted row {i}: spark {x.iloc[i]!r} vs reference {y.iloc[i]!r}"
    return None
