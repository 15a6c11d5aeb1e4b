"""Run a query's plain-SQL statement in DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

import glob
import os

import numbers

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _cell(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, numbers.Number):
        return round(float(v), 9) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, str):
        return str(list(v.tolist()))
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return str(v)


def normalise(df: pd.DataFrame, date_columns: list[str]) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        if c in date_columns:
            df[c] = pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d")
        elif str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype(str)
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    got = spark_df.toPandas()
    expected = con.execute(sql).df()[list(got.columns)]
    dates = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"]
    return normalise(got, dates), normalise(expected, dates)
