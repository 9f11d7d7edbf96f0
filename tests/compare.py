"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from launchlens.sources.schemas import SCHEMAS


def _norm(value, as_date: bool):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, False) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if as_date:
            return value.date()
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], dates: set[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in dates) for v, c in zip(record, columns)))
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    dates = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    return rows_of(df.toPandas(), list(df.columns), dates)


def duckdb_rows(folder: str, sql: str, columns: list[str], dates: set[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    frame = con.sql(sql).df()
    return list(frame.columns), rows_of(frame, columns, dates)
