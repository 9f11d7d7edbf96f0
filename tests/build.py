"""Small hand-built input tables with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from launchlens.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def at(day: str, hour: int = 12) -> dt.datetime:
    """An instant on a UTC day."""
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
