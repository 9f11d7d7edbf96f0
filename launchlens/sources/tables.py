"""Lazy access to the dashboard's input tables.

`Tables` reads each table at most once per instance, always with its declared
schema, from `<folder>/<name>.parquet` (a file or a folder of parquet parts).
Tests and callers that already hold DataFrames build one with `Tables.of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The set of inputs one refresh reads, loaded on first use."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are swapped, e.g. for a failed source."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)
