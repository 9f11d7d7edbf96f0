"""DataFrame plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from launchlens.session import run_folder

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about `SLICE_BYTES` at a time."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def annotate(docs: DataFrame, into: str, fields: str, work: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Every row of `docs` with one more struct column, computed a few megabytes at a time.

    Spark hands over thousands of rows at once, and results for all of them could
    take several times their size.  `work` gets a record batch and returns one
    array per field of `fields` (a DDL list).  All other columns pass through
    unchanged; an existing column called `into` is replaced.
    """
    kept = docs.drop(into)
    struct = StructType.fromDDL(fields)
    schema = StructType([*kept.schema.fields, StructField(into, struct, False)])
    types = [to_arrow_type(f.dataType) for f in struct.fields]
    names = struct.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(work(batch), types, strict=True)]
            # By position, as two columns may share a name.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(found, names)],
                                             names=[*batch.schema.names, into])

    return kept.mapInArrow(run, schema)


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_words(text: Column) -> Column:
    """What stands between white space (blanks, tabs, line breaks), in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def few(df: DataFrame, most: int) -> DataFrame:
    """`df`, marked for broadcast if it has at most `most` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once as a compressed table to a new folder that the cluster shares, and read again."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
