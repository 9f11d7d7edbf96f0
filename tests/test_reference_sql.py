"""Every job with reference SQL returns exactly the rows the SQL returns on an independent engine."""

from __future__ import annotations

import pytest

from launchlens import jobs
from launchlens.sql import reference_names, reference_sql
from tests.compare import duckdb_rows, spark_rows

NAMES = reference_names()


@pytest.mark.parametrize("sample", ["sf0001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    df = getattr(jobs, name)(spark, folder)
    dates = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    got = spark_rows(df)
    columns, expected = duckdb_rows(folder, reference_sql(name), list(df.columns), dates)
    assert columns == list(df.columns)
    assert got == expected
