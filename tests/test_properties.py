"""Core operators against plain-Python versions on random small inputs (nulls and ties included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from launchlens.functions.columns import any_real_label, percent
from launchlens.operators.combine import stack_and_sum
from launchlens.operators.ranking import latest_per_key

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.lists(st.one_of(st.none(), st.sampled_from(["Ninguno", "Ninguna", "ninguno", "Asma", "Ninguno de estos",
                                                         "", "Diabetes tipo 2"])), max_size=4)


def python_real(values):
    if not values:
        return False
    return any(v is None or ("Ninguno" not in v and "Ninguna" not in v) for v in values)


@SETTINGS
@given(st.lists(st.one_of(st.none(), labels), min_size=1, max_size=30))
def test_any_real_label_matches_python(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "labels array<string>")
    got = [r[0] for r in df.select(any_real_label("labels")).collect()]
    assert got == [python_real(r) for r in rows]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300)), min_size=1, max_size=40))
def test_percent_matches_python_round(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [round(n / (d or 1) * 1000) / 10 for n, d in pairs]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(0, 5)),
              st.integers(1, 10_000)),
    min_size=1, max_size=40, unique_by=lambda r: r[2])


@SETTINGS
@given(rows_strategy)
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = {r.k: r.id for r in latest_per_key(df, ["k"], ["t", "id"], ["id"]).collect()}
    expected = {}
    for k, t, i in rows:
        order = (t is not None, t if t is not None else 0, i)
        if k not in expected or order > expected[k][0]:
            expected[k] = (order, i)
    assert got == {k: v[1] for k, v in expected.items()}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 9)), max_size=30),
       st.lists(st.tuples(st.sampled_from(["x", "z"]), st.integers(0, 9)), max_size=30))
def test_stack_and_sum_matches_python(spark, left, right):
    a = spark.createDataFrame(left, "g string, m int")
    b = spark.createDataFrame(right, "g string, n int")
    got = {r.g: (r.m, r.n) for r in stack_and_sum([a, b], ["g"], ["m", "n"]).collect()}
    expected = {}
    for g, m in left:
        expected[g] = (expected.get(g, (0, 0))[0] + m, expected.get(g, (0, 0))[1])
    for g, n in right:
        expected[g] = (expected.get(g, (0, 0))[0], expected.get(g, (0, 0))[1] + n)
    assert got == expected
    total = stack_and_sum([a, b], [], ["m", "n"]).collect()
    assert len(total) == 1 and tuple(total[0]) == (sum(m for _, m in left), sum(n for _, n in right))


def test_calendar_spine_bounds(spark):
    from launchlens.operators.calendar import date_spine
    start = dt.date(2026, 12, 30)
    days = [r.day for r in date_spine(spark, start, dt.date(2027, 1, 2)).collect()]
    assert days == [start + dt.timedelta(days=i) for i in range(4)]
    assert date_spine(spark, start, dt.date(2026, 12, 1)).count() == 0
