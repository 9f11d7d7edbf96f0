"""Column helpers on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from launchlens.functions.columns import (
    any_real_label,
    array_total,
    first_match,
    floored_difference,
    last_item,
    percent,
    utc_date,
    week_start,
)


def test_percent_rounds_half_to_even_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (3, 0), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [6.2, 18.8, 300.0, 0.0, 33.3]


def test_percent_agrees_with_python_round_on_a_grid(spark):
    pairs = [(n, d) for n in range(0, 60) for d in range(1, 60)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", percent("n", "d").alias("p")).collect()}
    assert all(got[(n, d)] == round(n / d * 1000) / 10 for n, d in pairs)


def test_any_real_label(spark):
    rows = [([],), (["Ninguna"],), (["Ninguno", "X"],), (["ninguno"],), ([None],), (None,),
            (["Ninguno de los anteriores"],)]
    df = spark.createDataFrame(rows, "labels array<string>")
    assert [r[0] for r in df.select(any_real_label("labels")).collect()] == [
        False, False, True, True, True, False, False]


def test_first_match_takes_the_first_true_rule_and_skips_nulls(spark):
    df = spark.createDataFrame([(True, True), (None, True), (False, None)], "a boolean, b boolean")
    label = first_match([("a", F.col("a")), ("b", F.col("b"))], "other")
    assert [r[0] for r in df.select(label).collect()] == ["a", "b", "other"]


def test_last_item_picks_the_last_match(spark):
    df = spark.createDataFrame([([("x", 1), ("y", 2), ("x", 3)],), ([],)], "items array<struct<k:string,v:int>>")
    got = df.select(last_item("items", lambda i: i["k"] == "x")["v"]).collect()
    assert [r[0] for r in got] == [3, None]


def test_utc_date_ignores_the_session_time_zone(spark):
    ts = dt.datetime(2026, 7, 20, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2026, 7, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_week_start_is_the_monday_on_or_before(spark):
    days = [dt.date(2026, 7, 20) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2026, 7, 20)] * 7 + [dt.date(2026, 7, 27)]


def test_floored_difference_and_array_total(spark):
    df = spark.createDataFrame([(5, 7, [1, None, 2]), (7, 5, None), (None, 5, [])], "a long, b long, xs array<long>")
    got = df.select(floored_difference("a", "b"), array_total("xs")).collect()
    assert [tuple(r) for r in got] == [(0, 3), (2, 0), (None, 0)]
