"""Forecasts that hold on the past, and erasure that leaves nothing behind."""

from __future__ import annotations

import datetime as dt

import pytest
from launchlens.sources.erasure import erase_accounts
from launchlens.sources.tables import Tables
from tests.build import at, table

LAUNCH, ORIGIN = dt.date(2026, 7, 20), dt.date(2026, 10, 4)
SERIES = "metric string, day date, value long"


def growing(day: int, weekday: int) -> int:
    return round((100 + 2 * day) * (0.5 if weekday > 4 else 1.2)) + (day * 37) % 19 - 9


def test_erasure_follows_a_person_through_all_tables(spark, tmp_path):
    """All people are made up for the test."""
    users = [(1, "Ann@x.example "), (2, "ann@X.example"), (3, "bo@x.example"), (4, None), (5, " "), (6, None)]
    by_id = lambda name, key, ids: table(spark, name, [{key: i} for i in ids])
    tables = Tables.of(
        spark, users=table(spark, "users", [{"id": i, "email": e} for i, e in users]),
        meetings=table(spark, "meetings", [{"id": k, "user_email": e} for k, e in enumerate([" ANN@x.example", "bo@x.example", None, ""])]),
        subscriptions=by_id("subscriptions", "user_id", [1, 2, 3, 3, None]), prescriptions=by_id("prescriptions", "patient_id", [2]),
        device_tokens=by_id("device_tokens", "user_id", []), health_profiles=by_id("health_profiles", "user_id", [4, 5]),
        product_events=table(spark, "product_events", [{"event_id": 1, "user_id": 2, "ts": at("2026-08-01"), "properties": {"a": "b"}}] * 2 + [{"event_id": 2}]))
    requests = spark.createDataFrame([(1,), (4,), (4,), (99,), (None,)], "id long")
    got = {r.table: (r.row_count, r.erased, r.kept) for r in erase_accounts(tables, requests, str(tmp_path / "clean")).collect()}
    assert got == {"users": (6, 3, 3), "meetings": (4, 1, 3), "subscriptions": (5, 2, 3), "prescriptions": (1, 1, 0),
                   "device_tokens": (0, 0, 0), "health_profiles": (2, 1, 1), "product_events": (3, 2, 1)}
    clean = Tables(spark, str(tmp_path / "clean"))
    assert sorted(r.id for r in clean.users.collect()) == [3, 5, 6] and tables.users.count() == 6
