"""Funnel stages and the daily trend on hand-built accounts (emails made up for the test)."""

from __future__ import annotations

import datetime as dt

from launchlens.config import DashboardConfig
from launchlens.plans import funnel, trend
from tests.build import at, empty, table

CFG = DashboardConfig()


def user(i, email, created="2026-08-01"):
    return {"id": i, "email": email, "landing_source": CFG.flow, "type": "patient",
            "created_at": at(created), "updated_at": at(created)}


def frames(spark, users, subs=(), meetings=(), rx=(), tokens=()):
    return (table(spark, "users", list(users)), table(spark, "subscriptions", list(subs)),
            table(spark, "meetings", list(meetings)), table(spark, "prescriptions", list(rx)),
            table(spark, "device_tokens", list(tokens)))


def test_stages_are_independent_flags(spark):
    users = [user(1, "a@mail.example"), user(2, "A@MAIL.example"), user(3, "b@mail.example", "2026-07-19")]
    subs = [{"id": 1, "user_id": 1, "active": True, "trial_end_at": at("2026-09-01"), "created_at": at("2026-06-01")},
            {"id": 2, "user_id": 1, "active": False, "trial_end_at": at("2026-09-01"), "created_at": at("2026-08-02")},
            {"id": 3, "user_id": 2, "active": True, "trial_end_at": None, "created_at": at("2026-08-02")}]
    meetings = [{"id": 1, "user_email": "A@mail.EXAMPLE", "state": "canceled", "time": at("2026-08-05"),
                 "created_at": at("2026-08-02"), "duration_min": 30}]
    rx = [{"id": 1, "patient_id": 1, "issued_at": None, "created_at": at("2026-08-02"), "medication": "m"},
          {"id": 2, "patient_id": 2, "issued_at": at("2026-08-09"), "created_at": at("2026-08-02"), "medication": "m"}]
    tokens = [{"id": 1, "user_id": 2, "token": "t", "platform": "ios", "created_at": at("2026-08-03")},
              {"id": 2, "user_id": 2, "token": "t", "platform": "ios", "created_at": at("2026-08-04")}]
    counts = funnel.funnel_counts(*frames(spark, users, subs, meetings, rx, tokens), CFG).first().asDict()
    assert counts == {"accounts": 2, "trials": 1, "in_trial": 1, "cancelled": 1, "booked": 1,
                      "meeting_done": 0, "prescribed": 1, "installed": 1}


def test_no_accounts_gives_one_row_of_zeros(spark):
    f = (empty(spark, "users"), empty(spark, "subscriptions"), empty(spark, "meetings"),
         empty(spark, "prescriptions"), empty(spark, "device_tokens"))
    row = funnel.funnel_counts(*f, CFG).collect()
    assert len(row) == 1 and set(row[0].asDict().values()) == {0}


def test_first_bookings_count_once_on_the_first_day(spark):
    users = [user(1, "a@mail.example")]
    meetings = [
        {"id": 1, "user_email": "a@mail.example", "state": "rescheduled", "time": at("2026-08-10"),
         "created_at": at("2026-08-02"), "duration_min": 30},
        {"id": 2, "user_email": "A@mail.example", "state": "scheduled", "time": at("2026-08-12"),
         "created_at": at("2026-08-04"), "duration_min": 30},
        {"id": 3, "user_email": "a@mail.example", "state": "scheduled", "time": at("2026-07-10"),
         "created_at": at("2026-07-01"), "duration_min": 30},
    ]
    subs = [{"id": 5, "user_id": 1, "active": True, "trial_end_at": at("2026-09-01"), "created_at": at("2026-08-03")},
            {"id": 6, "user_id": 1, "active": True, "trial_end_at": at("2026-09-01"), "created_at": at("2026-08-03", 15)},
            {"id": 7, "user_id": 1, "active": True, "trial_end_at": at("2026-09-01"), "created_at": at("2026-08-05")}]
    users_df, subs_df, meetings_df, rx_df, _ = frames(spark, users, subs, meetings)
    rows = {r.day: r for r in trend.daily_trend(users_df, subs_df, meetings_df, rx_df, CFG).collect()}
    assert len(rows) == (CFG.as_of_day - CFG.launch_day).days + 1
    assert rows[dt.date(2026, 8, 2)].bk == 1 and rows[dt.date(2026, 8, 4)].bk == 0
    assert rows[dt.date(2026, 8, 12)].md == 1 and sum(r.md for r in rows.values()) == 1
    assert rows[dt.date(2026, 8, 1)].ac == 1
    assert rows[dt.date(2026, 8, 3)].tr == 1 and rows[dt.date(2026, 8, 5)].tr == 1
    assert sum(r.bk for r in rows.values()) == 1


def test_spine_is_empty_before_launch(spark):
    early = CFG.at("2026-07-01T00:00:00Z")
    users_df, subs_df, meetings_df, rx_df, _ = frames(spark, [user(1, "a@mail.example")])
    assert trend.daily_trend(users_df, subs_df, meetings_df, rx_df, early).count() == 0
