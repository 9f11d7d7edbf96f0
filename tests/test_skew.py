"""Results stay exact when one key holds a third of the rows.

The skewed tables are built here (all values made up), written as Parquet, and
every job is compared with its reference SQL on the same files.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from launchlens import jobs
from launchlens.sources.schemas import SCHEMAS
from tests.build import at, table
from tests.plain import PlainTables


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("skewed"))
    users, subs, meetings, rx, tokens, events = [], [], [], [], [], []
    for i in range(1, 301):
        email = "shared@mail.example" if i <= 100 else f"u{i}@mail.example"
        users.append({"id": i, "email": email.upper() if i % 7 == 0 else email,
                      "landing_source": "new_onboarding_flow" if i % 5 else "legacy_onboarding",
                      "type": "patient", "created_at": at("2026-07-20") + dt.timedelta(hours=i * 5),
                      "updated_at": at("2026-07-20")})
    for j in range(1, 1201):
        user = 1 if j <= 400 else rng.randrange(1, 301)
        subs.append({"id": j, "user_id": user, "active": rng.random() < 0.6,
                     "trial_end_at": at("2026-12-01") if rng.random() < 0.8 else None,
                     "created_at": at("2026-07-10") + dt.timedelta(hours=rng.randrange(2400)), "plan": "m"})
    for j in range(1, 601):
        email = "shared@mail.example" if j <= 200 else f"u{rng.randrange(101, 301)}@mail.example"
        meetings.append({"id": j, "user_email": email, "state": rng.choice(["scheduled", "canceled", "scheduled"]),
                         "time": at("2026-07-25") + dt.timedelta(hours=rng.randrange(2600)),
                         "user_no_show_at": at("2026-09-01") if rng.random() < 0.1 else None,
                         "created_at": at("2026-07-21") + dt.timedelta(hours=rng.randrange(2000)), "duration_min": 30})
    for j in range(1, 201):
        rx.append({"id": j, "patient_id": 2 if j <= 70 else rng.randrange(1, 301),
                   "issued_at": at("2026-08-01") + dt.timedelta(hours=rng.randrange(2000)) if rng.random() < 0.7 else None,
                   "created_at": at("2026-08-01"), "medication": "m"})
        tokens.append({"id": j, "user_id": 3 if j <= 70 else rng.randrange(1, 301), "token": "t",
                       "platform": "ios", "created_at": at("2026-08-01")})
    for j in range(1, 3001):
        hot = j <= 1000
        ts = at("2026-07-20") + dt.timedelta(minutes=rng.randrange(150000))
        events.append({"event_id": j, "user_id": 7 if hot else rng.randrange(1, 400),
                       "event": rng.choice(["Landing view", "lead form page view", "web otp sent"]),
                       "ts": ts, "received_at": ts + dt.timedelta(seconds=5),
                       "properties": {"landing_source": "new_onboarding_flow", "host": "a.example"}})
    frames = {"users": users, "subscriptions": subs, "meetings": meetings, "prescriptions": rx,
              "device_tokens": tokens, "product_events": events + events[:50]}
    for name in SCHEMAS:
        table(spark, name, frames.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("sample", ["skewed", "sf001", "odd"])
def test_cohort_and_trend_against_plain_python(spark, request, sample):
    folder = request.getfixturevalue(sample)
    plain = PlainTables(spark, folder, jobs.DEFAULT)
    cohort = jobs.trial_cohort(spark, folder).first().asDict()
    expected = plain.trial_cohort(plain.accounts(jobs.DEFAULT.flow))
    assert cohort == {name: expected[name] for name in cohort}
    for row in jobs.trial_cohort_by_flow(spark, folder).collect():
        mine = plain.trial_cohort([u for u in plain.accounts() if u.landing_source == row.landing_source])
        assert row.asDict() == {"landing_source": row.landing_source} | {c: mine[c] for c in row.asDict() if c != "landing_source"}
    trend = {r.day: {m: r[m] for m in ("ac", "tr", "bk", "md", "rx")} for r in jobs.daily_trend(spark, folder).collect()}
    assert trend == plain.daily_trend()
