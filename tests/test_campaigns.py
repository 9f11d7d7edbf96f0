"""Campaign totals and the day-level upsert of pulls, checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import random

from launchlens.config import DashboardConfig
from launchlens.plans import campaigns
from tests.build import at, table

CFG = DashboardConfig()


def pull(export_id, campaign_id, end_day, series, fetched_hour=6):
    return {"export_id": export_id, "campaign_id": campaign_id, "end_day": dt.date.fromisoformat(end_day),
            "period": "days", "steps": 45, "fetched_at": at(end_day, fetched_hour), "series": series}


def catalog(*ids):
    return [{"position": i + 1, "id": c, "name": f"c{c}", "description": "ñ — text", "channel": "email"}
            for i, c in enumerate(ids)]


def test_totals_use_the_newest_pull_and_fall_back_to_attempted(spark):
    series = [
        pull(1, 7, "2026-09-01", {"sent": [1, 1], "opened": [5]}),
        pull(2, 7, "2026-10-01", {"sent": [0, 0], "attempted": [2, 3], "opened": [1, None, 1]}),
        pull(3, 7, "2026-11-05", {"sent": [100]}),
        pull(4, 8, "2026-10-01", None),
        pull(5, 99, "2026-10-01", {"sent": [4]}),
    ]
    out = campaigns.campaign_totals(table(spark, "campaign_catalog", catalog(7, 8, 9)),
                                    table(spark, "campaign_series", series), CFG).collect()
    assert [(r.id, r.sent, r.opened, r.delivered) for r in out] == [(7, 5, 2, 0), (8, 0, 0, 0), (9, 0, 0, 0)]
    assert out[0].description == "ñ — text"


def _brute_force(pulls):
    best = {}
    for p in pulls:
        if p["series"] is None:
            continue
        order = (p["end_day"], p["fetched_at"], p["export_id"])
        for metric, values in p["series"].items():
            if values is None:
                continue
            for k, v in enumerate(values):
                day = p["end_day"] - dt.timedelta(days=len(values) - 1 - k)
                key = (p["campaign_id"], metric, day)
                if key not in best or order > best[key][0]:
                    best[key] = (order, v)
    return sorted((k[0], k[1], k[2], v) for k, (o, v) in best.items() if v is not None)


def test_daily_rows_match_a_brute_force_upsert(spark):
    rng = random.Random(7)
    pulls = []
    for e in range(40):
        end = dt.date(2026, 9, 1) + dt.timedelta(days=rng.randrange(30))
        series = {}
        for m in ("sent", "opened", "clicked"):
            if rng.random() < 0.15:
                series[m] = None
                continue
            series[m] = [rng.choice([None, rng.randrange(9)]) if rng.random() < 0.1 else rng.randrange(9)
                         for _ in range(rng.randrange(40, 50))]
        pulls.append(pull(e, rng.choice([1, 2, 3]), end.isoformat(), series if rng.random() > 0.05 else None,
                          fetched_hour=rng.randrange(24)))
    got = sorted(tuple(r) for r in campaigns.campaign_daily(table(spark, "campaign_series", pulls)).collect())
    assert got == _brute_force(pulls)


def test_daily_rates_fall_back_to_attempts_and_guard_zero(spark):
    series = [pull(1, 7, "2026-09-02", {"sent": [0, 4], "attempted": [8, 0], "delivered": [4, 4],
                                       "opened": [0, 3], "clicked": [1, 1]})]
    rows = {r.day: r for r in campaigns.campaign_daily_rates(table(spark, "campaign_series", series)).collect()}
    first, second = rows[dt.date(2026, 9, 1)], rows[dt.date(2026, 9, 2)]
    assert (first.sent, first.delivery_pct, first.open_pct, first.click_pct) == (8, 50.0, 0.0, 100.0)
    assert (second.sent, second.delivery_pct, second.open_pct, second.click_pct) == (4, 100.0, 75.0, 33.3)
