"""Paths in order, linked accounts and publishing on change, against plain Python (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from launchlens import jobs
from launchlens.config import DashboardConfig
from launchlens.plans import people
from tests.build import at, empty, table

CFG = DashboardConfig()
EVENTS = ("Lead form page view", "web registration started", "name collection on web started", "name collection on web completed")


def _reached(times: dict[int, list[dt.datetime]]) -> int:
    """The longest path in order, by trying every choice."""
    for k in range(6, 0, -1):
        for path in itertools.product(*(times.get(s, []) for s in range(1, k + 1))):
            if all(a <= b for a, b in zip(path, path[1:])) and path[-1] - path[0] <= dt.timedelta(days=30):
                return k
    return 0


def test_path_in_order_equals_every_choice(spark):
    rng = random.Random(5)
    users, subs, meetings, events, expected = [], [], [], [], []
    for i in range(1, 81):
        times = {s: [at("2026-08-01") + dt.timedelta(days=min(45, max(0, 6 * s + rng.randint(-9, 9)))) for _ in range(rng.choice((1, 1, 2, 3)))]
                 for s in range(1, 7)}
        users.append({"id": i, "email": f"U{i}@x"})
        for s in range(1, 5):
            events += [{"event_id": len(events) + k, "user_id": i, "event": EVENTS[s - 1], "ts": t, "received_at": t,
                        "properties": {"landing_source": CFG.flow}} for k, t in enumerate(times[s])]
        subs += [{"id": len(subs) + k, "user_id": i, "trial_end_at": t, "created_at": t} for k, t in enumerate(times[5])]
        meetings += [{"id": len(meetings) + k, "user_email": f"u{i}@X", "state": "scheduled", "time": t} for k, t in enumerate(times[6])]
        expected.append(_reached(times))
    assert len(set(expected)) > 3
    got = people.ordered_funnel(table(spark, "users", users), table(spark, "subscriptions", subs),
                                table(spark, "meetings", meetings), table(spark, "product_events", events), CFG).collect()
    assert [r.users for r in got] == [sum(e >= k for e in expected) for k in range(1, 7)]
    assert got[0].pct == 100.0 and [r.position for r in got] == [1, 2, 3, 4, 5, 6]


def test_path_of_nobody(spark):
    got = people.ordered_funnel(*(empty(spark, n) for n in ("users", "subscriptions", "meetings", "product_events")), CFG).collect()
    assert [(r.users, r.pct) for r in got] == [(0, None)] * 6


def test_accounts_link_over_emails_and_devices(spark):
    users = table(spark, "users", [{"id": i, "email": e} for i, e in
                                   [(1, " A@x"), (2, "a@X "), (3, "b@x"), (4, None), (5, None), (6, " "), (7, "  "), (8, "c@x")]])
    tokens = table(spark, "device_tokens", [{"id": k, "user_id": u, "token": t} for k, (u, t) in enumerate(
        [(2, "t"), (3, "t"), (3, "t"), (3, "v"), (4, "v"), (99, "w"), (8, "w"), (5, " "), (6, " "), (8, "T"), (None, "T")])])
    subs = table(spark, "subscriptions", [{"id": k, "user_id": u, "trial_end_at": t} for k, (u, t) in enumerate(
        [(1, at("2026-08-01")), (4, at("2026-08-01")), (4, at("2026-08-01")), (5, None), (99, at("2026-08-01"))])])
    got = {tuple(r) for r in people.linked_accounts(users, subs, tokens).collect()}
    assert got == {(i, 1, 4, 3) for i in (1, 2, 3, 4)} | {(i, i, 1, 0) for i in (5, 6, 7, 8)}


def test_only_changes_are_published(spark, sf0001, tmp_path):
    runs = jobs.publish_on_change(spark, sf0001, store=str(tmp_path / "store")).collect()
    assert [r.snapshot_id for r in runs] == [4, 4, 5] and [r.changed for r in runs] == [True, False, True]
    assert (runs[1].added, runs[1].removed) == (0, 0)
    assert [str(r.refresh_day) for r in runs] == ["2026-11-01", "2026-11-01", "2026-11-02"]
    assert [r.stamp for r in runs] == ["1 Nov 2026 · 01:00 CET", "1 Nov 2026 · 01:00 CET", "2 Nov 2026 · 00:30 CET"]
