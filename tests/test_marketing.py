"""Marketing sources, the baseline, and jobs on folders with only the tables they need (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from launchlens import jobs
from launchlens.config import DashboardConfig
from launchlens.plans import funnel, marketing
from tests.build import at, table
from tests.test_funnel_trend_rules import frames, user

CFG = DashboardConfig()


def test_last_tag_before_sign_up_gets_the_account(spark):
    def event(i, who, ts, tag):
        return {"event_id": i, "user_id": who, "event": "any", "ts": ts, "received_at": ts, "properties": {"utm_source": tag}}

    users, subs, meetings, rx, _ = frames(spark, [user(1, "a@x"), user(2, "b@x"), user(3, "c@x")],
                                          [{"id": 1, "user_id": 1, "trial_end_at": at("2026-08-09"), "active": True}])
    events = table(spark, "product_events", [
        event(1, 1, at("2026-07-10"), "search"), event(2, 1, at("2026-08-01"), " Social "), event(2, 1, at("2026-08-01"), " Social "),
        event(3, 1, at("2026-08-02"), "late"), event(4, 1, at("2026-08-01"), "(None)"),
        event(5, 2, at("2026-07-02"), "search"), event(6, 3, at("2026-07-02", 11), "search"), event(7, None, at("2026-08-01"), "x")])
    members = funnel.funnel_members(users, subs, meetings, rx, None, CFG)
    got = {tuple(r) for r in marketing.channel_attribution(members, events, CFG).collect()}
    assert got == {("social", 1, 1, 0, 0), ("search", 1, 0, 0, 0), (None, 1, 0, 0, 0)}


def test_stages_count_within_equal_time(spark):
    start, soon = at("2026-08-01"), dt.timedelta(days=28)
    second = dt.timedelta(seconds=1)
    subs = [{"id": i, "user_id": i, "trial_end_at": start, "created_at": t} for i, t in
            enumerate([start, start + soon - second, start + soon, start - second], 1)]
    tables = frames(spark, [user(i, f"{i}@x") for i in range(1, 5)] + [user(9, "late@x", "2026-10-20")], subs)
    rows = {(r.arm, r.stage): (r.accounts, r.reached, r.pct) for r in marketing.baseline_comparison(*tables, CFG).collect()}
    assert len(rows) == 10
    assert rows["n", "trial_started"] == (4, 2, 50.0)
    assert rows["n", "app_installed"] == (4, 0, 0.0)
    assert rows["o", "trial_started"] == (0, 0, None)


FORMS = ("form_responses", "form_visits")


@pytest.mark.parametrize("job, needed", [
    ("sanity_gate", ("users", "subscriptions", "meetings", "dashboard_snapshot", *FORMS)),
    ("conversion_rates", ("users", "subscriptions", "meetings", "device_tokens", *FORMS)),
    ("step_completion", ("users", "product_events", *FORMS))])
def test_jobs_need_only_their_own_tables(spark, sf0001, tmp_path, job, needed):
    for name in needed:
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    run = getattr(jobs, job)
    assert sorted(run(spark, str(tmp_path)).collect(), key=str) == sorted(run(spark, sf0001).collect(), key=str)
    assert all(v is not None for r in run(spark, str(tmp_path)).collect() for v in r[:2])


def test_an_unreadable_source_ends_the_gate(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.sanity_gate(spark, str(tmp_path)).collect()


def test_refreshes_continue_on_one_store(spark, sf0001, tmp_path):
    runs = [jobs.daily_refresh(spark, sf0001, store=str(tmp_path / "store")).first() for _ in range(2)]
    assert [r.snapshot_id for r in runs] == [4, 5] and runs[1].changed is False
