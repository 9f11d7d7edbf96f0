"""Each replayed refresh publishes what the jobs compute from the rows that had arrived by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from launchlens import jobs
from launchlens.functions.columns import ts_lit
from launchlens.plans import campaigns, events, forms, replay_blocks
from launchlens.plans.trend import daily_trend
from launchlens.sources.tables import Tables

ARRIVAL = {"users": "created_at", "subscriptions": "created_at", "meetings": "created_at", "prescriptions": "created_at",
           "product_events": "received_at", "form_responses": "landed_at", "campaign_series": "fetched_at"}


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return jobs.replay_refresh_history(spark, sf0001).cache()


@pytest.mark.parametrize("k", [1, 40, 104])
def test_a_past_refresh_saw_what_had_arrived(spark, sf0001, history, k):
    cfg = jobs.DEFAULT.at(jobs.DEFAULT.launch + dt.timedelta(days=k))
    t = Tables(spark, sf0001)
    t = t.replace(**{name: t[name].where(F.col(at) < ts_lit(cfg.as_of)) for name, at in ARRIVAL.items()})
    got = {(r.block, r.metric, r.day): r.value for r in history.where(F.col("k") == k).collect()}

    opens = {r.day: r.opens for r in events.daily_opens(t.product_events, cfg).collect()}
    visitors = {r.day: r.visitors for r in events.daily_visitors(t.product_events, cfg).collect()}
    days = [cfg.launch_day + dt.timedelta(days=n) for n in range(k)]
    assert [got["TREND", "op", d] for d in days] == [opens[d] for d in days]
    assert [got["TREND", "web", d] for d in days] == [visitors[d] for d in days]
    assert len([1 for block, *_ in got if block == "TREND"]) == 9 * k
    trend = {r.day: r for r in daily_trend(t.users, t.subscriptions, t.meetings, t.prescriptions, cfg).collect()}
    for metric in ("ac", "tr", "bk", "md", "rx"):
        assert [got["TREND", metric, d] for d in days] == [trend[d][metric] for d in days], metric

    quiz = forms.eligibility_report(t.form_responses, t.form_visits, cfg).first()
    assert [got["QUIZ", m, None] for m in ("completed", "eligible", "contra")] == [quiz.completed, quiz.eligible, quiz.contra]
    steps = {r.step: r.users_summed for r in events.step_users(t.product_events, cfg).collect()}
    assert (got["STEPX", "otp_started", None], got["STEPX", "name_finished", None]) == (steps["otp_sent"], steps["name_completed"])
    for row in campaigns.campaign_totals(t.campaign_catalog, t.campaign_series, cfg).collect():
        assert got["EMAIL", f"{row.id}.delivered", None] == row.delivered


def test_what_cannot_be_known_is_named(history):
    lost = {(r.block, r.metric) for r in history.where("value is null").collect()}
    assert ("SESS", "trials") in lost and ("BF", "qualified_by_doctor") in lost and len(lost) == 17
    assert history.where("value is null").select("reason").distinct().collect() == [(replay_blocks.LATEST_ONLY,)]
    assert history.groupBy("k", "block", "metric", "day").count().where("count > 1").isEmpty()


def test_nothing_is_replayed_before_the_first_day(spark, sf0001):
    assert jobs.replay_refresh_history(spark, sf0001, jobs.DEFAULT.at("2026-07-20T10:00:00Z")).isEmpty()
