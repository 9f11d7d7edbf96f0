"""The replayed refresh history: its last day equals today's funnel where nothing landed later,
and the gate chains day to day."""

from __future__ import annotations

from launchlens import jobs
from launchlens.plans.replay import gate_in_turn, replay_funnel
from launchlens.sources.tables import Tables


def test_gate_chains_held_values(spark):
    counts = [10, 0, 4, 6, 12]
    fresh = spark.createDataFrame([(stage, k, n) for stage in ("account_created", "in_trial") for k, n in enumerate(counts, 1)][::-1],
                                  "stage string, k int, new_value bigint")
    rows = gate_in_turn(fresh).orderBy("k").collect()
    out, passed = ([r for r in rows if r.stage == s] for s in ("account_created", "in_trial"))
    assert [r.value for r in passed] == counts and not any(r.reason for r in passed)
    assert [r.value for r in out] == [10, 10, 10, 6, 12]
    assert [r.reason for r in out] == [None, "floor", "drop", None, None]
    assert [r.old_value for r in out] == [None, 10, 10, 10, 6]


def test_last_refresh_matches_the_current_funnel(spark, sf001):
    replay = replay_funnel(Tables(spark, sf001), jobs.DEFAULT)
    last = replay.agg({"k": "max"}).first()[0]
    final = {r.stage: r.new_value for r in replay.filter(f"k = {last}").collect()}
    funnel = {r.stage: r.value for r in jobs.full_funnel(spark, sf001).collect()}
    for stage in ("lead_form_opened", "account_created", "trial_started", "booked_consult", "meeting_done",
                  "in_trial", "cancelled_in_trial", "app_installed"):
        assert final[stage] == funnel[stage], stage
    for stage in ("lead_form_completed", "first_prescription", "registration_started", "name_completed"):
        assert final[stage] <= funnel[stage], stage
    counts = replay.groupBy("stage").count().collect()
    assert {r["count"] for r in counts} == {last} and len(counts) == 18
    ungated = replay.filter("stage = 'in_trial'").collect()
    assert all(r.value == r.new_value and r.reason is None for r in ungated)
