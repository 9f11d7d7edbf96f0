"""Laws between results on the larger sample, and checks on the physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from launchlens import jobs
from launchlens.config import DashboardConfig
from launchlens.plans import cohort
from launchlens.sources.tables import Tables

CFG = DashboardConfig()


def test_lifecycle_laws(spark, sf001):
    tree = jobs.trial_cohort(spark, sf001).first()
    assert tree.seen + tree.scheduled + tree.stuck + tree.gone == tree.trials
    assert tree.st_noshow + tree.st_never + tree.st_cancel == tree.stuck
    split = jobs.outcome_split(spark, sf001).first()
    assert split.reached == tree.seen
    weeks = jobs.trial_cohort_by_week(spark, sf001).agg(F.sum("trials"), F.sum("gone")).first()
    assert (weeks[0], weeks[1]) == (tree.trials, tree.gone)
    flows = {r.landing_source: r for r in jobs.trial_cohort_by_flow(spark, sf001).collect()}
    assert flows[CFG.flow].trials == tree.trials and flows[CFG.flow].stuck == tree.stuck


def test_funnel_and_form_laws(spark, sf001):
    counts = jobs.funnel_counts(spark, sf001).first()
    by_week = jobs.funnel_by_week(spark, sf001).agg(*[F.sum(c) for c in ("accounts", "trials", "installed")]).first()
    assert tuple(by_week) == (counts.accounts, counts.trials, counts.installed)
    flows = {r.landing_source: r for r in jobs.funnel_by_flow(spark, sf001).collect()}
    assert flows[CFG.flow].asDict() == {"landing_source": CFG.flow, **counts.asDict()}
    report = jobs.eligibility_report(spark, sf001).first()
    buckets = ("eligible", "bmi_lt27", "bmi_2729", "contra", "under18", "pregnant", "other")
    assert sum(report[b] for b in buckets) == report.completed
    daily = jobs.eligibility_daily(spark, sf001).agg(F.sum("completed")).first()[0]
    undated = (jobs.classify_responses(spark, sf001).filter(F.col("day").isNull()).count())
    assert daily + undated == report.completed
    by_form = {r.form_id: r for r in jobs.eligibility_by_form(spark, sf001).collect()}
    assert by_form[CFG.form_id].asDict() == {"form_id": CFG.form_id, **report.asDict()}


def test_trend_and_event_laws(spark, sf001):
    trend = jobs.daily_trend(spark, sf001)
    flows = jobs.daily_trend_by_flow(spark, sf001).filter(F.col("landing_source") == CFG.flow).drop("landing_source")
    assert sorted(trend.collect()) == sorted(flows.collect())
    steps = {r.step: r for r in jobs.step_users(spark, sf001).collect()}
    assert len(steps) == 6 and all(r.users_distinct <= r.users_summed for r in steps.values())
    opens = {r.day: r.opens for r in jobs.daily_opens(spark, sf001).collect()}
    platforms = jobs.opens_by_platform(spark, sf001).groupBy("day").agg(F.sum("opens").alias("n")).collect()
    assert all(opens[r.day] == r.n for r in platforms)


def test_approximate_counts_stay_within_bounds(spark, sf001):
    exact = {r.day: r.visitors for r in jobs.daily_visitors(spark, sf001).collect()}
    for r in jobs.approx_daily_visitors(spark, sf001).collect():
        e = exact[r.day]
        assert abs(r.visitors - e) <= (2 if e < 40 else 0.05 * e)
    exact_steps = {r.step: r.users_distinct for r in jobs.step_users(spark, sf001).collect()}
    for r in jobs.approx_step_users(spark, sf001).collect():
        e = exact_steps[r.step]
        assert abs(r.users - e) <= (2 if e < 40 else 0.05 * e)


def test_repartitioned_inputs_give_the_same_tree(spark, sf001):
    t = Tables(spark, sf001)
    plain = cohort.trial_cohort(t.users, t.subscriptions, t.meetings, CFG).first()
    shuffled = cohort.trial_cohort(t.users.repartition(7), t.subscriptions.repartition(3, "user_id"),
                                   t.meetings.repartition(5), CFG).first()
    assert plain == shuffled


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_push_filters_to_the_scan(spark, sf001):
    for name in ("trial_cohort", "funnel_counts", "daily_trend", "daily_opens", "step_users",
                 "eligibility_report", "campaign_totals", "full_funnel"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan, name
    opens = jobs.daily_opens(spark, sf001)
    text = _plan(opens)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text or "GreaterThanOrEqual(ts" in text
    assert "ReadSchema: struct<event_id:bigint,event:string,ts:timestamp,properties:map<string,string>>" in text


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    names = ("trial_cohort_by_week", "daily_trend", "daily_opens", "eligibility_daily", "classify_responses",
             "funnel_by_week", "step_users", "campaign_totals")
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = {n: sorted(getattr(jobs, n)(spark, sf0001).collect()) for n in names}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = {n: sorted(getattr(jobs, n)(spark, sf0001).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
