"""Runnable jobs: one function per analysis taking (spark, folder).

`folder` holds the input tables as `<name>.parquet`.  Each job reads what it
needs with declared schemas and returns a DataFrame; `cfg` sets the launch and
refresh instants, flow and form (the dashboard's own parameters by default).
Jobs that land tables write under the session's shared folder (see
`launchlens.session`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.plans import accounts, audit, campaigns, cohort, daily, events, forecast, forms, funnel, headline, incremental, marketing, people, published, refresh, replay_blocks, rolling, segments, trend
from launchlens.operators.calendar import UNITS
from launchlens.operators.segmentation import usage_by_period
from launchlens.plans.headline import Sources
from launchlens.plans.population import cohort_accounts, meeting_flags, meeting_status as _meeting_status
from launchlens.session import ensure_checkpoint_dir, run_folder
from launchlens.sources import landing, snapshots
from launchlens.sources.schemas import BUSINESS_TABLES
from launchlens.sources.tables import Tables
from launchlens.streaming import ingest

log = logging.getLogger(__name__)
DEFAULT = DashboardConfig()


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Trial cohort ---------------------------------------------------------------

def trial_cohort(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Lifecycle tree of the trial cohort (one row)."""
    t = _t(spark, folder)
    return cohort.trial_cohort(t.users, t.subscriptions, t.meetings, cfg)


def trial_cohort_members(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Cohort members with subscription, consult flags and bucket."""
    t = _t(spark, folder)
    return cohort.trial_cohort_members(t.users, t.subscriptions, t.meetings, cfg)


def trial_cohort_by_week(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.trial_cohort_by_week(t.users, t.subscriptions, t.meetings, cfg)


def trial_cohort_by_flow(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.trial_cohort_by_flow(t.users, t.subscriptions, t.meetings, cfg)


def latest_trial_per_email(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.latest_trial_per_email(t.users, t.subscriptions, cfg)


def meeting_status(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return _meeting_status(_t(spark, folder).meetings, cfg)


def meeting_flags_by_email(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return meeting_flags(_t(spark, folder).meetings, cfg)


def doctor_verdicts(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.doctor_verdicts(t.users, t.subscriptions, t.meetings, t.health_profiles, cfg)


def outcome_split(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.outcome_split(t.users, t.subscriptions, t.meetings, t.health_profiles, cfg)


def no_show_rate(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Share of the trial cohort's due consults that were missed."""
    t = _t(spark, folder)
    return cohort.no_show_rate(t.users, t.subscriptions, t.meetings, cfg)


def time_to_consult_quantiles(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return cohort.time_to_consult_quantiles(t.users, t.subscriptions, t.meetings, cfg)


# Funnel ---------------------------------------------------------------------

def cohort_users(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """The flow accounts every funnel stage is measured against."""
    return cohort_accounts(_t(spark, folder).users, cfg).select("id", "email_key", "created_at")


def funnel_members(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return funnel.funnel_members(t.users, t.subscriptions, t.meetings, t.prescriptions, t.device_tokens, cfg)


def funnel_counts(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return funnel.funnel_counts(t.users, t.subscriptions, t.meetings, t.prescriptions, t.device_tokens, cfg)


def funnel_by_flow(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return funnel.funnel_by_flow(t.users, t.subscriptions, t.meetings, t.prescriptions, t.device_tokens, cfg)


def funnel_by_week(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return funnel.funnel_by_week(t.users, t.subscriptions, t.meetings, t.prescriptions, t.device_tokens, cfg)


# Daily trend ----------------------------------------------------------------

def daily_trend(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return trend.daily_trend(t.users, t.subscriptions, t.meetings, t.prescriptions, cfg)


def daily_trend_by_flow(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return trend.daily_trend(t.users, t.subscriptions, t.meetings, t.prescriptions, cfg, by_flow=True)


def incremental_trend(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT.at("2026-11-01T06:00:00Z"),
                      store: str | None = None) -> DataFrame:
    """Bring the daily figures up to date from rows landed since the last refresh; returns the restated days.

    Without a `store` to go on from, the refresh of the day before runs first.
    """
    ensure_checkpoint_dir(spark)
    t = _t(spark, folder)
    figures = incremental.trend_store(t, store or run_folder(spark, "incremental_trend"))
    if store is None:
        incremental.refresh_trend(t, cfg.at(cfg.as_of - dt.timedelta(days=1)), figures)
    return incremental.refresh_trend(t, cfg, figures)


# Product events -------------------------------------------------------------

def daily_opens(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.daily_opens(_t(spark, folder).product_events, cfg)


def daily_visitors(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.daily_visitors(_t(spark, folder).product_events, cfg)


def approx_daily_visitors(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.daily_visitors(_t(spark, folder).product_events, cfg, approximate=True)


def step_users(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.step_users(_t(spark, folder).product_events, cfg)


def approx_step_users(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.approx_step_users(_t(spark, folder).product_events, cfg)


def event_segmentation(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Daily segmentation of the verified-code step of the flow."""
    return events.event_segmentation(_t(spark, folder).product_events, cfg, "web otp verified",
                                     ("landing_source", cfg.flow))


def event_usage(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Events and distinct users of every tracked event per hour, day, week and month."""
    return usage_by_period(_t(spark, folder).product_events, UNITS, cfg.launch_day, cfg.as_of_day)


def rolling_users(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Distinct users of the last 7 and 28 days, estimated from daily summaries that are kept in `store`."""
    store = store or run_folder(spark, "rolling_users")
    rolling.add_day_sketches(_t(spark, folder).product_events, cfg, cfg.launch_day - dt.timedelta(days=27), store)
    return rolling.rolling_users(rolling.day_sketches(spark, store), cfg)


def opens_by_platform(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.opens_by_platform(_t(spark, folder).product_events, cfg)


def visitors_by_host(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return events.visitors_by_host(_t(spark, folder).product_events, cfg)


# Lead form ------------------------------------------------------------------

def classify_responses(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return forms.classify_responses(_t(spark, folder).form_responses, cfg)


def form_opened(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return forms.form_opened(_t(spark, folder).form_visits, cfg)


def eligibility_report(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return forms.eligibility_report(t.form_responses, t.form_visits, cfg)


def eligibility_by_form(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return forms.eligibility_by_form(t.form_responses, t.form_visits, cfg)


def eligibility_daily(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return forms.eligibility_daily(_t(spark, folder).form_responses, cfg)


# Marketing ------------------------------------------------------------------

def channel_attribution(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Accounts and their stages per marketing source that last touched them before sign-up."""
    t = _t(spark, folder)
    members = funnel.funnel_members(t.users, t.subscriptions, t.meetings, t.prescriptions, None, cfg)
    return marketing.channel_attribution(members, t.product_events, cfg)


def baseline_comparison(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """The new flow's stages against the old flow's, with equal time since sign-up."""
    t = _t(spark, folder)
    return marketing.baseline_comparison(t.users, t.subscriptions, t.meetings, t.prescriptions, t.device_tokens, cfg)


# People ---------------------------------------------------------------------

def ordered_funnel(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Users who take the steps of the flow in order, from lead form to attended consult."""
    t = _t(spark, folder)
    return people.ordered_funnel(t.users, t.subscriptions, t.meetings, t.product_events, cfg)


def linked_accounts(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Accounts of one person, found by shared emails and devices, with the person's free trials."""
    t = _t(spark, folder)
    return people.linked_accounts(t.users, t.subscriptions, t.device_tokens)


def journey_audiences(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Who is due which message of the patient journey now."""
    return accounts.journey_audiences(_t(spark, folder), cfg)


def weekly_retention(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Accounts that still use the app in each week after sign-up, per sign-up week."""
    return accounts.weekly_retention(_t(spark, folder), cfg)


# Campaigns ------------------------------------------------------------------

def campaign_totals(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.campaign_totals(t.campaign_catalog, t.campaign_series, cfg)


def campaign_daily_rates(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Daily delivery, open and click rates of every campaign."""
    return campaigns.campaign_daily_rates(_t(spark, folder).campaign_series)


# Published snapshot ---------------------------------------------------------

def latest_snapshot(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return snapshots.latest_snapshot(_t(spark, folder).dashboard_snapshot)


def contract_check(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return published.contract_check(_t(spark, folder).dashboard_snapshot)


def detect_changes(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return published.detect_changes(_t(spark, folder).dashboard_snapshot)


def snapshot_changes(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return published.snapshot_changes(_t(spark, folder).dashboard_snapshot)


def trend_range_sums(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return published.trend_range_sums(_t(spark, folder).dashboard_snapshot, cfg.launch_day)


# Headline numbers -----------------------------------------------------------

def _headline(spark: SparkSession, folder: str, only: tuple[str, ...], cfg: DashboardConfig):
    s = Sources.lazy(_t(spark, folder), cfg, only)
    return s, headline.headline_row(spark, s, cfg)


def conversion_rates(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    s = Sources.lazy(t, cfg, ("quiz",))
    s.funnel = funnel.grouped_stage_counts(cohort_accounts(t.users, cfg), t.subscriptions, t.meetings, None,
                                           t.device_tokens, cfg, stages=("trial", "booked", "installed"))
    return headline.conversion_rates(headline.headline_row(spark, s, cfg))


def step_completion(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    s = Sources.lazy(t, cfg, ("quiz", "steps"))
    s.funnel = cohort_accounts(t.users, cfg).agg(F.count(F.lit(1)).alias("accounts"))
    return headline.step_completion(headline.headline_row(spark, s, cfg))


def full_funnel(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return headline.full_funnel(_headline(spark, folder, ("doctor", "quiz", "steps", "funnel"), cfg)[1])


def metrics_preview(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    s, row = _headline(spark, folder, ("cohort", "funnel", "quiz", "steps", "emails"), cfg)
    return headline.metrics_preview(s, cfg, row)


# Guarded refresh ------------------------------------------------------------

BF_SOURCES = ("cohort", "doctor", "quiz", "steps", "funnel")
TREND_SOURCES = ("opens", "web", "quiz_daily", "trend")


def _sources(t: Tables, cfg: DashboardConfig, only: tuple[str, ...] | None = None) -> Sources:
    """Each source computed once, concurrently; one that cannot be read ends the job."""
    found, failures = Sources.isolated(t, cfg, only)
    if failures:
        raise RuntimeError("; ".join(f"source {name} failed: {why}" for name, why in failures))
    return found


def sanity_gate(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    s = Sources.lazy(t, cfg, ("quiz",))
    s.funnel = funnel.grouped_stage_counts(cohort_accounts(t.users, cfg), t.subscriptions, t.meetings, None, None,
                                           cfg, stages=("trial", "booked", "meeting_done"))
    return refresh.sanity_gate(headline.headline_row(spark, s, cfg), t.dashboard_snapshot)


def _owned(spark: SparkSession, t: Tables, s: Sources, cfg: DashboardConfig, with_origin: bool = False) -> DataFrame:
    row = headline.headline_row(spark, s, cfg)
    gated = refresh.sanity_gate(row, t.dashboard_snapshot)
    return refresh.refresh_owned(spark, row, gated, s, t.dashboard_snapshot, with_origin)


def refresh_owned(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return _owned(spark, t, _sources(t, cfg, BF_SOURCES + ("emails",)), cfg)


def source_fallback(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT,
                    failed: tuple[str, ...] = ("quiz", "quiz_daily", "doctor")) -> DataFrame:
    """A refresh without the `failed` sources (by default the form service and the health database).

    Their metrics, and those of any other source that cannot be read, keep the
    last published values; the rest is fresh.
    """
    t = _t(spark, folder)
    names = [n for n in (*BF_SOURCES, "emails", *TREND_SOURCES) if n not in failed]
    s, failures = Sources.isolated(t, cfg, names)
    for name, why in [*((n, "reported as failed") for n in failed), *failures]:
        log.warning("source %s keeps its published values: %s", name, why)
    return refresh.mixed_refresh(spark, headline.headline_row(spark, s, cfg), s, t.dashboard_snapshot, cfg)


def merge_trend(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    return refresh.merge_trend(spark, _sources(t, cfg, TREND_SOURCES), t.dashboard_snapshot, cfg)


def reconcile_totals(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    t = _t(spark, folder)
    s = _sources(t, cfg, BF_SOURCES + TREND_SOURCES)
    merged = refresh.merge_trend(spark, s, t.dashboard_snapshot, cfg)
    return refresh.reconcile_totals(merged, _owned(spark, t, s, cfg), cfg)


def refresh_report(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    return daily.run_refresh(spark, _t(spark, folder), cfg, store or run_folder(spark, "refresh_report")).report


def write_snapshot(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Publish a new version beside the given history and return its rows, read back."""
    result = daily.run_refresh(spark, _t(spark, folder), cfg, store or run_folder(spark, "write_snapshot"))
    return result.written


def daily_refresh(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """The daily job end to end; returns a one-row summary of what was published.

    With `store`, a folder that lasts, each run continues from the version that the
    last one published there; without it, from the `dashboard_snapshot` table.
    """
    return daily.run_refresh(spark, _t(spark, folder), cfg, store or run_folder(spark, "daily_refresh")).summary


def publish_on_change(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Three refreshes on one store: at `as_of`, the same again, and late on that day, by Madrid's calendar."""
    first = replace(cfg, zone="Europe/Madrid")
    runs = [first, first, first.at(first.as_of + dt.timedelta(hours=23, minutes=30))]
    return daily.publish_changes(spark, _t(spark, folder), runs, store or run_folder(spark, "publish_on_change"))


def refresh_flows(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Refresh every landing source at once, each guarded by its own history in `store`."""
    ensure_checkpoint_dir(spark)
    t = _t(spark, folder)
    return segments.refresh_flows(t, cfg, segments.flow_store(t, store or run_folder(spark, "refresh_flows")))


def export_blocks(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Write one JSON document per block of the newest version; return them, read back."""
    target = run_folder(spark, "export_blocks")
    return landing.export_blocks(_t(spark, folder).dashboard_snapshot, target)


def trend_forecast(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """The daily trend of the next four weeks, and the same method tested on the last four."""
    t = _t(spark, folder)
    days = [events.daily_visitors(t.product_events, cfg).select(F.lit("web").alias("metric"), "day", F.col("visitors").alias("value")),
            events.daily_opens(t.product_events, cfg).select(F.lit("op"), "day", "opens"),
            forms.eligibility_daily(t.form_responses, cfg).select(F.lit("ld"), "day", "completed"),
            segments.long_rows(trend.daily_trend(t.users, t.subscriptions, t.meetings, t.prescriptions, cfg), ["day"],
                               [("ac", "ac"), ("md", "md")]).select("metric", "day", "value")]
    ensure_checkpoint_dir(spark)
    series = reduce(DataFrame.union, days).checkpoint()
    found = forecast.forecast(series, [cfg.as_of_day - dt.timedelta(days=forecast.AHEAD), cfg.as_of_day], cfg.launch_day)
    return forecast.with_actuals(found, series, cfg.as_of_day)


def audit_sources(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Source rows that the refresh's exact rules pass over, counted per table and rule and written for repair."""
    return audit.audit_sources(_t(spark, folder), cfg, run_folder(spark, "audit_sources"))


# Landing --------------------------------------------------------------------

def load_business_tables(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Land the six business tables and report on their id keys."""
    return landing.load_business_tables(_t(spark, folder), BUSINESS_TABLES, run_folder(spark, "business_tables"))


def load_product_events(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return landing.load_product_events(_t(spark, folder).product_events, run_folder(spark, "product_events"))


def load_form_responses(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return landing.load_form_responses(_t(spark, folder).form_responses, run_folder(spark, "form_responses"))


def load_campaign_series(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return landing.load_campaign_series(_t(spark, folder).campaign_series, run_folder(spark, "campaign_daily"))


# Streams --------------------------------------------------------------------
# `store` is a folder that lasts: a job started again on it goes on with files that arrived since.

def _event_stream(spark: SparkSession, folder: str, name: str, cfg: DashboardConfig,
                  store: str | None, count=None) -> tuple[str, str]:
    base = store or run_folder(spark, name)
    events_table, daily_table = f"{base}/events", f"{base}/daily"
    counts = {daily_table: count} if count is not None else None
    query = ingest.start_event_stream(spark, f"{folder}/product_events.parquet*", "*.parquet", cfg, events_table,
                                      f"{base}/checkpoint", counts)
    query.awaitTermination()
    return events_table, daily_table


def stream_ingest_events(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Land arriving events continuously; returns the landed table once all input is processed."""
    events_table, _ = _event_stream(spark, folder, "stream_ingest_events", cfg, store)
    return ingest.read_or_empty(spark, events_table, ingest.LANDED_EVENTS_SCHEMA).select(
        "event_id", "user_id", "event", "ts", "received_at", "properties", "day", "landing_source")


def stream_daily_opens(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    _, daily_table = _event_stream(spark, folder, "stream_daily_opens", cfg, store, ingest.daily_opens_count(cfg))
    return ingest.daily_totals(spark, daily_table, "day date, opens long", ["day"]).select("day", "opens")


def stream_daily_visitors(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    _, daily_table = _event_stream(spark, folder, "stream_daily_visitors", cfg, store, ingest.daily_visitors_count(cfg))
    return ingest.daily_totals(spark, daily_table, "day date, visitors long", ["day"]).select("day", "visitors")


def stream_step_users(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    _, daily_table = _event_stream(spark, folder, "stream_step_users", cfg, store, ingest.daily_step_users_count(cfg))
    return ingest.daily_totals(spark, daily_table, "step string, day date, users long", ["step", "day"]).select(
        "step", "day", "users")


def stream_eligibility_daily(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT, store: str | None = None) -> DataFrame:
    base = store or run_folder(spark, "stream_eligibility_daily")
    query = ingest.start_response_stream(spark, f"{folder}/form_responses.parquet*", "*.parquet", cfg,
                                         f"{base}/responses", f"{base}/daily", f"{base}/checkpoint")
    query.awaitTermination()
    return ingest.daily_totals(spark, f"{base}/daily", "day date, completed long, eligible long", ["day"]).select(
        "day", "completed", "eligible")


# History --------------------------------------------------------------------

def replay_refresh_history(spark: SparkSession, folder: str, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Every block as each daily refresh since launch published it, its funnel gated by the day before."""
    ensure_checkpoint_dir(spark)
    return replay_blocks.replay_history(_t(spark, folder), cfg)
