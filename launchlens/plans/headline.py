"""Headline numbers that combine several sources.

Each source's result is one row (or, for onboarding steps, one row per step).
They are laid side by side in a single wide row by stacking them with
`unionByName` and taking `max` per column, which never needs a join; a source
that failed or returned no row leaves its columns null.  Rates, step pairs and
the nineteen-row funnel are then plain expressions over that row, exploded into
rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import floored_difference, percent
from launchlens.plans import campaigns, cohort, events, forms, funnel, trend
from launchlens.plans.published import FUNNEL_STAGES
from launchlens.session import ensure_checkpoint_dir
from launchlens.sources.tables import Tables

COHORT_COLUMNS = ("trials", "seen", "scheduled", "stuck", "gone", "unsub", "unsub_after_dr",
                  "st_noshow", "st_never", "st_cancel")
DOCTOR_CELLS = ("sub_qual", "sub_disq", "sub_none", "unsub_qual", "unsub_disq", "unsub_none")
QUIZ_COLUMNS = ("opened", "completed", "eligible", "bmi_lt27", "bmi_2729", "contra", "under18", "pregnant", "other")
FUNNEL_COLUMNS = ("accounts", "trials", "in_trial", "cancelled", "booked", "meeting_done", "prescribed", "installed")

HEADLINE_COLUMNS = (
    tuple(f"sess_{c}" for c in COHORT_COLUMNS) + DOCTOR_CELLS + ("doctor_qualified",)
    + QUIZ_COLUMNS
    + ("reg_started", "reg_completed", "otp_sent", "otp_verified", "name_started", "name_completed")
    + FUNNEL_COLUMNS
)


@dataclass
class Sources:
    """Fresh results of every metric builder; None marks a source that failed."""

    cohort: DataFrame | None = None
    doctor: DataFrame | None = None
    funnel: DataFrame | None = None
    quiz: DataFrame | None = None
    quiz_daily: DataFrame | None = None
    steps: DataFrame | None = None
    opens: DataFrame | None = None
    web: DataFrame | None = None
    trend: DataFrame | None = None
    emails: DataFrame | None = None

    @staticmethod
    def builders(t: Tables, cfg: DashboardConfig) -> dict:
        """How each source is computed from the input tables (lazily)."""
        return {
            "cohort": lambda: cohort.trial_cohort(t.users, t.subscriptions, t.meetings, cfg),
            "doctor": lambda: cohort.outcome_split(t.users, t.subscriptions, t.meetings, t.health_profiles, cfg),
            "funnel": lambda: funnel.funnel_counts(t.users, t.subscriptions, t.meetings, t.prescriptions,
                                                   t.device_tokens, cfg),
            "quiz": lambda: forms.eligibility_report(t.form_responses, t.form_visits, cfg),
            "quiz_daily": lambda: forms.eligibility_daily(t.form_responses, cfg),
            "steps": lambda: events.step_users(t.product_events, cfg),
            "opens": lambda: events.daily_opens(t.product_events, cfg),
            "web": lambda: events.daily_visitors(t.product_events, cfg),
            "trend": lambda: trend.daily_trend(t.users, t.subscriptions, t.meetings, t.prescriptions, cfg),
            "emails": lambda: campaigns.campaign_totals(t.campaign_catalog, t.campaign_series, cfg),
        }

    @classmethod
    def lazy(cls, t: Tables, cfg: DashboardConfig, only: Sequence[str] | None = None) -> "Sources":
        """Sources as lazy DataFrames; `only` limits them to the ones a job needs."""
        builders = cls.builders(t, cfg)
        names = list(builders) if only is None else list(only)
        return cls(**{name: builders[name]() for name in names})

    @classmethod
    def isolated(cls, t: Tables, cfg: DashboardConfig, only: Sequence[str] | None = None) -> tuple["Sources", list[tuple[str, str]]]:
        """Build and materialise each source on its own; a failing one is recorded, not raised.

        Each small result is checkpointed to the cluster's checkpoint folder, so
        read errors surface here (not later, lazily) and the rest of the refresh
        reads the stored result instead of recomputing its lineage.  The sources
        are independent Spark jobs, submitted concurrently from a thread pool so
        their small stages share the cluster instead of queueing.  What several
        need, the event log and the trial cohort, is read once for all of them.
        """
        ensure_checkpoint_dir(t.spark)
        names = list(cls.__dataclass_fields__) if only is None else list(only)
        if not names:
            return cls(), []
        with ThreadPoolExecutor(max_workers=len(names) + 2) as pool:
            shared: dict[str, Future] = {}
            if {"steps", "opens", "web"} & set(names):
                shared["activity"] = pool.submit(lambda: events.daily_activity(t.product_events, cfg).checkpoint())
            if {"cohort", "doctor"} <= set(names):
                shared["members"] = pool.submit(
                    lambda: cohort.trial_cohort_members(t.users, t.subscriptions, t.meetings, cfg).checkpoint())
            builders = cls.builders(t, cfg) | cls._shared_builders(t, cfg, shared)

            def materialise(name: str) -> tuple[str, DataFrame | None, str | None]:
                try:
                    return name, builders[name]().checkpoint(eager=True), None
                except Exception as err:
                    return name, None, f"{type(err).__name__}: {str(err).strip()}"

            results = list(pool.map(materialise, names))
        failures = [(name, why) for name, _, why in results if why is not None]
        return cls(**{name: df for name, df, _ in results}), failures

    @staticmethod
    def _shared_builders(t: Tables, cfg: DashboardConfig, shared: dict[str, Future]) -> dict:
        """Builders of the sources that start from a table in `shared`."""
        out = {}
        if activity := shared.get("activity"):
            out |= {"steps": lambda: events.step_counts(activity.result(), cfg),
                    "opens": lambda: events.daily_count(activity.result(), "opens", cfg),
                    "web": lambda: events.daily_count(activity.result(), "visitors", cfg)}
        if members := shared.get("members"):
            out |= {"cohort": lambda: cohort.lifecycle_counts(members.result()),
                    "doctor": lambda: cohort.verdict_counts(cohort.member_verdicts(members.result(), t.health_profiles))}
        return out


def side_by_side(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """One row holding `columns` from one-row frames; a column no frame supplies is null."""
    spark_frames = [f for f in frames if f is not None]
    cols = [F.max(c).alias(c) for c in columns]
    if not spark_frames:
        raise ValueError("no frames to combine")
    stacked = spark_frames[0]
    for f in spark_frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    present = set(stacked.columns)
    return stacked.agg(*[c if name in present else F.lit(None).cast("long").alias(name)
                         for c, name in zip(cols, columns)])


def headline_row(spark: SparkSession, s: Sources, cfg: DashboardConfig) -> DataFrame:
    """One row with every headline number; columns of failed sources are null."""
    parts = [spark.createDataFrame([(0,)], "_anchor int")]
    if s.cohort is not None:
        parts.append(s.cohort.select(*[F.col(c).alias(f"sess_{c}") for c in COHORT_COLUMNS]))
    if s.cohort is not None and s.doctor is not None:
        parts.append(s.doctor.select(*DOCTOR_CELLS, F.col("qualified").alias("doctor_qualified")))
    elif s.doctor is not None:
        parts.append(s.doctor.select(F.col("qualified").alias("doctor_qualified")))
    if s.quiz is not None:
        parts.append(s.quiz.select(*QUIZ_COLUMNS))
    if s.steps is not None:
        names = [step for step, _ in cfg.steps]
        parts.append(s.steps.groupBy().pivot("step", names).agg(F.first("users_summed")))
    if s.funnel is not None:
        parts.append(s.funnel.select(*[c for c in FUNNEL_COLUMNS if c in s.funnel.columns]))
    return side_by_side(parts, HEADLINE_COLUMNS)


def _rows(row: DataFrame, items: list[tuple[Column, ...]], names: Sequence[str]) -> DataFrame:
    structs = [F.struct(*[c.alias(n) for c, n in zip(item, names)]) for item in items]
    return row.select(F.explode(F.array(*structs)).alias("r")).select(*[F.col(f"r.{n}") for n in names])


# Headline rates as (rate, numerator, denominator) columns of the headline row.
RATE_PARTS = (
    ("form", "completed", "opened"),
    ("activation", "trials", "eligible"),
    ("booking", "booked", "eligible"),
    ("app", "installed", "eligible"),
)
# Onboarding step pairs as (step, started, finished) columns of the headline row.
STEP_PAIRS = (
    ("quiz", "opened", "completed"),
    ("registration", "reg_started", "accounts"),
    ("otp", "otp_sent", "otp_verified"),
    ("name", "name_started", "name_completed"),
)


def conversion_rates(row: DataFrame) -> DataFrame:
    """form = completed/opened; activation, booking, app = trials, booked, installed over eligible."""
    items = [(F.lit(rate), F.col(n), F.col(d)) for rate, n, d in RATE_PARTS]
    out = _rows(row, items, ["rate", "numerator", "denominator"])
    return out.select("rate", F.col("numerator").cast("long"), F.col("denominator").cast("long"),
                      percent("numerator", "denominator").alias("pct"))


def step_completion(row: DataFrame) -> DataFrame:
    """Started and finished counts of the quiz, registration, email code and name steps."""
    items = [(F.lit(step), F.col(a), F.col(b)) for step, a, b in STEP_PAIRS]
    out = _rows(row, items, ["step", "started", "finished"])
    return out.select("step", F.col("started").cast("long"), F.col("finished").cast("long"))


def funnel_values(row: DataFrame) -> dict[str, Column]:
    """The nineteen funnel stages as expressions over the headline row."""
    c = F.col
    return {
        "lead_form_opened": c("opened"),
        "lead_form_completed": c("completed"),
        "eligible": c("eligible"),
        "not_eligible": c("completed") - c("eligible"),
        "registration_started": c("reg_started"),
        "otp_reached": c("otp_sent"),
        "otp_verified": c("otp_verified"),
        "social_sign_in": floored_difference("reg_completed", "otp_verified"),
        "name_started": c("name_started"),
        "name_completed": c("name_completed"),
        "account_created": c("accounts"),
        "trial_started": c("trials"),
        "in_trial": c("in_trial"),
        "cancelled_in_trial": c("cancelled"),
        "booked_consult": c("booked"),
        "meeting_done": c("meeting_done"),
        "qualified_by_doctor": c("doctor_qualified"),
        "first_prescription": c("prescribed"),
        "app_installed": c("installed"),
    }


def full_funnel(row: DataFrame) -> DataFrame:
    """Nineteen rows (position, stage, value) from lead form opened to app installed."""
    values = funnel_values(row)
    items = [(F.lit(i + 1), F.lit(stage), values[stage].cast("long")) for i, stage in enumerate(FUNNEL_STAGES)]
    out = _rows(row, items, ["position", "stage", "value"])
    return out.select(F.col("position").cast("int"), "stage", "value")


def metrics_preview(s: Sources, cfg: DashboardConfig, row: DataFrame) -> DataFrame:
    """Every builder's numbers as (section, metric, value) rows, without publishing anything."""
    def long(df: DataFrame, section: str, cols: Sequence[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"),
                     F.col(m).cast("double").alias("value")) for m in cols])).alias("r")).select("r.*")

    parts = [long(s.cohort, "cohort", COHORT_COLUMNS), long(s.funnel, "funnel", FUNNEL_COLUMNS),
             long(s.quiz, "quiz", QUIZ_COLUMNS)]
    parts.append(conversion_rates(row).select(F.lit("verdict").alias("section"), F.col("rate").alias("metric"),
                                              F.col("pct").alias("value")))
    parts.append(s.steps.select(F.lit("steps").alias("section"), F.col("step").alias("metric"),
                                F.col("users_summed").cast("double").alias("value")))
    emails = s.emails.agg(F.count(F.lit(1)).alias("campaigns"),
                          F.coalesce(F.sum("sent"), F.lit(0)).alias("total_sent"))
    parts.append(long(emails, "emails", ["campaigns", "total_sent"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
