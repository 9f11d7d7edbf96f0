"""Lead-form responses: flattening, eligibility rules and totals.

A response holds two arrays of tagged items.  An item's value is the field its
`type` names; when a ref or key repeats, the last item wins.  Eligibility is
decided by the form's own `qualified` variable; the other rules, in order,
only explain a rejection.

Copies of a response share a token.  Responses are flattened to a handful of
scalar columns before de-duplication, so the shuffle moves narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import any_real_label, first_match, last_item, ts_lit
from launchlens.operators.combine import stack_and_sum
from launchlens.operators.ranking import latest_per_key

BUCKETS = ("eligible", "under18", "contra", "pregnant", "bmi_lt27", "bmi_2729", "other")
REPORT_COLUMNS = ("opened", "completed", "eligible", "bmi_lt27", "bmi_2729", "contra", "under18", "pregnant", "other")

# Form field refs and variable keys the eligibility rules read.
REF_LEGAL_AGE = "legal_age"
REF_CONTRAINDICATIONS = "abs_contraindications"
REF_PREGNANCY = "pregnancy_breastfeeding"
VAR_QUALIFIED = "qualified"
VAR_BMI = "bmi"


def _answer(ref: str) -> Column:
    return last_item("answers", lambda a: a["field"]["ref"] == ref)


def _variable(key: str) -> Column:
    return last_item("variables", lambda v: v["key"] == key)


def _boolean_answer(ref: str) -> Column:
    a = _answer(ref)
    return F.when(a["type"] == "boolean", a["boolean"])


def _labels_answer(ref: str) -> Column:
    a = _answer(ref)
    return (F.when(a["type"] == "choices", a["choices"]["labels"])
            .when(a["type"] == "choice", F.array(a["choice"]["label"])))


def _text_variable(key: str) -> Column:
    v = _variable(key)
    return (F.when(v["type"] == "text", v["text"])
            .when(v["type"] == "number", v["number"].cast("string")))


def _number_variable(key: str) -> Column:
    v = _variable(key)
    return F.when(v["type"] == "number", v["number"])


def submitted_instant(text: Column) -> Column:
    """The instant an ISO-8601 text with offset names; null when null, empty or unparseable."""
    return F.when(F.length(text) > 0, text.try_cast("timestamp"))


def submitted_day(text: Column) -> Column:
    """The date written in the first ten characters of the text."""
    return text.substr(1, 10).try_cast("date")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per token: typed answers and variables the analyses use.

    Columns: token, form_id, submitted_text, submitted_at, day, landed_at,
    qualified, bmi, legal_age, pregnancy_breastfeeding, contra_labels.
    """
    text = F.col("submitted_at")
    flat = responses.select(
        "token", "form_id",
        text.alias("submitted_text"),
        submitted_instant(text).alias("submitted_at"),
        submitted_day(text).alias("day"),
        "landed_at",
        _text_variable(VAR_QUALIFIED).alias("qualified"),
        _number_variable(VAR_BMI).alias("bmi"),
        _boolean_answer(REF_LEGAL_AGE).alias("legal_age"),
        _boolean_answer(REF_PREGNANCY).alias("pregnancy_breastfeeding"),
        _labels_answer(REF_CONTRAINDICATIONS).alias("contra_labels"))
    return flat.dropDuplicates(["token"])


def eligibility_bucket() -> Column:
    """First matching rule: eligible, under18, contra, pregnant, bmi_lt27, bmi_2729, else other."""
    bmi = F.col("bmi")
    return first_match([
        ("eligible", F.col("qualified") == "yes"),
        ("under18", F.col("legal_age") == F.lit(False)),
        ("contra", any_real_label("contra_labels")),
        ("pregnant", F.col("pregnancy_breastfeeding") == F.lit(True)),
        ("bmi_lt27", bmi < 27),
        ("bmi_2729", (bmi >= 27) & (bmi < 30)),
    ], "other")


def counted_since(cfg: DashboardConfig) -> Column:
    """Responses counted by the dashboard: undated ones, or submitted at or after launch."""
    text = F.col("submitted_text")
    return text.isNull() | (text == "") | (F.col("submitted_at") >= ts_lit(cfg.launch))


def classified_responses(responses: DataFrame, cfg: DashboardConfig, form_id: str | None = None) -> DataFrame:
    """Counted responses of one form (every form when `form_id` is None) with their bucket."""
    if form_id is not None:
        responses = responses.filter(F.col("form_id") == form_id)
    flat = flatten_responses(responses).filter(counted_since(cfg))
    return flat.withColumn("bucket", eligibility_bucket())


def classify_responses(responses: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """One row per counted response of the lead form: token, day and bucket."""
    return classified_responses(responses, cfg, cfg.form_id).select("token", "day", "bucket")


def form_opened(form_visits: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Unique visits per form: the latest capture at or before as_of of each platform, summed."""
    captures = form_visits.filter(F.col("captured_at") <= ts_lit(cfg.as_of))
    latest = latest_per_key(captures, ["form_id", "platform"], ["captured_at", "capture_id"], ["unique_visits"])
    return latest.groupBy("form_id").agg(
        F.coalesce(F.sum("unique_visits"), F.lit(0)).cast("long").alias("opened"))


def _bucket_counts(classified: DataFrame, by: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("completed")]
    aggs += [F.count_if(F.col("bucket") == b).alias(b) for b in BUCKETS]
    return (classified.groupBy(*by) if by else classified).agg(*aggs)


def eligibility_report(responses: DataFrame, form_visits: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """One row for the lead form: opened, completed and all seven buckets (zeros included)."""
    counts = _bucket_counts(classified_responses(responses, cfg, cfg.form_id), [])
    opened = form_opened(form_visits.filter(F.col("form_id") == cfg.form_id), cfg).select("opened")
    return stack_and_sum([opened, counts], [], REPORT_COLUMNS)


def eligibility_by_form(responses: DataFrame, form_visits: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """The eligibility report per form that has a counted response."""
    counts = _bucket_counts(classified_responses(responses, cfg), ["form_id"])
    opened = form_opened(form_visits, cfg)
    joined = counts.join(opened, "form_id", "left").withColumn(
        "opened", F.coalesce(F.col("opened"), F.lit(0)).cast("long"))
    return joined.select("form_id", *REPORT_COLUMNS)


def eligibility_daily(responses: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Completed and eligible responses of the lead form per submission day; undated ones on no day."""
    flat = flatten_responses(responses.filter(F.col("form_id") == cfg.form_id)).filter(counted_since(cfg))
    return flat.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("completed"), F.count_if(F.col("qualified") == "yes").alias("eligible"))


def landed_responses(responses: DataFrame) -> DataFrame:
    """The flat, de-duplicated landing shape of the form export (all forms, all times)."""
    return flatten_responses(responses).select(
        "token", "form_id", "submitted_at", "landed_at", "qualified", "bmi",
        "legal_age", "pregnancy_breastfeeding", "contra_labels")
