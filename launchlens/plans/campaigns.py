"""Message-campaign metrics from pulls of daily series.

A pull holds, per metric, an array of daily counts ending at its `end_day`.
Totals take each campaign's newest pull; the long table takes each day from the
newest pull that covers it, so later pulls overwrite earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import array_total, date_lit, percent
from launchlens.operators.ranking import latest_per_key

TOTAL_METRICS = ("sent", "delivered", "opened", "clicked", "converted", "unsubscribed")
PULL_ORDER = ("end_day", "fetched_at", "export_id")


def pull_totals(series: DataFrame) -> DataFrame:
    """Per pull: the total of each metric; null elements, missing metrics and null series count 0.

    SMS campaigns report `sent` as zeros and count `attempted`, so `sent` falls
    back to `attempted` when its total is 0.
    """
    totals = {m: array_total(F.col("series")[m]) for m in TOTAL_METRICS + ("attempted",)}
    sent = F.when(totals["sent"] == 0, totals["attempted"]).otherwise(totals["sent"])
    cols = [F.col(c) for c in ("export_id", "campaign_id") + PULL_ORDER[:-1]]
    cols += [sent.alias("sent")] + [totals[m].alias(m) for m in TOTAL_METRICS if m != "sent"]
    return series.select(*cols)


def campaign_totals(catalog: DataFrame, series: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Every configured campaign in journey order with the totals of its newest pull up to as_of."""
    pulls = pull_totals(series.filter(F.col("end_day") <= date_lit(cfg.as_of_day)))
    newest = latest_per_key(pulls, ["campaign_id"], list(PULL_ORDER), list(TOTAL_METRICS))
    joined = catalog.join(newest, catalog["id"] == newest["campaign_id"], "left")
    return joined.select(
        "position", "id", "name", "description",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in TOTAL_METRICS],
    ).orderBy("position")


def campaign_daily(series: DataFrame) -> DataFrame:
    """Long daily rows (campaign_id, metric, day, value), each day from the newest pull covering it.

    Element k of an array of length L in a pull ending E is day E - (L - 1 - k).
    The newest covering pull wins even where its element is null; such days are
    then left out rather than filled from an older pull.
    """
    metrics = series.select(
        "campaign_id", *PULL_ORDER, F.explode("series").alias("metric", "values")
    ).filter(F.col("values").isNotNull())
    days = metrics.select(
        "campaign_id", "metric", *PULL_ORDER, F.size("values").alias("n"),
        F.posexplode("values").alias("k", "value"))
    days = days.withColumn("day", F.date_sub(F.col("end_day"), F.col("n") - 1 - F.col("k")))
    newest = latest_per_key(days, ["campaign_id", "metric", "day"], list(PULL_ORDER), ["value"])
    return newest.filter(F.col("value").isNotNull()).select("campaign_id", "metric", "day", "value")


def campaign_daily_rates(series: DataFrame) -> DataFrame:
    """Per campaign and day: sent, delivered, opened, clicked and the three step rates.

    Days come from `campaign_daily` (each day from the newest pull covering it).
    A day's `sent` falls back to `attempted` when it is 0 or missing, as SMS
    campaigns count attempts; a missing metric counts 0.  Rates are one-decimal
    percentages with ties to even, a zero denominator counting as 1:
    delivery = delivered / sent, open = opened / delivered, click = clicked / opened.
    """
    daily = campaign_daily(series).filter(
        F.col("metric").isin("sent", "attempted", "delivered", "opened", "clicked"))
    wide = daily.groupBy("campaign_id", "day").agg(
        *[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m)
          for m in ("sent", "attempted", "delivered", "opened", "clicked")])
    sent = F.when(F.col("sent") == 0, F.col("attempted")).otherwise(F.col("sent"))
    return wide.select(
        "campaign_id", "day", sent.alias("sent"), "delivered", "opened", "clicked",
        percent("delivered", sent).alias("delivery_pct"),
        percent("opened", "delivered").alias("open_pct"),
        percent("clicked", "opened").alias("click_pct"))
