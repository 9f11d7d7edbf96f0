"""Erasure requests: every stored row of the people who asked, in all linked tables.

The input tables stay as they are.  Clean copies are written beside them, then read
again to prove that nothing of these people is left; swapping the copies in is a
step of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.sources.tables import Tables

LINKED_BY_ID = {"subscriptions": "user_id", "prescriptions": "patient_id", "device_tokens": "user_id", "health_profiles": "user_id",
                "product_events": "user_id"}


def person_email(email: str) -> Column:
    """The email in lower case without outer spaces; null if nothing is left of it."""
    return F.nullif(F.trim(F.lower(email)), F.lit(""))


def erase_accounts(t: Tables, requests: DataFrame, folder: str) -> DataFrame:
    """Write `users`, `meetings` and the tables linked by user id to `folder` without the people behind `requests` (id).

    A person is the account that asked and all that share its email.  Meetings go by
    email, all else by account id; rows without an id or email are kept, as are repeated
    rows of others.  Returns a row per table: row_count, erased, kept.  Fails, leaving the
    copies for inspection, if a written table still holds a row of these people.
    """
    users = t.users.withColumn("person", person_email("email"))
    asked = users.join(requests.select("id").distinct(), "id", "left_semi")
    emails = asked.where("person is not null").select("person").distinct().checkpoint()
    ids = asked.select("id").union(users.join(emails, "person", "left_semi").select("id")).distinct().checkpoint()

    def without(name: str, table: DataFrame) -> DataFrame:
        """The rows that stay."""
        if name in LINKED_BY_ID:
            return table.join(ids.withColumnRenamed("id", LINKED_BY_ID[name]), LINKED_BY_ID[name], "left_anti").select(table.columns)
        held = table.withColumn("person", person_email("email" if name == "users" else "user_email")).join(emails, "person", "left_anti")
        return (held.join(requests.select("id"), "id", "left_anti") if name == "users" else held).select(table.columns)

    reports = []
    for name in ("users", "meetings", *LINKED_BY_ID):
        without(name, t[name]).write.parquet(f"{folder}/{name}.parquet")
        written = t.spark.read.schema(t[name].schema).parquet(f"{folder}/{name}.parquet")
        before, kept, clean = t[name].count(), written.count(), without(name, written).count()
        if clean != kept:
            raise RuntimeError(f"{name} still holds {kept - clean} rows of people who asked to be erased")
        reports.append((name, before, before - kept, kept))
    return t.spark.createDataFrame(reports, "table string, row_count bigint, erased bigint, kept bigint")
