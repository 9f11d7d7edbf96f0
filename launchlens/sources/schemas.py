"""Declared schemas of every input, so no read ever infers a type.

Timestamps are instants (TimestampType); all columns are nullable because the
exports are dirty and the code must cope with a null anywhere.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(
    ("id", LongType()),
    ("email", StringType()),
    ("landing_source", StringType()),
    ("type", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

SUBSCRIPTIONS = _struct(
    ("id", LongType()),
    ("user_id", LongType()),
    ("active", BooleanType()),
    ("trial_end_at", TimestampType()),
    ("created_at", TimestampType()),
    ("plan", StringType()),
)

MEETINGS = _struct(
    ("id", LongType()),
    ("user_email", StringType()),
    ("state", StringType()),
    ("time", TimestampType()),
    ("user_no_show_at", TimestampType()),
    ("created_at", TimestampType()),
    ("duration_min", IntegerType()),
)

PRESCRIPTIONS = _struct(
    ("id", LongType()),
    ("patient_id", LongType()),
    ("issued_at", TimestampType()),
    ("created_at", TimestampType()),
    ("medication", StringType()),
)

DEVICE_TOKENS = _struct(
    ("id", LongType()),
    ("user_id", LongType()),
    ("token", StringType()),
    ("platform", StringType()),
    ("created_at", TimestampType()),
)

HEALTH_PROFILES = _struct(
    ("id", LongType()),
    ("user_id", LongType()),
    ("qualification_status", StringType()),
    ("bmi", DoubleType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("deleted_at", TimestampType()),
)

PRODUCT_EVENTS = _struct(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event", StringType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("properties", MapType(StringType(), StringType(), True)),
)

FORM_ANSWER = _struct(
    ("field", _struct(("ref", StringType()))),
    ("type", StringType()),
    ("boolean", BooleanType()),
    ("choice", _struct(("label", StringType()))),
    ("choices", _struct(("labels", ArrayType(StringType(), True)))),
    ("number", DoubleType()),
    ("text", StringType()),
)

FORM_VARIABLE = _struct(
    ("key", StringType()),
    ("type", StringType()),
    ("text", StringType()),
    ("number", DoubleType()),
)

FORM_RESPONSES = _struct(
    ("form_id", StringType()),
    ("token", StringType()),
    ("submitted_at", StringType()),
    ("landed_at", TimestampType()),
    ("answers", ArrayType(FORM_ANSWER, True)),
    ("variables", ArrayType(FORM_VARIABLE, True)),
)

FORM_VISITS = _struct(
    ("capture_id", LongType()),
    ("form_id", StringType()),
    ("platform", StringType()),
    ("unique_visits", LongType()),
    ("captured_at", TimestampType()),
)

CAMPAIGN_CATALOG = _struct(
    ("position", IntegerType()),
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("channel", StringType()),
)

CAMPAIGN_SERIES = _struct(
    ("export_id", LongType()),
    ("campaign_id", LongType()),
    ("end_day", DateType()),
    ("period", StringType()),
    ("steps", IntegerType()),
    ("fetched_at", TimestampType()),
    ("series", MapType(StringType(), ArrayType(LongType(), True), True)),
)

DASHBOARD_SNAPSHOT = _struct(
    ("snapshot_id", LongType()),
    ("refreshed_at", TimestampType()),
    ("block", StringType()),
    ("metric", StringType()),
    ("arm", StringType()),
    ("day", DateType()),
    ("value", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "meetings": MEETINGS,
    "prescriptions": PRESCRIPTIONS,
    "device_tokens": DEVICE_TOKENS,
    "health_profiles": HEALTH_PROFILES,
    "product_events": PRODUCT_EVENTS,
    "form_responses": FORM_RESPONSES,
    "form_visits": FORM_VISITS,
    "campaign_catalog": CAMPAIGN_CATALOG,
    "campaign_series": CAMPAIGN_SERIES,
    "dashboard_snapshot": DASHBOARD_SNAPSHOT,
}

BUSINESS_TABLES = (
    "users",
    "subscriptions",
    "meetings",
    "prescriptions",
    "device_tokens",
    "health_profiles",
)
