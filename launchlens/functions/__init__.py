"""Column expressions shared by every analysis; all are built-in Spark functions."""

from launchlens.functions.columns import (
    any_real_label,
    email_key,
    first_match,
    last_item,
    percent,
    utc_date,
    week_start,
)

__all__ = [
    "any_real_label",
    "email_key",
    "first_match",
    "last_item",
    "percent",
    "utc_date",
    "week_start",
]
