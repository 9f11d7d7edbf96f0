"""Column helpers.

Each helper returns a `Column` made of Spark's own functions, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Labels of the contraindication question that mean "none" (Spanish, both genders).
NO_CONTRAINDICATION_LABELS = ("Ninguno", "Ninguna")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(email: ColumnOrName) -> Column:
    """The case-folded email that links accounts and meetings; not trimmed."""
    return F.lower(_col(email))


def outside_domain(email: ColumnOrName, domain: str) -> Column:
    """True when the lower-cased email does not end with `domain`; null email gives null."""
    return ~F.lower(_col(email)).endswith(domain.lower())


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Signed hours from `earlier` to `later`, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def ts_lit(value: dt.datetime) -> Column:
    """An instant literal."""
    return F.lit(value).cast("timestamp")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """One-decimal percentage, half-to-even; a zero denominator counts as 1.

    numerator / denominator * 1000 is rounded to an integer with ties to even,
    then divided by 10, so 1 of 16 is 6.2 and 3 of 0 is 300.0.
    """
    d = _col(denominator)
    safe = F.when(d == 0, F.lit(1)).otherwise(d)
    return F.bround(_col(numerator).cast("double") / safe * 1000, 0) / 10


def first_match(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """The label of the first rule whose condition is true, else `default`.

    A null condition does not match, as in a SQL CASE.
    """
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def last_item(items: ColumnOrName, matches: Callable[[Column], Column]) -> Column:
    """The last element of an array that satisfies `matches`, or null."""
    return F.try_element_at(F.filter(_col(items), matches), F.lit(-1))


def any_real_label(labels: ColumnOrName, none_labels: Iterable[str] = NO_CONTRAINDICATION_LABELS) -> Column:
    """True when some label contains none of `none_labels` (case-sensitive).

    A null label counts as real; an empty or null list gives false.
    """
    none_labels = tuple(none_labels)

    def real(label: Column) -> Column:
        cond = None
        for word in none_labels:
            c = ~label.contains(word)
            cond = c if cond is None else cond & c
        return F.coalesce(cond, F.lit(True))

    return F.coalesce(F.exists(_col(labels), real), F.lit(False))


def floored_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a - b, never below zero; null when either is null (`greatest` alone would skip the null)."""
    diff = _col(a) - _col(b)
    return F.when(diff.isNotNull(), F.greatest(diff, F.lit(0)))


def array_total(values: ColumnOrName) -> Column:
    """Sum of a long array, skipping null elements; a null array gives 0."""
    arr = F.filter(_col(values), lambda x: x.isNotNull())
    return F.coalesce(F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x), F.lit(0).cast("long"))


def estimated_distinct(column: str | Column, precision: int = 14) -> Column:
    """Aggregate: distinct values from a sketch of 2^precision registers; at 14, at most 16 KB and a standard error under 1 %."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(precision)))
