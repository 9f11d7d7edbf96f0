"""launchlens: launch and funnel analytics for an onboarding flow, built on Spark.

The package turns raw business, event, form and campaign tables into the numbers
a launch dashboard shows: trial cohorts and their lifecycle, funnel stage counts,
gap-free daily trends, event segmentation, eligibility breakdowns and campaign
totals.  A guarded refresh merges fresh numbers into the last published snapshot,
holding a value when its source looks broken, and publishes a new version.

Every analysis is a function from DataFrames to a DataFrame, built from Spark's
own functions so Catalyst can prune, push down and plan it.
"""

from launchlens.config import DashboardConfig

__all__ = ["DashboardConfig"]
