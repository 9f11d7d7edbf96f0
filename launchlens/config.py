"""Parameters of a dashboard refresh.

Nothing in the package reads the wall clock: the refresh instant, the launch
instant and every literal that names a flow, a form or an event are fields here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc

# The six onboarding steps tracked by the event service, as (step, event name).
ONBOARDING_STEPS = (
    ("reg_started", "web registration started"),
    ("reg_completed", "web registration completed"),
    ("otp_sent", "web otp sent"),
    ("otp_verified", "web otp verified"),
    ("name_started", "name collection on web started"),
    ("name_completed", "name collection on web completed"),
)

# Both spellings of the lead-form page view; the event was renamed mid-launch.
LEAD_FORM_VIEW_EVENTS = ("Lead form page view", "lead form page view")

# The marketing-site page view; it carries no landing_source property.
SITE_VISIT_EVENT = "Landing view"

# Sent by the app each time it is opened.
APP_OPENED_EVENT = "App opened"


def _utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """An aware UTC datetime from a datetime, a date (its midnight) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class DashboardConfig:
    """What one refresh measures and when.

    launch:       first instant of the measured flow; cohorts start here.
    as_of:        the refresh instant; meetings before it are past, after it upcoming.
    flow:         landing_source value of the measured onboarding flow.
    user_type:    account type of the people measured.
    test_domain:  email suffix of internal test accounts, compared lower-cased.
    form_id:      the lead form whose responses decide eligibility.
    zone:         time zone whose calendar names the refresh day, on which all ranges end;
                  events and sign-ups are always counted by UTC days.
    """

    launch: dt.datetime = field(default_factory=lambda: _utc("2026-07-20T00:00:00Z"))
    as_of: dt.datetime = field(default_factory=lambda: _utc("2026-11-01T00:00:00Z"))
    flow: str = "new_onboarding_flow"
    user_type: str = "patient"
    test_domain: str = "@qa-team.example"
    form_id: str = "qz7Lm2Pa"
    steps: tuple[tuple[str, str], ...] = ONBOARDING_STEPS
    lead_form_views: tuple[str, ...] = LEAD_FORM_VIEW_EVENTS
    site_visit_event: str = SITE_VISIT_EVENT
    late_tolerance_days: int = 7
    zone: str = "UTC"

    def __post_init__(self) -> None:
        object.__setattr__(self, "launch", _utc(self.launch))
        object.__setattr__(self, "as_of", _utc(self.as_of))

    @property
    def launch_day(self) -> dt.date:
        return self.launch.date()

    @property
    def as_of_day(self) -> dt.date:
        return self.as_of.astimezone(ZoneInfo(self.zone)).date()

    @property
    def stamp(self) -> str:
        """The refresh instant as readers see it, like '1 Nov 2026 · 01:00 CET'."""
        local = self.as_of.astimezone(ZoneInfo(self.zone))
        return f"{local.day} {local:%b %Y · %H:%M %Z}"

    def at(self, as_of: dt.datetime | dt.date | str) -> "DashboardConfig":
        """The same refresh run at another instant."""
        return replace(self, as_of=_utc(as_of))
