"""Trial-cohort membership, consult status and lifecycle buckets on hand-built accounts.

Emails below are made up for the test.
"""

from __future__ import annotations

from launchlens.config import DashboardConfig
from launchlens.plans import cohort
from launchlens.plans.population import meeting_flags, meeting_status
from tests.build import at, table

CFG = DashboardConfig()
FLOW = CFG.flow


def user(i, email, flow=FLOW, kind="patient", created="2026-07-01"):
    return {"id": i, "email": email, "landing_source": flow, "type": kind, "created_at": at(created),
            "updated_at": at(created)}


def trial(i, user_id, created, active=True, trial_end=True):
    return {"id": i, "user_id": user_id, "active": active, "created_at": at(created),
            "trial_end_at": at("2026-12-01") if trial_end else None}


def meeting(i, email, state="scheduled", time="2026-09-01", no_show=None, created="2026-08-01"):
    return {"id": i, "user_email": email, "state": state, "time": at(time) if time else None,
            "user_no_show_at": at(no_show) if no_show else None, "created_at": at(created), "duration_min": 30}


def members(spark, users, subs, meetings):
    df = cohort.trial_cohort_members(table(spark, "users", users), table(spark, "subscriptions", subs),
                                     table(spark, "meetings", meetings), CFG)
    return {r.email_key: r for r in df.collect()}


def test_membership_filters(spark):
    users = [
        user(1, "a@mail.example"),
        user(2, "QA1@QA-TEAM.EXAMPLE"),
        user(3, None),
        user(4, "b@mail.example", flow="NEW_ONBOARDING_FLOW"),
        user(5, "c@mail.example", kind="staff"),
        user(6, "d@qa-team.example "),
    ]
    subs = [trial(10 + i, i, "2026-08-01") for i in range(1, 7)]
    subs.append(trial(20, 1, "2026-07-19"))
    got = members(spark, users, subs, [])
    assert set(got) == {"a@mail.example", "d@qa-team.example "}
    assert got["a@mail.example"].subscription_id == 11


def test_newest_trial_per_email_across_ids_and_tie_break(spark):
    users = [user(1, "Same@mail.example"), user(2, "same@MAIL.example")]
    subs = [trial(10, 1, "2026-08-01", active=True), trial(11, 2, "2026-08-05", active=False),
            trial(12, 1, "2026-08-05", active=True, trial_end=False)]
    got = members(spark, users, subs, [])
    assert list(got) == ["same@mail.example"]
    assert (got["same@mail.example"].subscription_id, got["same@mail.example"].active) == (11, False)
    tie = [trial(30, 1, "2026-08-01"), trial(31, 1, "2026-08-01")]
    assert members(spark, users[:1], tie, [])["same@mail.example"].subscription_id == 31


def test_meeting_exactly_at_as_of_is_upcoming(spark):
    rows = [meeting(1, "X@mail.example", time=None), meeting(2, "x@mail.example")]
    rows[0]["time"] = CFG.as_of
    status = {r.id: r for r in meeting_status(table(spark, "meetings", rows), CFG).collect()}
    assert (status[1].attended, status[1].upcoming) == (False, True)
    assert (status[2].attended, status[2].upcoming, status[2].email_key) == (True, False, "x@mail.example")


def test_other_spellings_and_nulls_are_neither_attended_nor_upcoming(spark):
    rows = [meeting(1, "a@mail.example", state="Scheduled"), meeting(2, "a@mail.example", state=None),
            meeting(3, "a@mail.example", time=None), meeting(4, None)]
    flags = meeting_flags(table(spark, "meetings", rows), CFG).collect()
    assert [(f.email_key, f.seen, f.upcoming, f.no_show, f.meetings) for f in flags] == [
        ("a@mail.example", False, False, False, 3)]


def test_lifecycle_buckets_and_stuck_reasons(spark):
    users = [user(i, f"u{i}@mail.example") for i in range(1, 8)]
    subs = [
        trial(11, 1, "2026-08-01", active=False),
        trial(12, 2, "2026-08-01", active=False),
        trial(13, 3, "2026-08-01", active=True),
        trial(14, 4, "2026-08-01", active=True),
        trial(15, 5, "2026-08-01", active=True),
        trial(16, 6, "2026-08-01", active=None),
        trial(17, 7, "2026-08-01", active=True),
    ]
    meetings = [
        meeting(1, "u1@mail.example"),
        meeting(2, "u2@mail.example", time="2026-11-05"),
        meeting(3, "u3@mail.example", no_show="2026-09-01"),
        meeting(5, "u5@mail.example", state="canceled"),
        meeting(7, "U7@mail.example", time="2026-11-05"),
    ]
    got = members(spark, users, subs, meetings)
    assert {k: v.bucket for k, v in got.items()} == {
        "u1@mail.example": "seen", "u2@mail.example": "gone", "u3@mail.example": "stuck",
        "u4@mail.example": "stuck", "u5@mail.example": "stuck", "u6@mail.example": "stuck",
        "u7@mail.example": "scheduled"}
    tree = cohort.trial_cohort(table(spark, "users", users), table(spark, "subscriptions", subs),
                               table(spark, "meetings", meetings), CFG).first().asDict()
    assert tree == {"trials": 7, "seen": 1, "scheduled": 1, "stuck": 4, "gone": 1, "unsub": 2,
                    "unsub_after_dr": 1, "st_noshow": 1, "st_never": 2, "st_cancel": 1}


def test_old_account_with_new_trial_is_a_member(spark):
    users = [user(1, "old@mail.example", created="2026-06-02")]
    got = members(spark, users, [trial(10, 1, "2026-08-01")], [])
    assert list(got) == ["old@mail.example"]


def test_outcome_split_verdicts_and_null_active(spark):
    users = [user(i, f"u{i}@mail.example") for i in range(1, 5)]
    subs = [trial(11, 1, "2026-08-01", active=True), trial(12, 2, "2026-08-01", active=False),
            trial(13, 3, "2026-08-01", active=None), trial(14, 4, "2026-08-01", active=True)]
    meetings = [meeting(i, f"u{i}@mail.example") for i in range(1, 5)]
    profiles = [
        {"id": 1, "user_id": 1, "qualification_status": "qualified", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-02")},
        {"id": 2, "user_id": 1, "qualification_status": "unqualified", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-03"), "deleted_at": at("2026-08-04")},
        {"id": 3, "user_id": 2, "qualification_status": "unqualified", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-02")},
        {"id": 4, "user_id": 3, "qualification_status": "qualified", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-02")},
        {"id": 5, "user_id": 4, "qualification_status": "pending", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-02")},
        {"id": 6, "user_id": 4, "qualification_status": "qualified", "created_at": at("2026-08-01"),
         "updated_at": at("2026-08-02")},
    ]
    args = (table(spark, "users", users), table(spark, "subscriptions", subs),
            table(spark, "meetings", meetings), table(spark, "health_profiles", profiles), CFG)
    split = cohort.outcome_split(*args).first().asDict()
    assert split == {"reached": 4, "qualified": 2, "disqualified": 1, "sub_qual": 2, "sub_disq": 0,
                     "sub_none": 0, "unsub_qual": 0, "unsub_disq": 1, "unsub_none": 0}
    verdicts = {r.user_id: r.verdict for r in cohort.doctor_verdicts(*args).collect()}
    assert verdicts == {1: "qual", 2: "disq", 3: "qual", 4: "qual"}


def test_no_outcome_row_when_nobody_is_reached(spark):
    users = [user(1, "u1@mail.example")]
    args = (table(spark, "users", users), table(spark, "subscriptions", [trial(11, 1, "2026-08-01")]),
            table(spark, "meetings", [meeting(1, "u1@mail.example", state="canceled")]),
            table(spark, "health_profiles", []), CFG)
    assert cohort.outcome_split(*args).count() == 0


def test_time_to_consult_quantiles_against_exact_ranks(spark):
    users = [user(i, f"u{i}@mail.example") for i in range(1, 41)]
    subs = [trial(100 + i, i, "2026-08-01") for i in range(1, 41)]
    meetings = []
    for i in range(1, 41):
        meetings.append(meeting(i, f"u{i}@mail.example", time="2026-08-01"))
        meetings[-1]["time"] = at("2026-08-01", 12).replace(hour=12) + __import__("datetime").timedelta(hours=i)
        meetings.append(meeting(100 + i, f"u{i}@mail.example", time="2026-09-20"))
    out = cohort.time_to_consult_quantiles(table(spark, "users", users), table(spark, "subscriptions", subs),
                                           table(spark, "meetings", meetings), CFG).first()
    assert out.members == 40
    assert out.p50_hours == 20.0 and out.p90_hours == 36.0


def test_no_show_rate_counts_due_consults_of_members(spark):
    users = [user(1, "u1@mail.example"), user(2, "u2@mail.example"), user(3, "x@mail.example", kind="staff")]
    subs = [trial(11, 1, "2026-08-01"), trial(12, 2, "2026-08-01"), trial(13, 3, "2026-08-01")]
    meetings = [
        meeting(1, "U1@mail.example"),
        meeting(2, "u1@mail.example", no_show="2026-09-01"),
        meeting(3, "u1@mail.example", state="canceled", no_show="2026-09-02"),
        meeting(4, "u1@mail.example", state="canceled"),
        meeting(5, "u2@mail.example", time="2026-11-05"),
        meeting(6, "x@mail.example", no_show="2026-09-01"),
    ]
    out = cohort.no_show_rate(table(spark, "users", users), table(spark, "subscriptions", subs),
                              table(spark, "meetings", meetings), CFG).first().asDict()
    assert out == {"members": 1, "due": 3, "missed": 2, "attended": 1, "pct": 66.7}
