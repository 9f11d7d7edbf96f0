"""Lead-form flattening and eligibility rules on hand-built responses (made up for the test)."""

from __future__ import annotations

import datetime as dt

from launchlens.config import DashboardConfig
from launchlens.plans import forms
from tests.build import at, table

CFG = DashboardConfig()


def ans(ref, kind, **value):
    item = {"field": {"ref": ref}, "type": kind, "boolean": None, "choice": None, "choices": None,
            "number": None, "text": None}
    item.update(value)
    return item


def var(key, kind, text=None, number=None):
    return {"key": key, "type": kind, "text": text, "number": number}


def response(token, answers=(), variables=(), submitted="2026-08-01T10:00:00Z", form=CFG.form_id):
    return {"form_id": form, "token": token, "submitted_at": submitted, "landed_at": at("2026-08-02"),
            "answers": [_a(a) for a in answers], "variables": [_v(v) for v in variables]}


def _a(a):
    return ((a["field"]["ref"],), a["type"], a["boolean"],
            None if a["choice"] is None else (a["choice"]["label"],),
            None if a["choices"] is None else (a["choices"]["labels"],), a["number"], a["text"])


def _v(v):
    return (v["key"], v["type"], v["text"], v["number"])


def classify(spark, rows):
    df = forms.classify_responses(table(spark, "form_responses", rows), CFG)
    return {r.token: r.bucket for r in df.collect()}


def test_rule_order(spark):
    no = var("qualified", "text", text="no")
    rows = [
        response("t1", [ans("legal_age", "boolean", boolean=False)], [var("qualified", "text", text="yes")]),
        response("t2", [ans("legal_age", "boolean", boolean=False), ans("pregnancy_breastfeeding", "boolean",
                                                                        boolean=True)], [no]),
        response("t3", [ans("abs_contraindications", "choices", choices={"labels": ["Ninguno", "Diabetes"]}),
                        ans("pregnancy_breastfeeding", "boolean", boolean=True)], [no]),
        response("t4", [ans("pregnancy_breastfeeding", "boolean", boolean=True)], [no, var("bmi", "number", number=20.0)]),
        response("t5", [], [no, var("bmi", "number", number=26.9)]),
        response("t6", [], [no, var("bmi", "number", number=27.0)]),
        response("t7", [], [no, var("bmi", "number", number=30.0)]),
        response("t8", [], [no, var("bmi", "text", text="25")]),
        response("t9", [], [var("qualified", "text", text="Yes")]),
        response("t10", [ans("legal_age", "text", text="false")], [no]),
    ]
    assert classify(spark, rows) == {
        "t1": "eligible", "t2": "under18", "t3": "contra", "t4": "pregnant", "t5": "bmi_lt27",
        "t6": "bmi_2729", "t7": "other", "t8": "other", "t9": "other", "t10": "other"}


def test_repeated_ref_last_wins_and_single_choice_is_a_list(spark):
    no = var("qualified", "text", text="no")
    rows = [
        response("a", [ans("legal_age", "boolean", boolean=False), ans("legal_age", "boolean", boolean=True)], [no]),
        response("b", [ans("abs_contraindications", "choice", choice={"label": "Asma"})], [no]),
        response("c", [ans("abs_contraindications", "choice", choice={"label": "Ninguna"})], [no]),
        response("d", [ans("abs_contraindications", "choices", choices={"labels": []})], [no]),
        response("e", [ans("abs_contraindications", "choices", choices={"labels": [None]})], [no]),
        response("f", [], [var("qualified", "text", text="yes"), var("qualified", "text", text="no")]),
    ]
    assert classify(spark, rows) == {"a": "other", "b": "contra", "c": "other", "d": "other",
                                     "e": "contra", "f": "other"}


def test_launch_filter_copies_and_undated_responses(spark):
    yes = var("qualified", "text", text="yes")
    rows = [
        response("a", [], [yes], submitted="2026-07-19T23:59:59Z"),
        response("b", [], [yes], submitted="2026-07-20T00:00:00.000Z"),
        response("b", [], [yes], submitted="2026-07-20T00:00:00.000Z"),
        response("c", [], [yes], submitted=None),
        response("d", [], [yes], submitted=""),
        response("e", [], [yes], submitted="2026-08-03T01:00:00+00:00"),
        response("f", [], [yes], submitted="garbled"),
        response("g", [], [yes], submitted="2026-08-03T01:00:00Z", form="other"),
    ]
    responses = table(spark, "form_responses", rows)
    visits = table(spark, "form_visits", [
        {"capture_id": 1, "form_id": CFG.form_id, "platform": "web", "unique_visits": 5, "captured_at": at("2026-08-01")},
        {"capture_id": 2, "form_id": CFG.form_id, "platform": "web", "unique_visits": 9, "captured_at": at("2026-09-01")},
        {"capture_id": 3, "form_id": CFG.form_id, "platform": None, "unique_visits": None, "captured_at": at("2026-09-01")},
        {"capture_id": 4, "form_id": CFG.form_id, "platform": "ios", "unique_visits": 100, "captured_at": at("2026-11-02")},
    ])
    report = forms.eligibility_report(responses, visits, CFG).first().asDict()
    assert report["opened"] == 9 and report["completed"] == 4 and report["eligible"] == 4
    daily = {r.day: (r.completed, r.eligible) for r in forms.eligibility_daily(responses, CFG).collect()}
    assert daily == {dt.date(2026, 7, 20): (1, 1), dt.date(2026, 8, 3): (1, 1)}
    landed = {r.token: r.submitted_at for r in forms.landed_responses(responses).collect()}
    assert landed["f"] is None and landed["c"] is None and len(landed) == 7


def test_report_of_a_form_without_responses_is_zeros(spark):
    responses = table(spark, "form_responses", [response("x", form="other")])
    visits = table(spark, "form_visits", [])
    row = forms.eligibility_report(responses, visits, CFG).collect()
    assert len(row) == 1 and set(row[0].asDict().values()) == {0}
