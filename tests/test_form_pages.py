"""Raw pages of form responses: whole ones equal the table's rows, damaged ones are set aside.

All pages are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from launchlens.plans.forms import landed_responses
from launchlens.sources import pages
from launchlens.sources.tables import Tables
from tests.compare import spark_rows


def response(token: str, **fields) -> dict:
    answers = [{"field": {"ref": "legal_age"}, "type": "boolean", "boolean": True}]
    return {"token": token, "form_id": "f", "submitted_at": "2026-08-01T10:00:00Z", "landed_at": "2026-08-01T10:00:05.123456Z",
            "answers": answers, "variables": [{"key": "bmi", "type": "number", "number": 31.5}]} | fields


def test_a_damaged_response_does_not_cost_its_page(spark, tmp_path):
    lines = [json.dumps({"items": [response("a"), response("b", answers="damaged"), response("ñ", submitted_at=None)]}),
             json.dumps({"items": [response("a"), response("c", variables=[{"key": "bmi", "number": "much"}]), response(None), "text"]}),
             json.dumps({"items": []}), "", "<html>502</html>", json.dumps({"items": [{"token": "d"}, response("b")]})]
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text("\n".join(lines))
    found = pages.load_form_pages(spark, str(tmp_path / "pages"), str(tmp_path / "out"))
    good = {r.token: r for r in found.responses.collect()}
    assert set(good) == {"a", "b", "ñ", "d"}
    assert (good["a"].legal_age, good["a"].bmi, good["a"].landed_at.microsecond, good["ñ"].submitted_at, good["d"].form_id) == (True, 31.5, 123456, None, None)
    assert sorted((r.token or "", r.reason) for r in found.damaged.collect()) == [
        ("", "cannot read a value inside"), ("", "has no token"), ("", "page has no items"), ("b", "cannot read answers"), ("c", "cannot read a value inside")]
    assert tuple(found.counts.first()) == (5, 1, 5, 4)
    tokens = {r.token: r.damaged for r in pages.all_tokens(found).collect()}
    assert tokens == {"a": False, "b": False, "ñ": False, "d": False, "c": True}


def test_pages_and_the_table_give_equal_rows(spark, odd, tmp_path):
    """One page per file, with line breaks inside."""
    responses = Tables(spark, odd).form_responses.where("not exists(variables, v -> isnan(v.number) or abs(v.number) = double('inf'))")
    stamp = F.date_format("landed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    items = [json.loads(r[0]) for r in responses.withColumn("landed_at", stamp).select(F.to_json(F.struct("*"))).collect()]
    (tmp_path / "pages").mkdir()
    for k in range(0, len(items), 200):
        (tmp_path / "pages" / f"{k}.json").write_text(json.dumps({"items": items[k:k + 200]}, indent=1))
    found = pages.load_form_pages(spark, str(tmp_path / "pages"), str(tmp_path / "out"), one_per_file=True)
    assert found.damaged.isEmpty() and found.counts.first().good_responses == len(items)
    expected = landed_responses(responses)
    assert found.responses.columns == expected.columns
    assert spark_rows(found.responses) == spark_rows(expected)
