import json
import re

import pytest
from pyspark.sql import functions as F

from storecast.operators import validation

FIELDS = ["store", "date", "weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi", "unemployment"]


def _whole(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**31 <= v < 2**31
    if isinstance(v, float):
        return v == int(v) and -2**31 <= v < 2**31
    if isinstance(v, str):
        return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -2**31 <= int(v) < 2**31
    return False


def _number(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v))
    return False


def brute_force_accept(body):
    if body is None:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    if not isinstance(doc, dict) or not isinstance(doc.get("records"), list):
        return False
    for rec in doc["records"]:
        if not isinstance(rec, dict):
            return False
        for f in FIELDS:
            v = rec.get(f)
            if v is None:
                return False
            if f in ("store", "holiday_flag") and not _whole(v):
                return False
            if f == "date" and not isinstance(v, str):
                return False
            if f not in ("store", "holiday_flag", "date") and not _number(v):
                return False
    return True


# Upload bodies made up for the test.
CASES = [
    ('{"records": []}', True),
    ('{"records": [{"store": 1, "date": "x", "weekly_sales": 1, "holiday_flag": 0, "temperature": 1,'
     ' "fuel_price": 1, "cpi": 1, "unemployment": 1}]}', True),
    ('{"records": [{"store": "12", "date": "2021-01-01", "weekly_sales": "5.5", "holiday_flag": 1.0,'
     ' "temperature": 1, "fuel_price": 1, "cpi": 1, "unemployment": 1, "note": "extra"}]}', True),
    ('{"records": [{"store": 1, "date": "x", "weekly_sales": 1, "holiday_flag": 0.5, "temperature": 1,'
     ' "fuel_price": 1, "cpi": 1, "unemployment": 1}]}', False),
    ('{"records": [{"store": 1, "date": 20210101, "weekly_sales": 1, "holiday_flag": 0, "temperature": 1,'
     ' "fuel_price": 1, "cpi": 1, "unemployment": 1}]}', False),
    ('{"records": [{"store": 1, "date": "x", "weekly_sales": 1, "holiday_flag": 0, "temperature": "54.2F",'
     ' "fuel_price": 1, "cpi": 1, "unemployment": 1}]}', False),
    ('{"records": [{"store": 1, "date": "x", "weekly_sales": null, "holiday_flag": 0, "temperature": 1,'
     ' "fuel_price": 1, "cpi": 1, "unemployment": 1}]}', False),
    ('{"records": [{"date": "x"}]}', False),
    ('{"data": [{"store": 1}]}', False),
    ('{"records": [1, 2', False),
    (None, False),
    ('[1, 2]', False),
]


def test_each_field_of_a_record_is_looked_up_once():
    problems = str(validation.record_problems(F.col("e")))
    assert all(problems.count(f"$.{name}") == 1 for name in validation.RECORD_FIELDS)


def test_reasons_name_what_is_wrong(spark):
    # Bodies made up for the test, most of them broken on purpose.
    good = '{"store": 1, "date": "x", "weekly_sales": 1, "holiday_flag": 0, "temperature": 1, "fuel_price": 1, "cpi": 1, "unemployment": 1}'
    cases = [(None, "null body"), ("[1", "malformed JSON"), ("[1]", "body is not a JSON object"), ("null", "body is not a JSON object"),
             ('{"records": 5}', "no records array"), (f'{{"records": [{good}, 7]}}', "record 1: bad not an object"),
             (f'{{"records": [{good.replace("1}", "null}")}]}}', "record 0: bad unemployment"),
             (f'{{"records": [{good}]}}', None)]
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(cases)], "request_id long, body string")
    got = validation.check_sales_requests(rows).orderBy("request_id").collect()
    assert [r.reason for r in got] == [reason for _, reason in cases]
