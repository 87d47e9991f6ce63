"""Decoding and judging of scoring requests against a two-feature contract."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pmcast.operators.responses import encode_responses
from pmcast.sources import requests as req

FEATURES = ["a", "b"]

# Request bodies made up for the test, covering every shape and fault.
BODIES = [
    (1, "application/json", '{"b":2,"a":1,"z":"x"}'),
    (2, "application/json", '[{"a":1,"b":2},{"a":3,"b":4}]'),
    (3, "application/json", '[{"a":1},{"b":2}]'),
    (4, "application/json", '{"a":null,"b":2}'),
    (5, "application/json", '{"a":1}'),
    (6, "application/json", "[]"),
    (7, "application/json", "oops"),
    (8, "text/plain", '{"a":1,"b":2}'),
    (9, "application/json", "[[1,2],[3,4]]"),
    (10, "text/csv", "1,2\n3,4"),
    (11, "text/csv", "1,2,3"),
    (12, None, '{"a":"1","b":2}'),
    (13, "text/csv", "1,2\r\n\r\n3,4\r\n"),
    (14, "TEXT/CSV", "1,2"),
    (15, "application/json", "null"),
    (16, "application/json", '[[1,2],{"a":1}]'),
    (17, "application/json", "[[1,2],[3]]"),
    (18, "text/csv", "1,\n,2"),
]

EXPECTED = {
    1: ("json", True, None, [], [(0, None, 1.0, 2.0)]),
    2: ("json", True, None, [], [(0, None, 1.0, 2.0), (1, None, 3.0, 4.0)]),
    3: ("json", True, None, [], [(0, None, 1.0, None), (1, None, None, 2.0)]),
    4: ("json", True, None, [], [(0, None, None, 2.0)]),
    5: ("json", False, "missing_feature", ["b"], [(0, None, 1.0, None)]),
    6: ("json", False, "missing_feature", ["a", "b"], []),
    7: ("json", False, "malformed", [], []),
    8: ("json", True, None, [], [(0, None, 1.0, 2.0)]),
    9: ("json", True, None, [], [(0, 2, 1.0, 2.0), (1, 2, 3.0, 4.0)]),
    10: ("csv", True, None, [], [(0, 2, 1.0, 2.0), (1, 2, 3.0, 4.0)]),
    11: ("csv", False, "field_count", [], [(0, 3, 1.0, 2.0)]),
    12: ("json", False, "bad_type", [], [(0, None, None, 2.0)]),
    13: ("csv", True, None, [], [(0, 2, 1.0, 2.0), (1, 2, 3.0, 4.0)]),
    14: ("json", False, "malformed", [], []),
    15: ("json", False, "malformed", [], []),
    16: ("json", False, "malformed", [], []),
    17: ("json", False, "field_count", [], [(0, 2, 1.0, 2.0), (1, 1, 3.0, None)]),
    18: ("csv", True, None, [], [(0, 2, 1.0, None), (1, 2, None, 2.0)]),
}


@pytest.fixture()
def log(spark):
    rows = [(i, datetime(2024, 1, 1), ct, body) for i, ct, body in BODIES]
    # Each request logged twice, as re-deliveries are.
    return spark.createDataFrame(rows + rows, "request_id long, received_at timestamp, content_type string, body string")


def test_judging_and_records(spark, log):
    parsed = req.judge_requests(req.parse_requests(req.distinct_requests(log), FEATURES), FEATURES)
    judged = {r.request_id: r for r in parsed.collect()}
    records = {}
    for r in req.explode_records(parsed, FEATURES).collect():
        records.setdefault(r.request_id, []).append((r.pos, r.n_fields, r.a, r.b))
    assert set(judged) == set(EXPECTED)
    for rid, (fmt, accepted, reason, missing, recs) in EXPECTED.items():
        j = judged[rid]
        assert (j.format, j.accepted, j.reason, list(j.missing)) == (fmt, accepted, reason, missing), rid
        assert sorted(records.get(rid, [])) == recs, rid


def test_decode_requests_once_per_request(spark, log):
    out = req.decode_requests(log, FEATURES)
    assert out.count() == sum(len(v[4]) for v in EXPECTED.values())
    assert out.select("request_id", "pos").distinct().count() == out.count()


def test_encode_responses_in_input_order(spark, log):
    parsed = req.judge_requests(req.parse_requests(req.distinct_requests(log), FEATURES), FEATURES)
    records = req.explode_records(parsed.where("accepted"), FEATURES).withColumn("y_pred", F.col("a"))
    out = {r.request_id: r for r in encode_responses(records).collect()}
    import json

    assert json.loads(out[2].response) == {"predictions": [1.0, 3.0]}
    assert json.loads(out[3].response) == {"predictions": [1.0, None]}
    assert out[2].n_predictions == 2
    assert 5 not in out


def test_bodies_must_be_one_whole_value(spark):
    # Bodies made up for the test: each is well-formed up to a point.
    bodies = {
        1: ('{"a": 1, "b": 2}', "application/json", 1),
        2: ('{"a": 1, "b": 2} trailing', "application/json", 0),
        3: ('{"a": 1, "b": 2}]', "application/json", 0),
        4: ('{"a": 1, "b": 2}, {"a": 1, "b": 2}', "application/json", 0),
        5: ("1,2\n\t\n3,4", "text/csv", 2),
        6: ("", "application/json", 0),
    }
    rows = [(i, kind, body) for i, (body, kind, _) in bodies.items()]
    parsed = req.parse_requests(spark.createDataFrame(rows, "request_id long, content_type string, body string"), ["a", "b"])
    assert {r["request_id"]: len(r["records"]) for r in parsed.collect()} == {i: n for i, (_, _, n) in bodies.items()}


def test_csv_takes_decimal_numbers_only(spark):
    rows = [(1, "text/csv", "1d,0x1p3"), (2, "text/csv", "1.5e2,-.5")]
    parsed = req.parse_requests(spark.createDataFrame(rows, "request_id long, content_type string, body string"), ["a", "b"])
    found = {r["request_id"]: r["records"][0] for r in parsed.collect()}
    assert found[1]["values"] == [None, None] and found[1]["bad"]
    assert found[2]["values"] == [150.0, -0.5] and not found[2]["bad"]
