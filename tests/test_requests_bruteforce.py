"""Request decoding and judging compared with a plain-Python decoder over the whole log."""

import json
import math
import os

import pyarrow.parquet as pq

from pmcast.config import FEATURES_15M
from pmcast.plans.requests import parsed_requests
from pmcast.sources.requests import explode_records

N = len(FEATURES_15M)


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _csv_value(text):
    t = text.strip()
    if t == "":
        return None, False
    try:
        v = float(t)
    except ValueError:
        return None, True
    return (None if math.isnan(v) else v), False


def plain_decode(content_type, body):
    """(format, reason, missing, records) with records as (pos, n_fields, values)."""
    if content_type == "text/csv":
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
        lines = [ln for ln in lines if ln.strip() != ""]
        if not lines:
            return "csv", "malformed", [], []
        recs, bad = [], False
        for pos, ln in enumerate(lines):
            fields = ln.split(",")
            parsed = [_csv_value(f) for f in fields]
            bad |= any(b for _, b in parsed)
            vals = [parsed[i][0] if i < len(parsed) else None for i in range(N)]
            recs.append((pos, len(fields), vals))
        if any(r[1] != N for r in recs):
            return "csv", "field_count", [], recs
        return "csv", ("bad_type" if bad else None), [], recs
    try:
        obj = json.loads(body)
    except ValueError:
        return "json", "malformed", [], []
    if isinstance(obj, dict):
        items, kind = [obj], "objects"
    elif isinstance(obj, list) and all(isinstance(e, dict) for e in obj):
        items, kind = obj, "objects"
    elif isinstance(obj, list) and all(isinstance(e, list) for e in obj):
        items, kind = obj, "arrays"
    else:
        return "json", "malformed", [], []
    recs, bad = [], False
    for pos, e in enumerate(items):
        if kind == "objects":
            vals = [float(e[f]) if f in e and _num(e[f]) else None for f in FEATURES_15M]
            bad |= any(f in e and e[f] is not None and not _num(e[f]) for f in FEATURES_15M)
            recs.append((pos, None, vals))
        else:
            vals = [float(e[i]) if i < len(e) and _num(e[i]) else None for i in range(N)]
            bad |= any(x is not None and not _num(x) for x in e)
            recs.append((pos, len(e), vals))
    if kind == "arrays" and any(r[1] != N for r in recs):
        return "json", "field_count", [], recs
    if kind == "objects":
        missing = [f for f in FEATURES_15M if not any(f in e for e in items)]
        if missing:
            return "json", "missing_feature", missing, recs
    return "json", ("bad_type" if bad else None), [], recs


def test_whole_log_matches_plain_decoder(spark, mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "score_requests.parquet")).to_pylist()
    first = {}
    for row in sorted(table, key=lambda r: (r["request_id"], r["received_at"])):
        first.setdefault(row["request_id"], row)
    expected = {rid: plain_decode(r["content_type"], r["body"]) for rid, r in first.items()}

    judged = parsed_requests(spark, mid_dir)
    got = {r.request_id: r for r in judged.collect()}
    records = {}
    for r in explode_records(judged, FEATURES_15M).collect():
        records.setdefault(r.request_id, []).append((r.pos, r.n_fields, [r[f] for f in FEATURES_15M]))
    assert set(got) == set(expected)
    for rid, (fmt, reason, missing, recs) in expected.items():
        g = got[rid]
        assert (g.format, g.reason, list(g.missing)) == (fmt, reason, missing), (rid, first[rid]["body"][:200])
        assert sorted(records.get(rid, [])) == recs, rid
