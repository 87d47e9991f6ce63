"""What outlives an application, and what a change of the input must not leave behind."""

import json
import os
import subprocess
import sys

import pyarrow.parquet as pq

DEDUPE = """
import json
import sys

from pmcast.session import build_session
from pmcast.streaming.common import read_batches, stream_folder
from pmcast.streaming.requests import STORED_SCHEMA, stream_request_dedupe

data, shared = sys.argv[1:]
spark = build_session("local[2]", **{"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "2"})
rows = stream_request_dedupe(spark, data)
stored = read_batches(spark, stream_folder(spark, "request_dedupe", data) + "/requests", STORED_SCHEMA)
batches = sorted([r.batch_id, r["count"]] for r in stored.groupBy("batch_id").count().collect())
print("FOUND", json.dumps([rows.count(), rows.select("request_id").distinct().count(), batches]))
"""


def _dedupe_in_new_process(data, shared):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    out = subprocess.run(
        [sys.executable, "-c", DEDUPE, data, shared], env=env, capture_output=True, text=True, timeout=300, check=True
    )
    found = next(line for line in out.stdout.splitlines() if line.startswith("FOUND"))
    return json.loads(found.removeprefix("FOUND "))


def test_stream_over_a_folder_table_goes_on_in_a_new_application(small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "score_requests.parquet"))
    folder = tmp_path / "data" / "score_requests.parquet"
    folder.mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    first = _dedupe_in_new_process(str(tmp_path / "data"), str(tmp_path / "shared"))
    assert first[0] == first[1] == len(set(table.slice(0, half)["request_id"].to_pylist()))
    pq.write_table(table.slice(half), folder / "part-1.parquet")
    second = _dedupe_in_new_process(str(tmp_path / "data"), str(tmp_path / "shared"))
    assert second[0] == second[1] == len(set(table["request_id"].to_pylist()))
    assert second[2][: len(first[2])] == first[2] and len(second[2]) == len(first[2]) + 1
