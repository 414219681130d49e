"""Jobs whose results SQL cannot state, checked against brute-force Python or laws."""

import glob
import math
import os
import uuid

import pyarrow.parquet as pq

from clickweave.functions.render import java_double
from clickweave.jobs import clicks as J
from clickweave.jobs import other as O
from tests.compare import diff


def _readings(data_dir):
    return pq.read_table(os.path.join(data_dir, "readings.parquet")).to_pylist()


def test_reading_renderings_match_python(spark, sf001):
    rows = _readings(sf001)
    lines = {r.seq: r.line for r in O.reading_text_render(spark, sf001).collect()}
    for r in rows:
        vl = r["value_list"]
        text = "null" if vl is None else "[" + ", ".join("null" if v is None else java_double(v) for v in vl) + "]"
        num = "null" if r["num"] is None else str(r["num"])
        assert lines[r["seq"]] == f"MyData{{keyId={r['key_id']}, timestamp={r['ts']}, num={num}, valueList= {text}}}"


def test_reading_hash_fields_and_final_hashes(spark, sf001):
    rows = sorted(_readings(sf001), key=lambda r: r["seq"])
    fields = {}
    for r in O.reading_hash_fields_job(spark, sf001).collect():
        fields.setdefault(r.seq, dict(r.fields))
    final = {}
    for r in rows:
        first = r["value_list"][0] if r["value_list"] else None
        want = {"timestamp": str(r["ts"])}
        if r["num"] is not None:
            want["num"] = str(r["num"])
        if first is not None:
            want["value_list"] = java_double(first)
        assert fields[r["seq"]] == want
        final.setdefault(str(r["ts"]), {}).update(want)
    got = {
        r.hash_key: {k: v for k, v in (("timestamp", r.timestamp), ("num", r.num), ("value_list", r.value_list)) if v is not None}
        for r in O.reading_kv_final(spark, sf001).collect()
    }
    assert got == final


def test_approximate_visitors_within_bounds(spark, sf001):
    exact = {(r.window_start, r.url): (r.uv, r.pv) for r in J.url_unique_visitors(spark, sf001).collect()}
    approx = {(r.window_start, r.url): (r.uv_est, r.pv) for r in J.url_unique_visitors_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, (uv, pv) in exact.items():
        est, apv = approx[key]
        assert apv == pv and 1 <= est <= pv
        assert abs(est - uv) <= (1 if uv < 20 else 0.05 * uv)


class MarkerResource:
    """Writes a file at setup and another at teardown, one pair per task."""

    def __init__(self, folder, task_index):
        self.folder, self.task = folder, task_index
        open(os.path.join(folder, f"setup-{task_index}-{uuid.uuid4().hex}"), "w").close()

    def close(self):
        open(os.path.join(self.folder, f"teardown-{self.task}-{uuid.uuid4().hex}"), "w").close()
