"""Sink writers with recording clients that stand in for real stores.

The clients write what they receive to files; nothing here talks to a real store.
"""

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from clickweave.jobs import clicks as J
from clickweave.jobs import other as O
from clickweave.sinks.buffered import deliver_groups
from clickweave.sinks.kv import write_hashes
from clickweave.sinks.search import bulk_body, index_documents


class FlakyRecordingSender:
    """Records bulk bodies to files; the first request of every task fails for one document."""

    def __init__(self, folder):
        self.folder = folder
        self.calls = 0

    def __call__(self, body):
        self.calls += 1
        lines = body.strip().split("\n")
        pairs = list(zip(lines[0::2], lines[1::2]))
        failed = []
        if self.calls == 1 and pairs:
            failed = [json.loads(pairs[0][0])["index"]["_id"]]
            pairs = pairs[1:]
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.ndjson"), "w") as f:
            f.write("".join(f"{a}\n{s}\n" for a, s in pairs))
        return failed


def test_search_index_ids_make_retries_harmless(spark, sf0001, scratch_dir):
    docs = J.search_documents(spark, sf0001)
    index_documents(docs, "clicks", lambda: FlakyRecordingSender(scratch_dir), batch_docs=100, backoff_s=0)
    held = {}
    for path in glob.glob(os.path.join(scratch_dir, "*.ndjson")):
        text = open(path).read().strip()
        if not text:
            continue
        lines = text.split("\n")
        for action, source in zip(lines[0::2], lines[1::2]):
            held[json.loads(action)["index"]["_id"]] = json.loads(source)
    expected = {r.doc_id: json.loads(r.source) for r in docs.collect()}
    assert held == expected


def test_bulk_body_layout():
    body = bulk_body("i", [("1", '{"Mary":"./home"}'), ("2", '{"Bob":null}')])
    assert body == (
        '{"index": {"_index": "i", "_id": "1"}}\n{"Mary":"./home"}\n'
        '{"index": {"_index": "i", "_id": "2"}}\n{"Bob":null}\n'
    )


class RecordingPipeline:
    def __init__(self, folder):
        self.folder, self.ops = folder, []

    def hset(self, key, mapping):
        self.ops.append(["hset", key, mapping])

    def expire(self, key, seconds):
        self.ops.append(["expire", key, seconds])

    def execute(self):
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w") as f:
            json.dump(self.ops, f)
        self.ops = []


class RecordingClient:
    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return RecordingPipeline(self.folder)


def test_kv_hashes_end_as_final_state(spark, sf0001, scratch_dir):
    rows = O.reading_hash_fields_job(spark, sf0001)
    write_hashes(rows, lambda: RecordingClient(scratch_dir), pipeline_size=50)
    by_key = {}
    batches = [json.load(open(p)) for p in glob.glob(os.path.join(scratch_dir, "*.json"))]
    # Each key's writes sit in one task, in seq order; replay per file keeps that order.
    for ops in batches:
        for op in ops:
            if op[0] == "hset":
                by_key.setdefault(op[1], {}).update(op[2])
            else:
                assert op[2] == 120
    final = {r.hash_key: {k: v for k, v in (("timestamp", r.timestamp), ("num", r.num), ("value_list", r.value_list)) if v is not None}
             for r in O.reading_kv_final(spark, sf0001).collect()}
    assert by_key == final


class RecordingWriter:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.json")
        self.groups = {}

    def deliver(self, gid, rows):
        self.groups[gid] = rows

    def close(self):
        with open(self.path, "w") as f:
            json.dump(self.groups, f)


def test_groups_delivered_once_with_short_tail(spark, sf0001, scratch_dir):
    groups = J.buffered_groups(spark, sf0001)
    deliver_groups(groups, lambda: RecordingWriter(scratch_dir))
    delivered = {}
    for path in glob.glob(os.path.join(scratch_dir, "*.json")):
        for gid, rows in json.load(open(path)).items():
            assert gid not in delivered
            delivered[gid] = rows
    n = groups.count()
    assert sum(len(r) for r in delivered.values()) == n
    sizes = sorted(len(r) for r in delivered.values())
    assert all(s == 10 for s in sizes[1:]) and 1 <= sizes[0] <= 10
    assert groups.agg(F.countDistinct("seq")).first()[0] <= n


def test_jobs_deliver_through_caller_clients(spark, sf0001, scratch_dir):
    docs_dir, kv_dir, groups_dir = (os.path.join(scratch_dir, d) for d in ("docs", "kv", "groups"))
    for d in (docs_dir, kv_dir, groups_dir):
        os.makedirs(d)
    docs = J.search_documents(spark, sf0001, index="clicks", make_sender=lambda: FlakyRecordingSender(docs_dir))
    sent = set()
    for path in glob.glob(os.path.join(docs_dir, "*.ndjson")):
        text = open(path).read().strip()
        sent |= {json.loads(a)["index"]["_id"] for a in text.split("\n")[0::2]} if text else set()
    assert sent == {r.doc_id for r in docs.collect()}

    text_out = os.path.join(scratch_dir, "readings-text")
    O.reading_kv_final(spark, sf0001, make_client=lambda: RecordingClient(kv_dir), text_out=text_out)
    written = sum(len(json.load(open(p))) for p in glob.glob(os.path.join(kv_dir, "*.json")))
    readings = O.reading_hash_fields_job(spark, sf0001).count()
    assert written == 2 * readings - O.reading_hash_fields_job(spark, sf0001).where(F.size("fields") == 0).count()
    assert spark.read.text(text_out).count() == readings

    groups = J.buffered_groups(spark, sf0001, make_writer=lambda: RecordingWriter(groups_dir))
    delivered = sum(len(rows) for p in glob.glob(os.path.join(groups_dir, "*.json")) for rows in json.load(open(p)).values())
    assert delivered == groups.count()
