"""Bulk indexing of JSON documents into a search index."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame

# A bulk sender takes NDJSON bulk text and returns the ids of documents that failed.
BulkSender = Callable[[str], list[str]]


def bulk_body(index: str, docs: list[tuple[str, str]]) -> str:
    """NDJSON bulk request: an ``index`` action with the document id, then the source, per document."""
    lines = []
    for doc_id, source in docs:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
        lines.append(source)
    return "\n".join(lines) + "\n"


def http_bulk_sender(endpoint: str, *, timeout_s: float = 30.0, headers: dict[str, str] | None = None) -> BulkSender:
    """A sender posting to ``<endpoint>/_bulk``; returns ids whose items report an error."""

    def send(body: str) -> list[str]:
        req = urllib.request.Request(
            endpoint.rstrip("/") + "/_bulk",
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson", **(headers or {})},
            method="POST",
        )
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        failed = []
        for item in reply.get("items", []):
            action = item.get("index", {})
            if action.get("error") or action.get("status", 200) >= 300:
                failed.append(str(action.get("_id")))
        return failed

    return send


def index_documents(
    docs: DataFrame,
    index: str,
    make_sender: Callable[[], BulkSender],
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    batch_docs: int = 500,
    max_retries: int = 5,
    backoff_s: float = 0.5,
) -> None:
    """Index ``docs`` in bulk requests of ``batch_docs`` from each task.

    Documents carry their id, so re-sending after a failure overwrites rather
    than duplicates. Failed documents (or whole failed requests) are retried with
    exponential backoff; after ``max_retries`` the task fails and Spark retries it.
    """

    def send_partition(rows) -> None:
        sender = make_sender()
        pending: list[tuple[str, str]] = []

        def flush(batch: list[tuple[str, str]]) -> None:
            todo = batch
            for attempt in range(max_retries + 1):
                try:
                    failed = set(sender(bulk_body(index, todo)))
                except OSError:
                    failed = {d for d, _ in todo}
                if not failed:
                    return
                todo = [d for d in todo if d[0] in failed]
                if attempt < max_retries:
                    time.sleep(backoff_s * (2**attempt))
            raise RuntimeError(f"{len(todo)} documents not indexed after {max_retries} retries")

        for row in rows:
            pending.append((row[id_col], row[source_col]))
            if len(pending) >= batch_docs:
                flush(pending)
                pending = []
        if pending:
            flush(pending)

    docs.select(id_col, source_col).foreachPartition(send_partition)
