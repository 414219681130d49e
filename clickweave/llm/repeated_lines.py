"""Removal of lines, paragraphs and long passages that occur in more than one place of a corpus.

Every line with a word, and every paragraph between blank lines, is normalised
and hashed; of equal hashes anywhere in the corpus, the occurrence that ranks
first (least document id, then position) stays, and the others are cut out of
their texts. So are passages of many words that begin or end within a line (see
:mod:`clickweave.llm.repeated_passages`). What is left of a text keeps the offsets
that it had in the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.repeated_passages import passages
from clickweave.llm.rows import document_key
from clickweave.llm.words import row_slices
from clickweave.plans.lineage import cut

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def line_units(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each line with a word and of each paragraph of several lines.

    The end includes the line break. Case and white space make no difference to
    the digest, so a paragraph equals the same words in other lines.
    """
    at = first = last = 0
    paragraph: list[list[str]] = []
    for line in [*text.split("\n"), ""]:
        end = min(at + len(line) + 1, len(text))
        words = line.lower().split()
        if words:
            yield at, end, _digest(words)
            first, last = at if not paragraph else first, end
            paragraph.append(words)
        else:
            if len(paragraph) > 1:
                yield first, last, _digest([w for part in paragraph for w in part])
            paragraph = []
        at = end


def _text_units(text: str) -> Iterator[tuple[int, int, bytes | None]]:
    """The units of a text in order of their starts; those that it had before have no digest."""
    seen = set()
    for start, end, digest in sorted(line_units(text)):
        yield start, end, None if digest in seen else digest
        seen.add(digest)


def _units(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in row_slices(batch.column(1)):
                found = [(at + i, *unit) for i, t in enumerate(part.to_pylist()) for unit in _text_units(t or "")]
                row, start, end, digest = map(list, zip(*found)) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(start, pa.int64()),
                        pa.array(end, pa.int64()),
                        pa.array(digest, pa.binary()),
                    ],
                    ["key", "start", "end", "digest"],
                )
                at += len(part)

    key = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(find, f"key {key}, start long, end long, digest binary")


def _merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap made one; spans that only touch stay apart."""
    out: list[tuple[int, int]] = []
    for s in spans:
        if out and s["start"] < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["start"], s["end"]))
    return out


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, kept, n_removed``: the text without repeats, one row per input row.

    ``kept`` lists the start and end that each remaining stretch has in the
    original, in code points. ``n_removed`` counts the stretches cut out, a line
    within a removed paragraph not apart. White space around a passage stays. Documents without an id rank last, among
    each other by a hash of their texts. Repeated rows count as one document and
    come out alike. A null text stays null and an empty one empty, with nothing
    removed.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("key", document_key("doc_id", "text"))
    units = cut(_units(texts).unionByName(passages(texts)))
    rank = F.struct(F.col("key.id").isNull().alias("none"), F.col("key.id"), F.col("key.text"), F.col("start"))
    hashed = units.where(F.col("digest").isNotNull())
    # Each task first adds up its own units, so a line that is everywhere makes one row per task here.
    groups = hashed.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = hashed.join(groups.drop("n"), "digest").where(rank > F.col("first")).select("key", "start", "end")
    later = later.unionByName(units.where(F.col("digest").isNull()).select("key", "start", "end"))
    removed = later.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def keep(column: pa.Array, spans: pa.Array) -> pa.Array:
        out, kept, count = [], [], []
        for text, found in zip(column.to_pylist(), spans.to_pylist()):
            cuts = _merged(found or [])
            count.append(len(cuts))
            if text is None:
                out.append(None)
                kept.append([])
                continue
            bounds = [0, *(x for s in cuts for x in s), len(text)]
            left = [(a, b) for a, b in zip(bounds[::2], bounds[1::2]) if a < b]
            out.append("".join(text[a:b] for a, b in left))
            kept.append([{"start": a, "end": b} for a, b in left])
        columns = [pa.array(out, pa.string()), pa.array(kept, pa.list_(SPAN)), pa.array(count, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "kept", "n_removed"])

    cleaned = F.arrow_udf(keep, "text string, kept array<struct<start: long, end: long>>, n_removed long")
    joined = texts.join(removed, "key", "left")
    return joined.select("doc_id", cleaned("text", "spans").alias("c")).select("doc_id", "c.*")
