"""Benchmark decontamination: short test items found inside documents of any length.

Test items fall into size classes, by powers of two of their shingles. For each
class a document is seen as blocks of that many shingles, and an item that it
holds lies within two neighbouring blocks. An item and a block are of like size,
so some of their MinHash values are equal if the item is in there, however long
the document is. These candidates are then verified by exact
containment: the share of the item's five-word shingles that the document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.bits import bit_filter, may_contain
from clickweave.llm.rows import document_key
from clickweave.llm.words import mix, row_slices, shingle_hashes
from clickweave.plans.lineage import cut

CONTAINMENT = 0.8
# MinHash values per item. Each is also a block's value with a probability of 0.3 or more for an
# item that is contained to four fifths, so that all miss it about once in 100,000 times.
HASHES = 32
# Blocks of 8 to 4,096 shingles; longer items are sought by their blocks of that size.
LEAST_CLASS, LAST_CLASS = 3, 12

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _padded_minima(values: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Least value in each block of ``width`` within each row, and the bounds of the rows' blocks."""
    blocks = -(-np.diff(bounds) // width)
    out_bounds = np.concatenate(([0], np.cumsum(blocks)))
    row = np.repeat(np.arange(len(blocks)), blocks)
    starts = bounds[:-1][row] + (np.arange(out_bounds[-1]) - out_bounds[:-1][row]) * width
    return np.minimum.reduceat(values, starts) if len(starts) else values[:0], out_bounds


def _seeds(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def _tag(minima: np.ndarray, function: int, size_class: int) -> np.ndarray:
    """Join keys that differ between hash functions and size classes."""
    return mix(minima + np.array([function * 64 + size_class], np.uint64) * _STEP)


def _present_classes(bounds: np.ndarray) -> np.ndarray:
    sizes = np.maximum(np.diff(bounds), 1)
    return np.clip(np.ceil(np.log2(sizes)).astype(int), LEAST_CLASS, LAST_CLASS)


def item_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and size class of every MinHash value of the test items."""
    shingles, bounds = shingle_hashes(texts)
    classes = _present_classes(bounds)
    rows, keys = [], []
    for function, seed in enumerate(_seeds(HASHES)):
        minima, block_bounds = _padded_minima(shingles * seed, bounds, 1 << LAST_CLASS)
        row = np.repeat(np.arange(len(classes)), np.diff(block_bounds))
        rows.append(row)
        keys.append(mix(minima + (function * 64 + classes[row]).astype(np.uint64) * _STEP))
    rows = np.concatenate(rows)
    return rows, np.concatenate(keys), classes[rows]


def matching_keys(texts: pa.Array, classes: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every MinHash value of two neighbouring blocks that passes the filter."""
    shingles, bounds = shingle_hashes(texts)
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for function, seed in enumerate(_seeds(HASHES)):
        values, at, size_class = shingles * seed, bounds, 0
        for wanted in classes:
            values, at = _padded_minima(values, at, 1 << (wanted - size_class))
            size_class = wanted
            found = _tag(values, function, size_class)
            hit = np.flatnonzero(may_contain(bits, found))
            rows.append(np.searchsorted(at, hit, side="right") - 1)
            keys.append(found[hit])
    return np.concatenate(rows), np.concatenate(keys)


def containment(items: pa.Array, docs: pa.Array) -> np.ndarray:
    """Share of each item's different shingles that the document beside it has; 0 for an item without words."""
    out, at = [], 0
    for part in row_slices(docs):
        of_items, item_bounds = shingle_hashes(items[at : at + len(part)])
        of_docs, doc_bounds = shingle_hashes(part)
        for i in range(len(part)):
            mine = np.unique(of_items[item_bounds[i] : item_bounds[i + 1]])
            has = np.isin(mine, of_docs[doc_bounds[i] : doc_bounds[i + 1]])
            out.append(float(has.mean()) if len(mine) else 0.0)
        at += len(part)
    return np.array(out)


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least: float = CONTAINMENT,
) -> DataFrame:
    """``key, doc_id, item_id, containment`` for every document that contains a test item.

    ``key`` is the document's :func:`clickweave.llm.rows.document_key`. An item
    shorter than five words is one shingle of all its words, which a document has
    only when it consists of them. Null and empty texts contain nothing and are
    contained in nothing. Repeated rows of either table give one result.
    """
    tests = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item")).distinct()

    def keys_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, classes = item_keys(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.columns), pa.array(keys.astype(np.int64)), pa.array(classes)],
                ["item_id", "item", "match", "class"],
            )

    kind = tests.schema["item_id"].dataType.simpleString()
    sought = cut(tests.mapInArrow(keys_of_items, f"item_id {kind}, item string, match long, class long"))
    classes = sorted(r[0] for r in sought.select("class").distinct().collect())
    bits = bit_filter(sought, "match")

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in row_slices(batch.column(1)):
                rows, keys = matching_keys(part, classes, bits)
                order = np.argsort(rows, kind="stable")
                found, counts = np.unique(rows, return_counts=True)
                ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                matches = pa.ListArray.from_arrays(ends, pa.array(keys[order].astype(np.int64)))
                take = pa.array(found + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), matches], ["doc_id", "text", "matches"]
                )
                at += len(part)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(suspects, f"doc_id {doc_kind}, text string, matches array<long>")
    found = cut(found.withColumn("key", document_key("doc_id", "text")))
    pairs = (
        found.select("key", F.explode("matches").alias("match"))
        .join(sought.select("match", "item_id", "item"), "match")
        .select("key", "item_id", "item")
        .distinct()
    )
    # Spark repeats a deterministic function for the filter below, with a second Python worker in every task.
    share = F.arrow_udf(lambda i, d: pa.array(containment(i, d)), "double").asNondeterministic()
    whole = found.dropDuplicates(["key"]).select("key", "doc_id", "text")
    checked = pairs.join(whole, "key").select("key", "doc_id", "item_id", share("item", "text").alias("containment"))
    return checked.where(F.col("containment") >= least)
