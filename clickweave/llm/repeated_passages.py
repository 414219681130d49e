"""Passages of a text that occur earlier in a corpus, wherever they start and end.

A repeat is any window of ``PASSAGE_WORDS`` consecutive words that has an earlier
occurrence; line breaks, case and white space make no difference. Hashing every
window of a corpus would take more room than its texts, so windows are first
narrowed down by anchors: the least hash among the shorter word runs of a window.
Equal windows have equal anchors, so only windows around an anchor that occurs
twice are hashed and compared, and none that repeats is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import SPACE, mix, row_slices, text_buffer, window_hashes, word_hashes

PASSAGE_WORDS = 50
# Words of an anchor; a window has RUNS places for one.
ANCHOR_WORDS = 25
RUNS = PASSAGE_WORDS - ANCHOR_WORDS + 1

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = best(out[:-step], out[step:])
        done += step
    return out


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of :func:`word_hashes`, in code points of its own text."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = SPACE[data]
    opens, closes = np.concatenate(([True], space[:-1])), np.concatenate((space[1:], [True]))
    first = offsets[offsets < len(data)]
    opens[first] = True
    closes[first - 1] = True
    starts, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    base = points[offsets[np.searchsorted(offsets, starts, side="right") - 1]]
    return points[starts] - base, points[ends] - base


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Row and hash of every different anchor of a text, and the word positions where it is."""
    words, bounds = word_hashes(texts)
    if len(words) < PASSAGE_WORDS:
        none = np.zeros(0, np.int64)
        return none, none, pa.array([], pa.list_(pa.int64()))
    runs = window_hashes(words, ANCHOR_WORDS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = _sliding(runs, RUNS, np.minimum)
    # Windows across two texts anchor nothing: no run is as small as 0.
    least = np.where(row[: len(least)] == row[PASSAGE_WORDS - 1 :], least, 0)
    edge = np.zeros(RUNS - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), RUNS, np.maximum) == runs)
    order = np.lexsort((runs[at], row[at]))
    at = at[order]
    fresh = np.flatnonzero(np.concatenate(([True], (runs[at[1:]] != runs[at[:-1]]) | (row[at[1:]] != row[at[:-1]])))[: len(at)])
    places = pa.ListArray.from_arrays(pa.array(np.append(fresh, len(at)), pa.int32()), pa.array(at - bounds[row[at]]))
    return row[at[fresh]], runs[at[fresh]].astype(np.int64), places


def passage_units(text: str, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each window around the anchors at ``places``, and whether the text had it before."""
    column = pa.array([text])
    words, _ = word_hashes(column)
    starts, ends = word_spans(column)
    hashes = window_hashes(words, PASSAGE_WORDS)
    near = np.zeros(len(hashes) + RUNS, np.int64)
    np.add.at(near, np.maximum(places - RUNS + 1, 0), 1)
    np.add.at(near, np.minimum(places + 1, len(hashes)), -1)
    at = np.flatnonzero(np.cumsum(near)[: len(hashes)] > 0)
    again = np.ones(len(at), bool)
    again[np.unique(hashes[at], return_index=True)[1]] = False
    return starts[at], ends[at + PASSAGE_WORDS - 1], hashes[at], again


def _joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows in text order with those that overlap made one."""
    fresh = np.flatnonzero(np.concatenate(([True], start[1:] >= end[:-1]))[: len(start)])
    return start[fresh], end[np.append(fresh[1:], len(end))[: len(fresh)] - 1]


def passages(texts: DataFrame) -> DataFrame:
    """``key, start, end, digest`` of every window that may have an earlier occurrence.

    ``texts`` has ``key`` (see :func:`clickweave.llm.rows.document_key`) and
    ``text``. What a text repeats from itself has no digest. Of equal texts only
    the one with the least id is searched.
    """
    key = texts.schema["key"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in row_slices(batch.column(1)):
                row, anchor, places = anchors(part)
                keys = batch.column(0).take(pa.array(row + at))
                yield pa.RecordBatch.from_arrays([keys, pa.array(anchor), places], ["key", "anchor", "places"])
                at += len(part)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                places = batch.column(2)[i].values.to_numpy(zero_copy_only=False)
                start, end, digest, again = passage_units(batch.column(1)[i].as_py(), places)
                old_start, old_end = _joined(start[again], end[again])
                n, old = int((~again).sum()), len(old_start)
                digests = [x.tobytes() for x in digest[~again]] + [None] * old
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.full(n + old, i))),
                        pa.array(np.concatenate((start[~again], old_start))),
                        pa.array(np.concatenate((end[~again], old_end))),
                        pa.array(digests, pa.binary()),
                    ],
                    ["key", "start", "end", "digest"],
                )

    found = texts.select("key", "text").mapInArrow(find, f"key {key}, anchor long, places array<long>")
    text = F.col("key.text")
    most = F.max(F.size("places"))
    shared = found.groupBy("anchor").agg(F.min(text).alias("a"), F.max(text).alias("b"), most.alias("most"))
    shared = shared.where("a != b or most > 1").select("anchor")
    places = found.join(shared, "anchor").groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))
    order = F.struct(F.col("key.id").isNull(), F.col("key.id"))
    firsts = texts.groupBy(text.alias("same")).agg(F.min_by("key", order).alias("key")).select("key")
    wanted = texts.join(places.join(firsts, "key", "left_semi"), "key").select("key", "text", "places")
    return wanted.mapInArrow(compare, f"key {key}, start long, end long, digest binary")
