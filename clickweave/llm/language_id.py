"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-grams, hashed into a fixed number of places,
weighted by TF-IDF and scaled to length one. Each language has a few centroids,
found by clustering texts of that language, so that different kinds of text in
one language need not share a centre. A text gets the language of the centroid
with the greatest cosine, and is rejected when even that one is further away
than the texts it was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import row_slices, text_buffer
from clickweave.plans.broadcast import broadcast_if_small
from clickweave.plans.lineage import cut

PLACES = 4096
GRAMS = (1, 2, 3, 4)
CENTROIDS = 4
# About this many texts of each language, chosen by hash, are clustered.
SAMPLE_PER_LANGUAGE = 1_000
# Cosine by which a text may be further from a centroid than nearly all of its sample.
SLACK = 0.1
UNDETERMINED = "und"
# Texts are counted this many bytes at a time, however long they are.
PIECE = 1 << 19


@dataclass
class Centroids:
    """Centroids as rows, the language of each, the least cosine it accepts, and the IDF weights."""

    languages: list[str]
    centres: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices of n-gram counts, a row per text, for consecutive slices of the column.

    A-Z count as a-z, and all ASCII characters that are not letters as a blank.
    """
    fold = np.arange(256, dtype=np.uint64)
    fold[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]
    for part in row_slices(texts):
        for at in range(0, len(part), 256):
            data, bounds = text_buffer(part[at : at + 256])
            out = np.zeros((len(bounds) - 1) * PLACES, np.int64)
            for first in range(0, len(data), PIECE):
                # A piece goes on far enough for the n-grams that start in it.
                codes = fold[data[first : first + PIECE + max(GRAMS) - 1]]
                row = np.searchsorted(bounds, np.arange(first, first + len(codes)), side="right") - 1
                gram = np.zeros(len(codes), np.uint64)
                for n in range(1, max(GRAMS) + 1):
                    gram = (gram[: len(codes) - n + 1] << np.uint64(8)) | codes[n - 1 :]
                    if n in GRAMS and len(gram):
                        place = ((gram + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
                        inside = row[: len(gram)] == row[n - 1 :]
                        inside[PIECE:] = False
                        cells = (row[: len(gram)] * PLACES + place.astype(np.int64))[inside]
                        out += np.bincount(cells, minlength=len(out))
            yield out.reshape(-1, PLACES)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without n-grams stays zero."""
    vectors = np.log1p(counts.astype(np.float32)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and the least cosine of each with nearly all of its members."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        # The next centre starts at the text furthest from all centres so far.
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    least = [np.quantile(cosines[nearest == i, i], 0.01) if (nearest == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(least) - SLACK


def fit(texts: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> Centroids:
    """Learn centroids from labelled texts; those without a label, text or word take no part.

    Reads all rows to count them, then clusters a sample of bounded size, one
    task per language. What reaches the driver is a few vectors per language.
    """
    known = texts.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    known = known.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    # One row per language: sent to every task, so that only the sample moves and not all texts by language.
    counts, _ = broadcast_if_small(cut(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n") < F.lit(SAMPLE_PER_LANGUAGE * 1_000_000)
    sample = known.join(counts, "lang").where(share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.minimum(x, 65_535).astype("<u2") for m in gram_counts(batch.column(1)) for x in m]
            packed = pa.array([x.tobytes() for x in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["lang", "counts"])

    # Copies of one text are one example; they also have one hash, so they are in the sample together.
    grams = cut(sample.mapInArrow(count, "lang string, counts binary").distinct())

    def matrix(frame: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(frame["counts"]), "<u2").reshape(len(frame), PLACES)

    def presence(frame: pd.DataFrame) -> pd.DataFrame:
        has = (matrix(frame) > 0).sum(axis=0)
        return pd.DataFrame({"n": [len(frame)], "has": [has.tolist()]})

    found = grams.groupBy("lang").applyInPandas(presence, "n long, has array<long>").collect()
    total = sum(r.n for r in found)
    seen = np.sum([r.has for r in found], axis=0) if found else np.zeros(PLACES)
    idf = (np.log((1 + total) / (1 + seen)) + 1).astype(np.float32)

    def centroids(frame: pd.DataFrame) -> pd.DataFrame:
        centres, least = cluster(unit_vectors(matrix(frame.sort_values("counts")), idf))
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centre": [c.tobytes() for c in centres], "least": least})

    rows = grams.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, least double").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.centre)))
    centres = np.frombuffer(b"".join(bytes(r.centre) for r in rows), np.float32).reshape(len(rows), PLACES)
    return Centroids([r.lang for r in rows], centres, np.array([r.least for r in rows]), idf)


def has_letter(text: Column) -> Column:
    """True for a text with at least one letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: Centroids) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``accepted`` for a text column.

    ``lang`` is the nearest language even when the text is not accepted as one.
    Of equally near centroids the first counts, in order of language. It is ``und``, with score 0, for a null text, one without a letter, and when
    nothing was learned.
    """

    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, accepted = [], [], []
        for counts in gram_counts(texts):
            if not model.languages:
                langs += [UNDETERMINED] * len(counts)
                scores += [0.0] * len(counts)
                accepted += [False] * len(counts)
                continue
            cosines = unit_vectors(counts, model.idf) @ model.centres.T
            best = cosines.argmax(axis=1)
            top = cosines[np.arange(len(best)), best]
            langs += [model.languages[i] for i in best]
            scores += np.clip(top, 0, 1).astype(float).tolist()
            accepted += (top >= model.least[best]).tolist()
        columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    found = F.arrow_udf(nearest, "lang string, score double, accepted boolean")(text)
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(has_letter(text), found).otherwise(none)
