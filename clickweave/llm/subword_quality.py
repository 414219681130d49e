"""A quality classifier on learned embeddings of words and character n-grams.

Every word, pair of words and run of a few bytes is hashed to a row of an
embedding table. A text is the average of the rows of all its parts, and a
softmax over that average gives the probability of each label. Table and softmax
are learned together by stochastic gradient descent.

Several models are trained, each by a task of its own on its share of a bounded
sample. As the softmax is linear in the average, a trained model comes down to one
number per row of its table: how much that part speaks for label 1. The models are
joined by averaging those numbers, and scoring a text of any length is a lookup per
part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import mix, row_slices, text_buffer, window_hashes, word_hashes
from clickweave.plans.lineage import cut

PLACES_BITS = 16
PLACES = 1 << PLACES_BITS
GRAMS = (3, 4)
WIDTH = 8
# About this many different labelled texts, chosen by hash, are learned from; fewer labels are all used.
SAMPLE = 8_000
MODELS = 4
# Steps of each model, as many with few examples as with many.
STEPS = 8_000
RATE = 2.0
# Parts are looked up for this many bytes of text at a time.
PIECE = 1 << 19


@dataclass
class Weights:
    """What each place says for label 1, as a log-odds, and the log-odds of a text without parts."""

    places: np.ndarray
    start: float


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACES_BITS)).astype(np.int64)


def parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and place of every word, word pair and n-gram of some texts, in bounded pieces."""
    words, bounds = word_hashes(texts, fold_case=False)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    yield row, _place(words)
    # A word after itself is one kind of pair, whatever the word.
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), window_hashes(words, 2))
    same = row[1:] == row[:-1]
    yield row[1:][same], _place(pairs[same])
    data, offsets = text_buffer(texts)
    for at in range(0, len(data), PIECE):
        codes = data[at : at + PIECE + max(GRAMS) - 1].astype(np.uint64)
        row = np.searchsorted(offsets, np.arange(at, at + len(codes)), side="right") - 1
        for n in GRAMS:
            count = min(PIECE, len(codes) - n + 1)
            if count <= 0:
                continue
            gram = np.full(count, n, np.uint64)
            for k in range(n):
                gram = (gram << np.uint64(8)) | codes[k : k + count]
            inside = row[:count] == row[n - 1 : n - 1 + count]
            yield row[:count][inside], _place(mix(gram[inside]))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> Weights:
    """One model by gradient descent, a text at a time; a text is its places and their shares."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (PLACES, WIDTH)).astype(np.float32) / WIDTH
    softmax, bias = np.zeros((WIDTH, 2)), np.zeros(2)
    bias[1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    passes = -(-STEPS // len(texts))
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])):
        rate = RATE * (1 - step / (passes * len(texts)))
        places, shares = texts[i]
        rows = table[places]
        mean = np.einsum("i,ij->j", shares, rows)
        odds = mean @ softmax + bias
        odds = np.exp(odds - odds.max())
        error = -odds / odds.sum()
        error[labels[i]] += 1
        table[places] = rows + shares[:, None] * (rate * (softmax @ error)).astype(np.float32)
        softmax += rate * np.outer(mean, error)
        bias += rate * error * 0.1
    side = softmax[:, 1] - softmax[:, 0]
    return Weights((table @ side).astype(np.float64), float(bias[1] - bias[0]))


def _shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's different places, and the share of its parts that each holds."""
    for part in row_slices(texts):
        found = [row * PLACES + place for row, place in parts(part)]
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(len(part) + 1) * PLACES)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            n = counts[start:stop]
            yield (cells[start:stop] % PLACES), (n / max(n.sum(), 1)).astype(np.float32)


def fit(labelled: DataFrame, *, text_col: str = "text", label_col: str = "label", sample: int = SAMPLE) -> Weights:
    """Learn from texts labelled 0 or 1; rows without a text or such a label take no part.

    Copies of a text with one label are one example. Reads all rows to count them,
    then trains on about ``sample`` of them, in ``MODELS`` tasks. What reaches the
    driver is one number per place and model. With nothing to learn from, every
    text scores one half.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("long").alias("label"))
    known = known.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    known = known.withColumn("hash", F.xxhash64("text"))
    different = known.select("hash", "label").distinct().count()
    chosen = F.pmod(F.col("hash"), F.lit(1_000_000)) * different < F.lit(sample * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p.astype("<u4").tobytes(), s.astype("<f4").tobytes()) for p, s in _shares(batch.column(2))]
            packed = [pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *packed], ["hash", "label", "places", "shares"])

    examples = known.where(chosen).select("hash", "label", "text").mapInArrow(
        count, "hash long, label long, places binary, shares binary"
    )
    examples = cut(examples.dropDuplicates(["hash", "label"]))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        # In the same order whenever the task runs, so that a second attempt learns the same.
        frame = frame.sort_values(["hash", "label"])
        texts = [(np.frombuffer(p, "<u4").astype(np.int64), np.frombuffer(s, "<f4")) for p, s in zip(frame.places, frame.shares)]
        model = train(texts, frame.label.to_numpy())
        return pd.DataFrame({"places": [model.places.tobytes()], "start": [model.start]})

    # By range, as hashed groups could share a task while others idle.
    grouped = examples.withColumn("model", F.pmod(F.shiftright("hash", 32), F.lit(MODELS))).repartitionByRange(MODELS, "model")
    models = grouped.groupBy("model").applyInPandas(learn, "places binary, start double").orderBy("start").collect()
    if not models:
        return Weights(np.zeros(PLACES), 0.0)
    return Weights(
        np.mean([np.frombuffer(m.places) for m in models], axis=0), float(np.mean([m.start for m in models]))
    )


def probability(text: Column, model: Weights) -> Column:
    """How likely label 1 is for each text, from 0 to 1; a null or empty text gets what is usual for the labels."""

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in row_slices(texts):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for row, place in parts(part):
                total += np.bincount(row, model.places[place], minlength=len(part))
                count += np.bincount(row, minlength=len(part))
            odds = model.start + total / np.maximum(count, 1)
            out.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(score, "double")(text)
