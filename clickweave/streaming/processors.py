"""Stateful processors for ``transformWithStateInPandas``.

Each processor receives one key's rows of a micro-batch, sorts them by the
arrival order (a micro-batch has no row order of its own), folds them with the
key's saved state and emits results. State lives in the checkpointed state
store, so a restart resumes from the last committed batch. Work per key and
batch is vectorised with pandas/numpy; the size of a micro-batch, not the
history of a key, bounds what a task holds.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _batch(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    if len(order) == 1:
        keys = pdf[order[0]].to_numpy()
        if len(keys) > 1 and not (keys[1:] >= keys[:-1]).all():
            pdf = pdf.take(np.argsort(keys, kind="stable"))
        return pdf.reset_index(drop=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class CountWindows(StatefulProcessor):
    """Per key: windows of ``size`` consecutive rows, emitted once when full.

    ``mode`` picks the reduction: ``first_sum`` (first name, score sum),
    ``last_sum`` (last name, score sum) or ``seeded_sum`` (seed + score sum).
    Only an accumulator is kept for the open window, never its rows.
    """

    STATE = "filled bigint, win bigint, first_name string, last_name string, total bigint, scored boolean"

    def __init__(self, size: int, mode: str, seed: int = 0, key_col: str = "class_id"):
        self.size = size
        self.mode = mode
        self.seed = seed
        self.key_col = key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.STATE)

    def handleInputRows(self, key, rows, timerValues):
        pdf = _batch(rows, ["seq"])
        if pdf.empty:
            return
        saved = self.acc.get()
        if saved is not None:
            filled, win, first, last, total, scored = saved
        else:
            filled, win, first, last, total, scored = 0, 0, None, None, 0, False
        out = []
        names = pdf["name"].tolist()
        scores = pdf["score"].tolist()
        for name, score in zip(names, scores):
            if filled == 0:
                first, total, scored = name, 0, False
            last = name
            if score is not None and not pd.isna(score):
                total += int(score)
                scored = True
            filled += 1
            if filled == self.size:
                win += 1
                if self.mode == "seeded_sum":
                    out.append((key[0], win, self.seed + total))
                else:
                    label = first if self.mode == "first_sum" else last
                    out.append((key[0], win, label, total if scored else None))
                filled, first, last, total, scored = 0, None, None, 0, False
        self.acc.update((filled, win, first, last, total, scored))
        if not out:
            return
        if self.mode == "seeded_sum":
            yield pd.DataFrame(out, columns=[self.key_col, "win", "total"])
        else:
            frame = pd.DataFrame(out, columns=[self.key_col, "win", "name", "score"])
            frame["score"] = frame["score"].astype("Int64")
            yield frame

    def close(self) -> None:
        pass


# Callers' functions, run row by row through ``transformWithState``: values arrive as plain Python objects.


class CallerFold(StatefulProcessor):
    """Folds each key's rows in order with a caller's binary function; the result is the saved state."""

    def __init__(self, fn: Callable[[tuple, tuple], tuple], keys: list[str], value_cols: list[str], order: str, names: list[str]):
        self.fn, self.keys, self.value_cols, self.order = fn, keys, value_cols, order
        self.row = Row(*names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("saved", "data binary")

    def handleInputRows(self, key, rows, timerValues):
        saved = self.saved.get()
        acc = None if saved is None else pickle.loads(bytes(saved[0]))
        for row in sorted(rows, key=lambda r: r[self.order]):
            values = tuple(row[c] for c in self.value_cols)
            acc = values if acc is None else tuple(self.fn(acc, values))
        self.saved.update((pickle.dumps(acc),))
        yield self.row(*key, *acc)

    def close(self) -> None:
        pass


class CallerMerge(StatefulProcessor):
    """Merges a batch's accumulators into the key's saved one and renders the caller's result."""

    def __init__(self, merge: Callable, result: Callable, names: list[str]):
        self.merge, self.result = merge, result
        self.row = Row(*names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("saved", "data binary")

    def handleInputRows(self, key, rows, timerValues):
        saved = self.saved.get()
        acc = None if saved is None else pickle.loads(bytes(saved[0]))
        for row in rows:
            part = pickle.loads(bytes(row["_acc"]))
            acc = part if acc is None else self.merge(acc, part)
        self.saved.update((pickle.dumps(acc),))
        yield self.row(*key, *self.result(acc))

    def close(self) -> None:
        pass
