"""Document quality: fixed word rules, then robust multivariate outliers per language and source.

The statistics of a text are counts of words, symbols and repetitions. For each
language and source, a minimum-covariance-determinant estimate describes how
these usually lie together: the mean and covariance of the three quarters of
documents that lie closest, found by repeated concentration steps. Each step is
a grouped aggregate over all documents, so no group is ever gathered in one
task. The estimate of a source leans on that of its language, and that one on
all documents, the more so the fewer documents it has. A document is rejected when its Mahalanobis distance from its group is
far beyond what the group's own documents show.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import SPACE, count_per_row, mix, row_slices, text_buffer, window_hashes, word_hashes
from clickweave.plans.lineage import cut

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of a group's documents that the concentrated estimate covers.
COVERED = 0.75
STEPS = 3
# The wider estimate counts as much as this many documents of a group.
LEAN = 50
# Distance, in robust standard deviations, from which a document is an outlier.
CUTOFF = 7.5
# Tables with one row per language and source are sent to every task up to this many rows (about 30 MB).
MAX_BROADCAST_GROUPS = 100_000

# Each statistic on a scale where ordinary documents lie evenly around a centre, with the least
# standard deviation that counts as ordinary: most texts have no symbols or repetitions at all.
FEATURES = {
    "f_length": ("ln(n_words)", 0.5),
    "f_word_size": ("ln(word_chars / n_words)", 0.05),
    "f_symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "f_dup_lines": ("ln(1 + n_dup_lines)", 0.5),
    "f_repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a window of ``WINDOW`` words found again in the row."""
    windows = window_hashes(words, WINDOW)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if not len(windows):
        return np.zeros(len(bounds) - 1, np.int64)
    inside = row[: len(windows)] == row[WINDOW - 1 :]
    at = np.flatnonzero(inside)
    # With its row mixed in, a window only ever equals windows of the same row.
    keys = mix(windows[at] + row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    steps = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hits = at[twice[near] == keys]
        steps[hits] += 1
        steps[hits + WINDOW] -= 1
    return count_per_row(np.cumsum(steps[:-1]) > 0, bounds)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> pa.StructArray:
    """The counts named in ``STATS`` for each text of an Arrow column; null counts as empty."""
    parts = []
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for part in row_slices(texts):
        data, offsets = text_buffer(part)
        words, bounds = word_hashes(part, fold_case=False)
        raw = data.tobytes()
        parts.append(
            np.stack(
                [
                    np.diff(bounds),
                    count_per_row(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                    count_per_row(symbol[data], offsets),
                    [_duplicate_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                    _repeated_words(words, bounds),
                ]
            )
        )
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((5, 0), np.int64)
    names = [x.split()[0] for x in STATS.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def text_statistics(text: Column) -> Column:
    """A struct of the counts named in ``STATS`` for a text column."""

    def count(texts: pa.Array) -> pa.Array:
        return statistics(texts)

    # Spark repeats a deterministic function wherever its result is used; this one reads whole texts.
    return F.arrow_udf(count, STATS).asNondeterministic()(text)


def rules_failed() -> Column:
    """True for too few words, or too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEAT_PERCENT) * F.col("n_words")
    )


def _features() -> list[Column]:
    return [F.expr(e).alias(name) for name, (e, _) in FEATURES.items()]


def _per_group(table: DataFrame) -> DataFrame:
    """A materialised table of groups, broadcast if its checked size allows, so that no document moves to join it."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_GROUPS else table


def _groups(lang_col: str, source_col: str) -> Column:
    """The groups that a document belongs to: its language and source, its language, and all documents."""
    none = F.lit(None).cast("string")
    levels = [(F.col(lang_col), F.col(source_col)), (F.col(lang_col), none), (none, none)]
    return F.array(
        *[F.struct(F.lit(i).alias("level"), a.alias("g_lang"), b.alias("g_source")) for i, (a, b) in enumerate(levels)]
    )


def _leaning(moments: DataFrame) -> DataFrame:
    """The moments of each language and source, mixed with those of its wider groups by numbers of documents."""
    fields = [c for c in moments.columns if c not in ("grp", "n")]
    every = moments.where("grp.level = 2").first()
    if every is None:
        return moments.select("grp", *fields)
    mixed = lambda own, n, wider: ((own * n + wider * LEAN) / (n + LEAN))
    wide = moments.where("grp.level = 1").select(
        F.col("grp.g_lang").alias("w_lang"), *[mixed(F.col(f), F.col("n"), F.lit(every[f])).alias(f"w_{f}") for f in fields]
    )
    own = moments.where("grp.level = 0").join(_per_group(cut(wide)), F.col("grp.g_lang").eqNullSafe(F.col("w_lang")))
    return own.select("grp", *[mixed(F.col(f), F.col("n"), F.col(f"w_{f}")).alias(f) for f in fields])


def _distance() -> Column:
    """Squared Mahalanobis distance of the features from the ``centre`` and ``inverse`` of the row's group."""
    names = list(FEATURES)
    diff = [F.col(f) - F.col("centre")[i] for i, f in enumerate(names)]
    p = len(names)
    terms = [
        diff[i] * diff[j] * F.col("inverse")[i * p + j] * F.lit(1.0 if i == j else 2.0)
        for i in range(p)
        for j in range(i, p)
    ]
    return reduce(lambda a, b: a + b, terms)


def _inverted(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance per group, from its means and mean products."""
    names = list(FEATURES)
    p = len(names)
    floor = np.diag([least**2 for _, least in FEATURES.values()])

    def invert(frames):
        for frame in frames:
            centre = frame[names].to_numpy(float)
            product = np.stack([frame[f"m_{min(i, j)}_{max(i, j)}"] for i in range(p) for j in range(p)], axis=1)
            spread = product.reshape(-1, p, p) - centre[:, :, None] * centre[:, None, :]
            inverse = np.linalg.inv(spread + floor).reshape(-1, p * p)
            yield pd.DataFrame({"key": frame["key"], "centre": list(centre), "inverse": list(inverse)})

    flat = moments.withColumn("key", F.to_json("grp", {"ignoreNullFields": "false"})).drop("grp")
    return flat.mapInPandas(invert, "key string, centre array<double>, inverse array<double>")


def fit_outliers(stats: DataFrame, *, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Robust estimates per language and source: ``origin, centre, inverse``.

    ``stats`` has the columns of ``STATS`` and the two grouping columns, null
    being a value like any other. Documents that fail the fixed rules take no
    part. The result has one row per language and source that has such
    documents, and none for an empty table.
    """
    names = list(FEATURES)
    good = stats.where(~rules_failed())
    points = good.select(F.explode(_groups(lang_col, source_col)).alias("grp"), *_features())
    points = points.withColumn("key", F.to_json("grp", {"ignoreNullFields": "false"}))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    moments = [F.avg(f).alias(f) for f in names] + [
        F.avg(F.col(names[i]) * F.col(names[j])).alias(f"m_{i}_{j}") for i, j in pairs
    ]
    # The first centre is the median, with spreads that only the least deviations bound.
    start = points.groupBy("grp").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f) for f in names])
    start = start.select(
        "grp",
        *names,
        *[
            (F.col(names[i]) * F.col(names[j]) + F.lit(FEATURES[names[i]][1] ** 2 if i == j else 0.0)).alias(f"m_{i}_{j}")
            for i, j in pairs
        ],
    )
    model = cut(_inverted(start))
    for _ in range(STEPS):
        far = points.join(_per_group(model), "key").withColumn("d2", _distance())
        limit = cut(far.groupBy("key").agg(F.percentile_approx("d2", COVERED, 1000).alias("limit")))
        near = far.join(_per_group(limit), "key").where(F.col("d2") <= F.col("limit"))
        moments_of = cut(near.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), *moments))
        model = cut(_inverted(moments_of))
    own = cut(_leaning(moments_of))
    origin = F.struct("grp.g_lang", "grp.g_source").alias("origin")
    keyed = own.select(origin, F.to_json("grp", {"ignoreNullFields": "false"}).alias("key"))
    return cut(keyed.join(_inverted(own), "key").select("origin", "centre", "inverse"))


def judge(stats: DataFrame, model: DataFrame, *, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``stats`` with ``base_failed``, ``distance`` and ``kept``; ``model`` is from :func:`fit_outliers`.

    ``distance`` is in robust standard deviations and null where the fixed rules
    fail. A document is kept when it passes the rules and lies within ``CUTOFF``
    of its group. Repeated rows are judged alike.
    """
    origin = F.struct(F.col(lang_col).alias("g_lang"), F.col(source_col).alias("g_source"))
    rows = stats.withColumn("base_failed", rules_failed()).withColumn("origin", origin)
    for name, (expr, _) in FEATURES.items():
        rows = rows.withColumn(name, F.when(~F.col("base_failed"), F.expr(expr)))
    rows = rows.join(_per_group(model), "origin", "left").withColumn("distance", F.sqrt(_distance()))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= F.lit(CUTOFF), F.lit(True))
    return rows.withColumn("kept", kept).drop("origin", "centre", "inverse", *FEATURES)
