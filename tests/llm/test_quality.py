import math
import re

import numpy as np
import pyarrow as pa

from clickweave.llm import quality
from clickweave.llm.queries import quality_verdicts
from tests.llm.data import ODD_TEXTS, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    """The statistics, counted word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_equal_a_plain_count():
    texts = ODD_TEXTS[:-1] + [
        "a b c d e f g h " * 3,
        "one line\none line\n\n \none line \nother | <b>",
        "x" * 70 + " " + prose(2, 40) + " " + prose(2, 40),
        "a b c d e f g h",
    ]
    assert quality.statistics(pa.array(texts)).to_pylist() == [plain_statistics(t) for t in texts]


def test_junk_goes_and_prose_stays_in_a_hot_and_a_small_source(spark):
    good = [prose(i, 60 + i % 90) for i in range(700)]
    junk = [" ".join(w + "%%%" for w in prose(i, 80).split()) for i in range(20)]
    docs = documents(spark, good + junk)
    stats = docs.selectExpr("doc_id", "lang", "if(doc_id % 50 = 0, null, source) source", "text")
    stats = stats.select("doc_id", "lang", "source", quality.text_statistics(stats.text).alias("s"))
    stats = stats.select("doc_id", "lang", "source", "s.*")
    judged = quality.judge(stats, quality.fit_outliers(stats)).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(700, 720))
    assert len(judged) == 720


def moments(points):
    return points.mean(axis=0), (points[:, :, None] * points[:, None, :]).mean(axis=0)


def concentrated(points):
    """Number, mean and mean products of the covered documents, by the same steps on plain arrays."""
    floor = np.diag([least**2 for _, least in quality.FEATURES.values()])
    rank = lambda values, share: np.sort(values, axis=0)[max(0, math.ceil(share * len(values)) - 1)]
    centre, spread = rank(points, 0.5), floor
    for _ in range(quality.STEPS):
        off = points - centre
        d2 = np.einsum("ni,ij,nj->n", off, np.linalg.inv(spread + floor), off)
        near = points[d2 <= rank(d2, quality.COVERED)]
        centre, product = moments(near)
        spread = product - np.outer(centre, centre)
    return len(near), centre, product


def test_distances_equal_a_plain_calculation_and_follow_each_source(spark):
    sizes = {"a": 90, "b": 30, None: 3}
    texts, sources = [], []
    for source, size in sizes.items():
        for i in range(size):
            # Each source has words of a length of its own.
            texts.append(" ".join(w[: 9 if source == "a" else 4] for w in prose(i + size, 30 + i % 40).split()))
            sources.append(source)
    langs = ["de" if i % 3 else "en" for i in range(len(texts))]
    stats = spark.createDataFrame(
        [(i, lang, source, *plain_statistics(t).values()) for i, (t, lang, source) in enumerate(zip(texts, langs, sources))],
        f"doc_id int, lang string, source string, {quality.STATS}",
    )
    got = {r.doc_id: r.distance for r in quality.judge(stats, quality.fit_outliers(stats)).collect()}

    def features(text):
        s = plain_statistics(text)
        w, c = s["n_words"], s["word_chars"]
        return [math.log(w), math.log(c / w), (s["n_symbols"] / c) ** 0.5, math.log(1 + s["n_dup_lines"]), (s["n_repeat_words"] / w) ** 0.5]

    points = np.array([features(t) for t in texts])
    lean = lambda own, wider: [(o * own[0] + w * quality.LEAN) / (own[0] + quality.LEAN) for o, w in zip(own[1:], wider)]
    floor = np.diag([least**2 for _, least in quality.FEATURES.values()])
    every = concentrated(points)[1:]
    for lang in set(langs):
        in_lang = np.array([x == lang for x in langs])
        wide = lean(concentrated(points[in_lang]), every)
        for source in sizes:
            group = np.flatnonzero(in_lang & np.array([x == source for x in sources]))
            centre, product = lean(concentrated(points[group]), wide)
            inverse = np.linalg.inv(product - np.outer(centre, centre) + floor)
            for i in group:
                off = points[i] - centre
                assert math.isclose(got[i], math.sqrt(off @ inverse @ off), rel_tol=1e-6)


def test_odd_rows_and_an_empty_table(spark):
    for docs, n in ((odd_documents(spark), 9), (odd_documents(spark).limit(0), 0)):
        stats = docs.select("doc_id", "lang", "source", quality.text_statistics(docs.text).alias("s"))
        stats = stats.select("doc_id", "lang", "source", "s.*")
        rows = quality.judge(stats, quality.fit_outliers(stats)).collect()
        assert len(rows) == n
        assert all(r.base_failed and not r.kept for r in rows if r.doc_id != 8)


def test_every_document_has_a_verdict(spark, sf0001):
    rows = quality_verdicts(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows[:40]:
        want = plain_statistics(texts[r.doc_id])
        assert {k: r[k] for k in want} == want
