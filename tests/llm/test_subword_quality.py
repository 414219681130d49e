import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clickweave.llm import subword_quality
from clickweave.llm.queries import quality_scores
from tests.llm.data import documents, odd_documents, prose


def all_parts(texts):
    found = [row * subword_quality.PLACES + place for row, place in subword_quality.parts(pa.array(texts))]
    return np.sort(np.concatenate(found)).tolist()


def test_parts_are_counted_once_however_the_text_is_cut(monkeypatch):
    texts = ["ab ab cd", None, "", "é", prose(3, 400)]
    whole = all_parts(texts)
    first = [x for x in whole if x < subword_quality.PLACES]
    # 3 words, 2 pairs, 6 runs of three bytes and 5 of four.
    assert len(first) == 3 + 2 + 6 + 5
    for piece in (1, 3, 7, 100):
        monkeypatch.setattr(subword_quality, "PIECE", piece)
        assert all_parts(texts) == whole


def test_held_out_labels_are_predicted(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = quality_scores(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good = [r.score for r in held if labels[r.doc_id] == 1]
    bad = [r.score for r in held if labels[r.doc_id] == 0]
    assert len(good) > 50 and len(bad) > 10
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)
    assert sum(r.predicted == labels[r.doc_id] for r in held) > 0.9 * len(held)


def test_training_is_repeatable_and_odd_rows_have_a_score(spark, monkeypatch):
    monkeypatch.setattr(subword_quality, "STEPS", 300)
    rng = random.Random(2)
    texts = [prose(i, rng.randint(5, 40)) + (" $$" * 9 if i % 2 else "") for i in range(80)] + [None, ""]
    labelled = documents(spark, texts).withColumn("label", F.col("doc_id") % 2 * -1 + 1)
    one, two = subword_quality.fit(labelled), subword_quality.fit(labelled.repartition(5))
    assert (one.places == two.places).all() and one.start == two.start
    odd = odd_documents(spark)
    scores = odd.select("text", subword_quality.probability(F.col("text"), one).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in scores)
    assert len({r.p for r in scores if not r.text}) == 1


def test_nothing_to_learn_from(spark):
    labelled = odd_documents(spark).withColumn("label", F.lit(None).cast("int"))
    model = subword_quality.fit(labelled)
    assert {r.p for r in labelled.select(subword_quality.probability(F.col("text"), model).alias("p")).collect()} == {0.5}
