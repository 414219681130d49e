import numpy as np
import pyarrow as pa

from clickweave.llm import language_id
from clickweave.llm.queries import predicted_languages
from tests.llm.data import documents, odd_documents, prose


def test_counts_fold_case_and_stop_at_row_ends():
    counts = np.concatenate(list(language_id.gram_counts(pa.array(["Ab", "ab", "a", "b", None, "a1b", "a b"]))))
    assert (counts[0] == counts[1]).all() and (counts[5] == counts[6]).all()
    assert counts.sum(axis=1).tolist() == [3, 3, 1, 1, 0, 6, 6]
    assert counts[0].sum() == counts[2].sum() + counts[3].sum() + 1


def test_a_long_text_is_counted_in_pieces(monkeypatch):
    texts = pa.array([prose(1, 300), "é", None, prose(2, 200)])
    whole = np.concatenate(list(language_id.gram_counts(texts)))
    for piece in (1, 2, 5, 64):
        monkeypatch.setattr(language_id, "PIECE", piece)
        assert (np.concatenate(list(language_id.gram_counts(texts))) == whole).all()


def test_held_out_documents_get_their_language(spark, sf001):
    rows = predicted_languages(spark, sf001).collect()
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(langs)
    held = [r for r in rows if r.held_out]
    assert len(held) > 150
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_text_unlike_all_languages_is_rejected_and_odd_rows_are_undetermined(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = language_id.fit(docs)
    odd = documents(spark, ["漢字漢字仮名交文" * 9, "12 345 !?", " ", None, ""])
    got = [r.p for r in odd.select("doc_id", language_id.predict(odd.text, model).alias("p")).orderBy("doc_id").collect()]
    assert got[0].lang in model.languages and not got[0].accepted
    assert [tuple(p) for p in got[1:]] == [("und", 0.0, False)] * 4


def test_nothing_to_learn_from(spark):
    model = language_id.fit(odd_documents(spark).limit(0))
    odd = odd_documents(spark)
    assert {r.p.lang for r in odd.select(language_id.predict(odd.text, model).alias("p")).collect()} == {"und"}
