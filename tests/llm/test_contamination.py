from clickweave.llm.contamination import contaminated
from tests.llm.data import documents, odd_documents, prose


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_results_equal_exact_containment_of_all_pairs(spark):
    tests = [prose(i, n) for i, n in enumerate((4, 9, 15, 30, 33, 60, 300, 9_000))] + [None, ""]
    texts = [prose(100 + i, 50) for i in range(4)] + [None, ""]
    for i, t in enumerate(tests[:-2]):
        words = t.split()
        texts += [f"{prose(200 + i, 3_000)} {t} {prose(300 + i, 700)}", t, " ".join(words[: len(words) * 9 // 10])]
        texts += [" ".join([*words[: len(words) // 2], prose(400 + i, 40), *words[len(words) // 2 :]])]
    want = set()
    for d, text in enumerate(texts):
        for i, t in enumerate(tests):
            s = shingles(t)
            if s and len(s & shingles(text)) / len(s) >= 0.8:
                want.add((d, i))
    found = contaminated(documents(spark, texts), items(spark, tests)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert len(found) == len(want) > 15


def test_odd_rows_and_empty_tables(spark):
    tests = items(spark, ["same row", "no id", None, ""])
    found = contaminated(odd_documents(spark), tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(4, 0), (None, 1)}
    assert len(found) == 2
    assert contaminated(odd_documents(spark).limit(0), tests).count() == 0
    assert contaminated(odd_documents(spark), tests.limit(0)).count() == 0


def test_containment_is_computed_once_per_pair(spark, capsys):
    contaminated(documents(spark, [prose(1, 50)]), items(spark, [prose(1, 50)])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
