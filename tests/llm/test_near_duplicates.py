from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from clickweave.llm import near_duplicates as nd
from clickweave.llm.graph import components
from clickweave.plans.lineage import cut
from tests.llm.data import documents, odd_documents, prose


def shingles(text):
    w = text.split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return (a & b).total() / (a | b).total()


def changed(text, places):
    words = text.split()
    for p in places:
        words[p % len(words)] = "changed"
    return " ".join(words)


def test_signatures_agree_as_often_as_texts_are_similar():
    a = [prose(i, n) for i in range(60) for n in (12, 150, 1500)]
    b = [changed(t, range(3, len(t.split()), 45)) for t in a]
    exact = nd.similarities(pa.array(a), pa.array(b))
    assert np.allclose(exact, [similarity(x, y) for x, y in zip(a, b)])
    equal = (nd.dart_signatures(pa.array(a)) == nd.dart_signatures(pa.array(b))).mean(axis=1)
    assert abs((equal - exact).mean()) < 0.02
    assert abs(equal - exact).max() < 0.2


def test_weights_count():
    a, b = "a b c d e " * 10, "a b c d e " * 20
    assert abs(nd.similarities(pa.array([a]), pa.array([b]))[0] - similarity(a, b)) < 1e-9


def groups_of_all_pairs(texts):
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    want = defaultdict(set)
    for i, p in enumerate(parent):
        want[p].add(i)
    return sorted(map(sorted, want.values()))


def groups_found(spark, texts):
    docs = documents(spark, texts)
    got = defaultdict(set)
    for r in docs.withColumn("key", nd.text_key(docs.text)).join(nd.duplicate_groups(docs), "key").collect():
        got[r.group_id].add(r.doc_id)
    assert all(k == min(v) for k, v in got.items())
    return sorted(map(sorted, got.values()))


def test_groups_equal_those_of_all_pairs(spark):
    texts = [prose(i, 200) for i in range(12)]
    for i in range(6):
        texts += [changed(texts[i], range(k, k + n)) for k in (10, 60) for n in (1, 4)] + [texts[i]]
    texts += [texts[0] + " " + prose(99, 300)]
    assert groups_found(spark, texts) == groups_of_all_pairs(texts)


def test_texts_that_are_similar_to_no_hub_are_linked(spark, monkeypatch):
    # Each family is too far from the others, which share most of its bands, and has two texts that are close.
    base, texts = prose(5, 300), []
    for family in range(40):
        places = [(family * 7 + 60 * k) % 300 for k in range(5)]
        one = " ".join(f"f{family}" if i in places else w for i, w in enumerate(base.split()))
        texts += [one, changed(one, [places[0] + 20, places[1] + 25])]
    want = groups_of_all_pairs(texts)
    assert len(want) > 10 and max(map(len, want)) > 1
    for block in (1 << 20, 1 << 14):
        monkeypatch.setattr(nd, "BLOCK_BYTES", block)
        assert groups_found(spark, texts) == want


def test_blocks_of_texts_are_compared_exactly():
    a = [prose(i % 5, 40 + i) for i in range(20)] + ["", None, "one"]
    b = [changed(t or "", [7]) if t else t for t in a] + ["one"]
    want = [[similarity(x or "", y or "") >= 0.8 if x and y else False for y in b] for x in a]
    assert nd.linked(pa.array(a), pa.array(b)).tolist() == want


def test_odd_rows_and_an_empty_table(spark):
    groups = nd.duplicate_groups(odd_documents(spark)).collect()
    assert sorted((r.group_id is None, r.group_id or 0) for r in groups) == [
        (False, 0), (False, 2), (False, 3), (False, 4), (False, 7), (False, 8), (True, 0)
    ]
    assert nd.duplicate_groups(odd_documents(spark).limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}
    assert found == want


def test_each_python_function_runs_once_per_row(spark, monkeypatch, capsys):
    plans = []

    def noted(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return cut(df)

    monkeypatch.setattr(nd, "cut", noted)
    nd.duplicate_groups(documents(spark, [changed(prose(1, 200), range(i)) for i in range(9)]))
    assert any("ArrowEvalPython" in plan for plan in plans)
    assert all(plan.count("ArrowEvalPython") <= 1 for plan in plans)
