import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickweave.llm import manifest
from clickweave.llm.queries import document_proofs
from tests.llm.data import odd_documents


def H(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(level):
    """Root of a list of digests, and for each of them the digests beside its path."""
    at, beside = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for i, p in enumerate(at):
            beside[i] += level[p ^ 1 : (p ^ 1) + 1]
        at = [p // 2 for p in at]
        level = [H(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], beside


def expected(leaves):
    """``(tree, id, digest, subroot, root, siblings)`` of each leaf, sorted."""
    names = sorted({t for t, _, _ in leaves}, key=lambda t: (t is not None, (t or "").encode()))
    of = {t: sorted((x for x in leaves if x[0] == t), key=lambda x: (x[1] is not None, x[1] or 0, x[2])) for t in names}
    trees = {t: tree([d for _, _, d in of[t]]) for t in names}
    root, tops = tree([trees[t][0] for t in names])
    return sorted(
        repr((*leaf, trees[t][0], root, "".join(beside + top)))
        for t, top in zip(names, tops)
        for leaf, beside in zip(of[t], trees[t][1])
    )


def proven(spark, leaves):
    df = spark.createDataFrame([(*x, "kept") for x in leaves], "tree string, id long, digest string, path_of string")
    rows = manifest.proofs(df).withColumn("back", manifest.folded(F.col("digest"), F.col("path"))).withColumn(
        "beside", manifest.siblings(F.col("path"))
    ).collect()
    assert all(r.back == r.root and r.path_of == "kept" for r in rows)
    return sorted(repr((r.tree, r.id, r.digest, r.subroot, r.root, r.beside)) for r in rows)


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_equals_a_plain_tree_whatever_the_slot_arrays_hold(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(levels)
    ids = [rng.choice([rng.randint(-70, 70), rng.randint(-(2**63), 2**63 - 1), None]) for _ in range(70)]
    leaves = [(rng.choice(["de", "en", "en", "", None, "é"]), i, H(str(k % 60))) for k, i in enumerate(ids)]
    # Ids that occur several times, with equal rows and with different ones.
    leaves += leaves[:5] + [("en", -3, H("a")), ("en", -3, H("b")), ("one", 63, H("c"))]
    assert proven(spark, leaves) == expected(leaves)


def test_a_single_leaf_is_its_own_root(spark):
    assert proven(spark, [(None, 5, H("x"))]) == [repr((None, 5, H("x"), H("x"), H("x"), ""))]


def test_an_empty_table_and_odd_documents(spark, scratch_dir):
    odd_documents(spark).limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert document_proofs(spark, f"{scratch_dir}/none").collect() == []
    odd_documents(spark).write.parquet(f"{scratch_dir}/odd/documents.parquet")
    rows = document_proofs(spark, f"{scratch_dir}/odd").collect()
    assert len(rows) == odd_documents(spark).count() and all(r.verified is not None for r in rows)


def test_only_changed_rows_fail(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    changed = {r.doc_id for r in docs.where(F.crc32(F.col("doc_id").cast("string")) % 7 == 0).collect()}
    assert changed
    assert {r.doc_id for r in document_proofs(spark, sf0001).collect() if not r.verified} == changed


def test_values_cannot_move_between_columns(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), ("abc", ""), (None, "-")], "a string, b string")
    digests = [r.d for r in df.select(manifest.leaf_digest([F.col("a"), F.col("b")]).alias("d")).collect()]
    assert digests == [H("2:ab1:c"), H("1:a2:bc"), H("3:abc-"), H("3:abc0:"), H("-1:-")]
