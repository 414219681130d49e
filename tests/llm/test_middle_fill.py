import hashlib
import random
import re

from pyspark.sql import functions as F

from clickweave.llm import middle_fill
from clickweave.llm.queries import middle_fill_digests
from tests.llm.data import documents, odd_documents


def expected(doc_id, text):
    """``n, form, prefix, middle, output`` by plain string operations."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    one, two = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:one], units[one:two], units[two:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs):
    numbers = middle_fill.hashed_numbers(F.col("doc_id"))
    made = docs.select("doc_id", "text", middle_fill.rearranged(F.col("text"), numbers).alias("m"))
    rows = made.withColumn("back", middle_fill.restored(F.col("m.output"), F.col("m.form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r.m) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    return {r.m.form for r in rows}


def test_texts_of_letters_marks_and_other_characters_are_cut_like_plain_strings(spark):
    rng = random.Random(5)
    pieces = ["a", "Zz", "@", "[", "`", "{", " ", "\n", "é", "漢", "\U0001f600", "0", "<", ">", "P", "S"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(600)]
    assert check(documents(spark, texts + ["x<P>y", "<M>", "a<S>"])) == {"plain", "psm", "spm"}


def test_odd_rows_and_an_empty_table(spark):
    check(odd_documents(spark))
    check(odd_documents(spark).limit(0))


def test_every_document_is_restored(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    digest = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}
    rows = middle_fill_digests(spark, sf0001).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == digest
