import corpus_pipeline
from tests.llm.data import documents, odd_documents, prose


def test_stages_keep_columns_and_drop_what_they_should(spark, sf0001, scratch_dir):
    good = [prose(i, 120) for i in range(5)]
    leak = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first().text
    # The credential is made up for the test.
    texts = [*good, good[0], good[1] + " end", f"{prose(9, 80)} {leak}", prose(10, 90) + " token=abcdefghijklmnop", "short"]
    docs = documents(spark, texts)
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.columns
        stage(spark, docs, sf0001).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        if n == 3:
            assert docs.where("doc_id = 8").first().text.endswith(" [SECRET]")
        if n < 4:
            assert docs.columns == before
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 2, 3, 4, 8]


def test_odd_rows_and_empty_tables_pass_every_stage(spark, sf0001):
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_documents(spark), sf0001).collect()
        assert stage(spark, odd_documents(spark).limit(0), sf0001).collect() == []


def test_repeated_rows_leave_one(spark, sf0001):
    left = corpus_pipeline.keep_first_copies(spark, odd_documents(spark), sf0001).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left) == [-1, 0, 2, 3, 4, 7, 8]
