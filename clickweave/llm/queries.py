"""Jobs that bind a data folder's tables to the corpus operators and report on every row."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    byte_bpe,
    contamination,
    hidden_markov,
    language_id,
    licenses,
    manifest,
    middle_fill,
    near_duplicates,
    quality,
    repeated_lines,
    secrets,
    subword_quality,
    warc,
)
from clickweave.llm.rows import document_key, text_key
from clickweave.plans.lineage import cut
from clickweave.llm.session import configure
from clickweave.session import shared_dir
from clickweave.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
# Documents with at least this probability of a good label count as good.
GOOD = 0.7


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{RANK_FILE}"


def _remainder_is_two(parts: int) -> Column:
    """True for the documents held out from learning, one in ``parts`` by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, data_dir, "documents").withColumn("held_out", _remainder_is_two(4))
    model = language_id.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, under a model learned from six sevenths of them."""
    docs = _read(spark, data_dir, "documents")
    training = docs.where(~_remainder_is_two(7))
    model = hidden_markov.fit(training, hidden_markov.corpus_counts(training))
    return hidden_markov.score(docs, model).select(
        "doc_id",
        _remainder_is_two(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.states.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return repeated_lines.without_repeats(_read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence texts in every document; null and an empty list where there are none."""
    docs = _read(spark, data_dir, "documents")
    found = licenses.found_licenses(docs, licenses.known_licenses(spark))
    keyed = docs.select("doc_id", document_key("doc_id", "text").alias("key"))
    none = F.array().cast("array<string>")
    return keyed.join(found, "key", "left").select("doc_id", "license", F.coalesce("in_lines", none).alias("in_lines"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The last equals the digest of the text's own bytes, as nothing is lost on the way.
    """
    docs = _read(spark, data_dir, "documents")
    ranks = byte_bpe.read_rank_file(spark, rank_file(tokenizer_dir))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per certain kind, their digest, and all spans as text."""
    docs = _read(spark, data_dir, "documents")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    found = docs.select("doc_id", document_key("doc_id", "text").alias("key")).join(
        secrets.credential_spans(docs), "key", "left"
    )
    return found.select(
        "doc_id",
        *[F.when(F.col("spans").isNull(), F.lit(0).cast("long")).otherwise(count(k)).alias(f"n_{k}") for k in secrets.BASE],
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, whether the fixed rules fail it, and the final verdict."""
    docs = _read(spark, data_dir, "documents")
    stats = docs.select("doc_id", "lang", "source", quality.text_statistics(F.col("text")).alias("s"))
    stats = cut(stats.select("doc_id", "lang", "source", "s.*"))
    judged = quality.judge(stats, quality.fit_outliers(stats))
    return judged.drop("lang", "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of every document, ``doc_id, group_id``, and whether it is the one to keep."""
    docs = _read(spark, data_dir, "documents")
    groups = near_duplicates.duplicate_groups(docs)
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keyed.join(groups, "key").select(
        "doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("is_first")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item: ``doc_id, item_id, containment``."""
    docs, items = _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")
    return contamination.contaminated(docs, items).select("doc_id", "item_id", "containment")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the archives, and read each page's record back by its address.

    The archives go into a new folder of the shared one.
    """
    pages = _read(spark, data_dir, "pages")
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    return warc.read_records(warc.look_up(pages, folder, index), folder).drop("payload")


def middle_fill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the digest of the text rebuilt from it."""
    docs = _read(spark, data_dir, "documents")
    made = docs.select(
        "doc_id", middle_fill.rearranged(F.col("text"), middle_fill.hashed_numbers(F.col("doc_id"))).alias("m")
    )
    return made.select(
        "doc_id",
        "m.n",
        "m.form",
        F.length("m.prefix").cast("long").alias("prefix_chars"),
        F.length("m.middle").cast("long").alias("middle_chars"),
        F.sha2("m.output", 256).alias("output_sha256"),
        F.sha2(middle_fill.restored(F.col("m.output"), F.col("m.form")), 256).alias("restored_sha256"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's digests for every document, and whether a copy with some changed rows passes.

    The copy differs in ``n_chars`` of about one document in seven; their proofs must fail.
    """
    docs = _read(spark, data_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    fields = lambda n_chars: [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]
    leaf = manifest.leaf_digest(fields(F.col("n_chars")))
    leaves = docs.select(
        F.col("lang").alias("tree"),
        F.col("doc_id").alias("id"),
        leaf.alias("digest"),
        F.when(changed, manifest.leaf_digest(fields(F.col("n_chars") + 1))).alias("changed"),
    )
    folded = manifest.folded(F.coalesce("changed", "digest"), F.col("path"))
    return manifest.proofs(leaves).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels of three quarters of them."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    training = docs.where(~_remainder_is_two(4)).select("doc_id", "text").join(known, "doc_id")
    model = subword_quality.fit(training)
    scored = docs.select(
        "doc_id", _remainder_is_two(4).alias("held_out"), subword_quality.probability(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
