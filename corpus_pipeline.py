"""The corpus pipeline: from raw documents to token ids, in stages that each read the last one's table.

``STAGES`` lists the stages; each takes the session, the documents that are left
and the data folder. All but the last return the columns of their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import byte_bpe, contamination, near_duplicates, quality, secrets
from clickweave.llm.queries import rank_file
from clickweave.llm.rows import ROW, document_key, packed, text_key
from clickweave.llm.session import configure
from clickweave.plans.lineage import cut
from clickweave.session import shared_dir
from clickweave.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null and empty texts have too few words."""
    configure(spark)
    rows = docs.select(
        packed(docs),
        F.col("lang").alias("lang"),
        F.col("source").alias("source"),
        quality.text_statistics(F.col("text")).alias("s"),
    )
    stats = cut(rows.select("lang", "source", "s.*"))
    judged = quality.judge(rows.select(ROW, "lang", "source", "s.*"), quality.fit_outliers(stats))
    return judged.where("kept").select(f"{ROW}.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, once."""
    configure(spark)
    groups = near_duplicates.duplicate_groups(docs)
    firsts = groups.where(F.col("key") == F.col("first_key")).select("key")
    rows = docs.select(packed(docs), text_key(F.col("text")).alias("key"))
    order = F.struct(F.col(ROW)["doc_id"].isNull(), F.col(ROW)["doc_id"])
    one = rows.groupBy("key").agg(F.min_by(ROW, order).alias(ROW))
    return one.join(firsts, "key", "left_semi").select(f"{ROW}.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table, with all copies; null texts contain none."""
    configure(spark)
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = contamination.contaminated(docs, items).select("key").distinct()
    rows = docs.select(packed(docs), document_key("doc_id", "text").alias("key"))
    return rows.join(leaks, "key", "left_anti").select(f"{ROW}.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mask in place of each credential in the texts; every row stays, null texts and copies too."""
    configure(spark)
    rows = docs.select(packed(docs), document_key("doc_id", "text").alias("key"))
    found = rows.join(secrets.masks(secrets.credential_spans(docs)), "key", "left")
    text = secrets.redacted(F.col(f"{ROW}.text"), F.col("masks"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"{ROW}.`{c}`") for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text: ``doc_id, ids`` (packed unsigned 32-bit integers) and ``n_tokens``."""
    configure(spark)
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_rank_file(spark, rank_file()))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_first_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; their tables go into a new folder of the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
