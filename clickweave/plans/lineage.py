"""Cut long lineages into the shared checkpoint folder.

Reliable checkpoints survive a lost executor; local checkpoints would not, so
they are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set under ``spark.checkpoint.dir`` when not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and restart lineage from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
