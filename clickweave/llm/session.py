"""Session settings for jobs whose rows are texts of very different lengths."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickweave import session

# Python workers get texts in batches of at most about this size.
BATCH_BYTES = 8 << 20


def configure(spark: SparkSession) -> SparkSession:
    """The library's settings, and batches for Python workers bounded by bytes instead of rows alone."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return session.configure(spark)
