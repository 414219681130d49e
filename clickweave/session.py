"""Session settings the library relies on, and the shared folder for state and tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    * UTC session time zone: rendered date-times and hour/day buckets are UTC.
    * Adaptive execution with skew-join splitting and partition coalescing.
    * RocksDB state store: required by ``transformWithState`` and keeps large
      keyed state off the JVM heap.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without having it installed.

    Functions and classes of the package are pickled by value, so UDFs and
    stateful processors reach the workers with their code. Done once per process.
    """
    if _SHIPPED:
        return
    import clickweave
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(clickweave)
    _SHIPPED.add(1)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and intermediate tables.

    Read from ``spark.checkpoint.dir``; a job never falls back to a machine-local
    temporary folder, because executors on other hosts could not see it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")
