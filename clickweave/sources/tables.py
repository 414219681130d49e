"""Parquet tables under a data folder, read under their declared schemas.

A batch read checks the file schema against the declared one and rejects a
mismatch instead of coercing it. A streaming read passes the declared schema to
the file source, which fails on incompatible column types only; ingest jobs also
check each landed file with :func:`check_files`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickweave.schemas import TABLES

FOOTERS_AT_ONCE = 16
# Size of the files in one micro-batch of a stream. One larger file is a batch of its own.
BATCH_BYTES = 256 << 20


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check(actual: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and project it to its declared schema."""
    declared = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    _check(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def check_files(spark: SparkSession, files: list[str], name: str) -> None:
    """Raise :class:`SchemaMismatch` unless each file itself has the columns and types of table ``name``.

    A stream reads files under the declared schema, which would widen a smaller
    integer and fill a missing column with nulls. Only the files' footers are read.
    """
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            _check(schema, TABLES[name], file)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` of a data folder, be it one file or a folder of part files.

    A table that does not exist is an error. See :func:`read_folder_stream` for how files are taken.
    """
    path = table_path(data_dir, name)
    _check(spark.read.parquet(path).schema, TABLES[name], name)
    # The file source takes a single file only by a pattern, which also matches a folder.
    return read_folder_stream(spark, f"{path[:-1]}[{path[-1]}]", name, max_files_per_trigger=max_files_per_trigger)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a landing folder of Parquet part files holding rows of table ``name``.

    Files are taken in landing order, up to ``max_files_per_trigger`` files or else
    ``BATCH_BYTES`` per micro-batch. That bounds the rows that one key can bring to a
    stateful task at once, also when a long backlog is read.
    """
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(folder)
