"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Encoded ids travel as packed little-endian unsigned 32-bit integers in one
binary value per text, the layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

if TYPE_CHECKING:
    import tiktoken

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts are cut at safe boundaries into stretches of about this many characters.
STRETCH = 1 << 16


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file; its size is that of one vocabulary (about 1 MB).

    A path with a scheme is read by Spark, any other from the local disk.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from lines of base64 and number."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line.strip())}


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a long text where white space follows other characters.

    No alternative of the split pattern continues from other characters into
    white space, and none looks back, so such a cut never changes the ids.
    """
    safe = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
    at = 0
    while len(text) - at > size:
        cut = safe.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class Codec:
    """tiktoken over one vocabulary, safe for texts of any length."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        self.table = parse_ranks(ranks)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.table, special_tokens={}
        )

    @cached_property
    def single(self) -> tiktoken.Encoding:
        """Takes its whole input as one match of the split pattern; made only for texts that need it."""
        import tiktoken

        return tiktoken.Encoding("single", pat_str=r"[\s\S]+", mergeable_ranks=self.table, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        for stretch in stretches(text) if len(text) > STRETCH else (text,):
            run = regex.search(r"\p{White_Space}{%d,}" % STRETCH, stretch) if len(stretch) > STRETCH else None
            if run:
                # tiktoken's pattern matcher overflows on such runs. The pattern takes a run
                # whole at the end of the text, and else leaves its last character to what follows.
                end = run.end() if run.end() == len(stretch) else run.end() - 1
                ids += self.encoding.encode_ordinary(stretch[: run.start()])
                ids += self.single.encode_ordinary(stretch[run.start() : end])
                stretch = stretch[end:]
            ids += self.encoding.encode_ordinary(stretch)
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The raw bytes that packed ids stand for."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_texts(df: DataFrame, ranks: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the packed token ids of the whole text.

    Strings of special tokens are ordinary text. A null or empty text has empty
    ``ids``. Repeated rows each keep their row; other columns are not read.
    """
    kind = df.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for batch in batches:
            ids = [codec.encode(x.as_py() or "") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    return df.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids binary")


def decode_ids(df: DataFrame, ranks: bytes, *, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """All columns and ``out``, the raw bytes that the packed ids stand for.

    Bytes, not text: a single token may end inside a character. Null ids give no bytes.
    """
    schema = StructType([*df.schema.fields, StructField(out, BinaryType())])
    at = df.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for batch in batches:
            texts = [codec.decode(x.as_py() or b"") for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, out]
            )

    return df.mapInArrow(decode, schema)
