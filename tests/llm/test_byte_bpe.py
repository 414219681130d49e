import hashlib

import numpy as np
import pytest

from clickweave.llm import byte_bpe
from clickweave.llm.queries import rank_file, token_digests
from tests.llm.data import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def ranks():
    with open(rank_file(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(ranks)


@pytest.mark.parametrize(
    "text",
    ["", "it's 12 o'clock", "<|endoftext|>", "a b\n\n " * 40_000, "x" * 150_000, "y" + " " * 90_000 + "z" + "\n" * 70_000],
    ids=["empty", "short", "special", "long", "one word", "runs"],
)
def test_ids_equal_those_of_the_uncut_text(codec, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == codec.encoding.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_a_run_of_blanks_too_long_for_the_pattern_matcher(codec):
    text = "a" + " " * 2_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_odd_rows_and_an_empty_table(spark, ranks):
    encoded = byte_bpe.encode_texts(odd_documents(spark), ranks)
    rows = byte_bpe.decode_ids(encoded, ranks).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for t in ODD_TEXTS)
    assert byte_bpe.encode_texts(odd_documents(spark).limit(0), ranks).count() == 0


def test_round_trip_of_the_whole_table(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = token_digests(spark, sf0001).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()
    }
