"""Byte-level BPE against the public encoder for the same ranks, and back.

All texts here are made up for the tests.
"""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from venuelens.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def public(path):
    ranks = byte_pairs.load_byte_pairs(path).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    r = random.Random(3)
    mixed = ["".join(r.choice("abc dé'st  \n\t1漢🙂 \x1c.") for _ in range(r.randint(0, 70))) for _ in range(400)]
    long = ["".join(r.choice("abcdefghij") for _ in range(n)) for n in (255, 256, 257, 5000)]
    return [*mixed, *long, "", " ", "a", "a b", " a  b ", "<|endoftext|>", "x" * 40000, " " * 3000 + "y", "it's we'll", mixed[0]]


def test_ids_match_public_encoder(path, public):
    given = texts()
    ids, lengths = byte_pairs.load_byte_pairs(path).encode(given)
    ends = [0, *lengths.cumsum().tolist()]
    for i, text in enumerate(given):
        assert ids[ends[i] : ends[i + 1]].tolist() == public.encode_ordinary(text), repr(text[:80])


def test_columns_round_trip(spark, path, public):
    """Null and empty texts give no ids; repeated rows and an extra column named like a result stay."""
    given = [(i, t, "x") for i, t in enumerate([*texts(), None])]
    docs = spark.createDataFrame(given, "doc_id long, text string, ids_text string").repartition(3)
    ids = docs.withColumn("ids", byte_pairs.encode_texts(F.col("text"), path))
    found = ids.select("doc_id", "ids", byte_pairs.decode_ids(F.col("ids"), path), byte_pairs.round_trip(F.col("text"), path)).collect()
    assert len(found) == len(given)
    for doc_id, ids, data, checked in found:
        text = given[doc_id][1] or ""
        assert ids == public.encode_ordinary(text) and bytes(data) == text.encode()
        digests = [hashlib.sha256(x).hexdigest() for x in (b"".join(i.to_bytes(4, "little") for i in ids), text.encode())]
        assert list(checked) == [len(ids), *digests]
    assert docs.limit(0).select(byte_pairs.encode_texts(F.col("text"), path)).count() == 0


def test_document_round_trip(spark, sf001, path):
    found = byte_pairs.document_round_trip(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("own"))
    joined = found.join(texts, "doc_id")
    assert joined.where("own = decoded_sha256").count() == texts.count() > 0
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
