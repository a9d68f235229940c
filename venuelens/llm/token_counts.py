"""Token counts of documents under a sentencepiece model, without keeping the tokens."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.tables import read
from venuelens.llm.words import blocks

CONTEXT_TOKENS = 4096
BATCH_BYTES = 1 << 20
LONG_TEXT = 1 << 16
_CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")


@lru_cache(maxsize=4)
def _load(path: str):
    """The model, and whether none of its pieces goes past a space that follows something else."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    return model, not any("▁" in x for x in pieces)


def split_long(text: str, size: int = LONG_TEXT) -> list[str]:
    """Cut a text at single spaces between visible ASCII characters, about every ``size`` characters.

    The space at a cut is left out, since the model puts one before each text.
    """
    parts, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def count_tokens(text: Column, model_path: str) -> Column:
    """Number of tokens of each text, with no begin or end token; null counts as empty."""

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        model, safe = _load(model_path)
        out = []
        for block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", BATCH_BYTES):
            parts = [split_long(x or "") if safe else [x or ""] for x in block["text"].to_pylist()]
            sizes = iter([len(x) for x in model.encode([p for x in parts for p in x], num_threads=1)])
            out += [sum(next(sizes) for _ in x) for x in parts]
        return pa.array(out, pa.int64())

    return lengths(text)


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Count every document's tokens: ``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens``
    and ``over_limit``, whether they exceed a context of 4096.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = read(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
