"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix and encode documents.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables.  :func:`run` writes each stage's result and reads it
back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.decontamination import find_benchmark_passages
from venuelens.llm.lookup import number_lookup
from venuelens.llm.mixing import mix_documents
from venuelens.llm.near_duplicates import near_duplicates
from venuelens.llm.quality import THRESHOLD, learn_quality, statistics_of
from venuelens.llm.tables import read, written
from venuelens.llm.token_files import read_token_files, write_token_files
from venuelens.sources.sinks import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, with the hash by which operators name them."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_hash"))


def _without(docs: DataFrame, gone: DataFrame, label: str) -> DataFrame:
    """Keyed rows whose hash isn't in ``gone``."""
    times = number_lookup(gone.select("row_hash", F.lit(1)).distinct(), label)
    return _keyed(docs).where(times("row_hash") == 0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from ``labels`` scores below the threshold."""
    _, model = learn_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(model.column(statistics_of(F.col("text"))) >= THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id, and one of repeated rows."""
    groups = written(near_duplicates(docs).select("row_hash", "chosen"), "near-duplicates")
    kept = _without(docs, groups.where("not chosen"), "near-copies")
    repeated = written(groups.where("chosen").groupBy("row_hash").count().where("count > 1").select("row_hash"), "repeated-rows")
    if not repeated.isEmpty():
        again = kept.join(repeated, "row_hash", "left_semi").dropDuplicates(["row_hash"])
        kept = kept.join(repeated, "row_hash", "left_anti").unionByName(again)
    return kept.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a ``benchmark`` item."""
    found = find_benchmark_passages(docs, read(spark, sf_dir, "benchmark")).where("contaminated")
    return _without(docs, found, "contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    copies = mix_documents(docs).groupBy("row_hash").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    times = number_lookup(copies, "copies")
    return _keyed(docs).select("row", F.explode(F.array_repeat(F.lit(0), times("row_hash")))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into token files and list what each file position holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, work_dir(spark, "tokens"), tokenizer))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
