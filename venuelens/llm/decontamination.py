"""Find benchmark passages in documents by winnowed fingerprints.

A window is ten words in a row of a benchmark item, or a whole shorter item.
The smallest hash of the eight-word runs in each place of ten words is its
fingerprint.  Two equal windows have equal fingerprints, so none is missed, and
neighbouring windows mostly share theirs.  Documents and items are joined on
fingerprints, and each hit is extended to the windows around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.bit_filter import bit_filter
from venuelens.llm.tables import read, written
from venuelens.llm.words import ALPHANUMERIC, Words, blocks, gram_hashes

WINDOW = 10
RUN = 8


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``size`` words: first word, hash and fingerprint.  A short window is its own fingerprint."""
    whole, at = words.grams(size)
    if size < WINDOW:
        return at, whole, whole
    runs = gram_hashes(words.hash, RUN)
    least = runs[at]
    for i in range(1, WINDOW - RUN + 1):
        least = np.minimum(least, runs[at + i])
    return at, whole, least


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all items: ``item_id``, ``window``, ``fingerprint`` and ``size`` in words."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block["text"], ALPHANUMERIC)
            for size in range(1, WINDOW + 1):
                at, whole, least = _windows(words, size)
                mine = np.ones(len(at), bool) if size == WINDOW else words.count[words.row[at]] == size
                yield pa.RecordBatch.from_arrays([
                    block["item_id"].take(pa.array(words.row[at[mine]])), pa.array(whole[mine].view(np.int64)),
                    pa.array(least[mine].view(np.int64)), pa.array(np.full(mine.sum(), size, np.int32)),
                ], ["item_id", "window", "fingerprint", "size"])

    named = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return named.mapInArrow(cut, "item_id string, window long, fingerprint long, size int")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a benchmark window, and in which items the windows occur.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns one row per input row: ``doc_id``, ``row_hash`` (of id and
    text), ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as sorted strings)
    and ``contaminated``.  Null and empty texts have no words.  Windows of items
    without an id count for ``n_hit`` only.
    """
    spark = documents.sparkSession
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(bit_filter(windows, "fingerprint"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block["text"], ALPHANUMERIC)
            found = []
            for size in sizes:
                at, whole, least = _windows(words, size)
                maybe = shared.value.has(least)
                found.append((at[maybe], whole[maybe], least[maybe], np.full(maybe.sum(), size, np.int32)))
            at, whole, least, size = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.argsort(words.row[at], kind="stable")
            at, whole, least, size = at[order], whole[order], least[order], size[order]
            hits = pa.StructArray.from_arrays([
                pa.array((at - words.first[words.row[at]]).astype(np.int32)), pa.array(whole.view(np.int64)),
                pa.array(least.view(np.int64)), pa.array(size.astype(np.int32)),
            ], ["start", "window", "fingerprint", "size"])
            ends = np.searchsorted(words.row[at], np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], block["row_hash"], pa.array(words.count.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), hits)],
                ["doc_id", "row_hash", "n_words", "hits"],
            )

    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = written(keyed.mapInArrow(
        scan, f"doc_id {kind}, row_hash long, n_words long, hits array<struct<start int, window long, fingerprint long, size int>>"
    ), "scanned-documents")

    # Windows that occur in the same items share an entry, so that a passage of many items isn't listed item by item.
    entries = windows.groupBy("fingerprint", "window", "size").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    entries = written(entries.withColumn("items_hash", F.xxhash64("items")), "benchmark-entries")
    hits = scanned.where(F.size("hits") > 0).select("row_hash", F.inline("hits")).distinct()
    hits = hits.join(entries.drop("items"), ["fingerprint", "window", "size"]).select("row_hash", "start", "size", "items_hash")
    in_order = Window.partitionBy("row_hash").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.col("start") + F.col("size")).over(in_order), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest("start", "_reached"))
    per_row = written(hits.withColumn("_reached", reached).groupBy("row_hash").agg(
        F.sum(fresh).alias("n_hit"), F.array_sort(F.collect_set("items_hash")).alias("sets")
    ), "benchmark-hits")
    lists = entries.select("items_hash", "items").dropDuplicates(["items_hash"])
    named = per_row.select("sets").distinct().withColumn("items_hash", F.explode("sets")).join(lists, "items_hash")
    named = named.select("sets", F.explode("items").alias("item")).groupBy("sets").agg(F.array_sort(F.collect_set("item")).alias("items"))
    told = per_row.join(named, "sets", "left").drop("sets")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.drop("hits").join(told, "row_hash", "left").select(
        "doc_id", "row_hash", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        items.alias("items"), (n_hit > 0).alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
