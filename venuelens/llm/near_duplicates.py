"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles.  Each shingle deals out
exponentially spaced points to random registers, and a register keeps the
smallest, on a logarithmic scale.  Like sets have like registers, and merging two
sketches register by register gives that of the union.

Documents that agree in a band of registers are candidates.  Most of them only
share a passage: shingles that no other candidate has cannot match, and a
document with too many of these is out.  Of the others, each is compared with the
most typical members of its band; where this leaves a band apart, those that have rare
shingles in common are compared too.  A comparison first estimates the similarity from the registers by likelihood and,
unless that rules a link out, then counts the common shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.bit_filter import bit_filter
from venuelens.llm.hash_counts import PACKED, CountReader, pack_counts, save_counts, shard_bits
from venuelens.llm.set_join import (
    SIMILARITY, as_lists, flat, meeting, prefix_keys, similar, size_class, slices, with_members,
)
from venuelens.llm.tables import read, written
from venuelens.llm.words import NOT_SPACE, Words, blocks, mix
from venuelens.operators.graph import connected_components
from venuelens.sources.sinks import work_dir

SHINGLE = 5
REGISTERS = 128
BAND = 4
#: Registers hold whole powers of this base, shifted so that they are positive.
BASE, SHIFT = 1.001, 20.0
#: One sketch in this many has a register whose points all lie beyond the last one dealt; it stays 0.
_CERTAIN = 10_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in a row, and where each text's begin.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    words = Words(texts, NOT_SPACE)
    hashes, at = words.grams(SHINGLE)
    rows = words.row[at]
    for n in range(1, SHINGLE):
        short, at = words.grams(n)
        mine = words.count[words.row[at]] == n
        hashes, rows = np.concatenate([hashes, short[mine]]), np.concatenate([rows, words.row[at[mine]]])
    one = np.unique(hashes ^ mix(rows.astype(np.uint64)), return_index=True)[1]
    one = one[np.argsort(rows[one], kind="stable")]
    return hashes[one], np.searchsorted(rows[one], np.arange(len(texts) + 1))


def sketch(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The registers of each set ``hashes[cuts[i]:cuts[i + 1]]``; an empty set has zeros."""
    size = np.diff(cuts)
    least = np.full(len(size) * REGISTERS, np.inf)
    row = np.repeat(np.arange(len(size)), size)
    # Beyond this point every register of the set surely has one already.
    last = (np.log(REGISTERS * _CERTAIN) / np.maximum(size, 1))[row]
    seed, at = hashes, np.zeros(len(hashes))
    while len(seed):
        seed = seed + _STEP
        drawn = mix(seed)
        at = at - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        live = at <= last
        seed, at, row, last = seed[live], at[live], row[live], last[live]
        np.minimum.at(least, row * REGISTERS + (drawn[live] & np.uint64(REGISTERS - 1)).astype(np.int64), at)
    with np.errstate(divide="ignore"):
        scaled = np.floor(1 - np.log(least / SHIFT) / np.log(BASE))
    return np.clip(scaled, 0, 65535).astype(np.uint16).reshape(-1, REGISTERS)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from how many registers are greater, smaller and equal."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
    up, down = chance(u - (1 - u) * j), chance(1 - u - u * j)
    same = np.maximum(1 - up - down, 1e-12)
    likely = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(same)
    return j[np.arange(len(j)), likely.argmax(axis=1)]


def describe_sets(documents: DataFrame) -> DataFrame:
    """``row_hash``, ``doc_id``, ``set_id`` (null without shingles), ``n_shingles`` and the hash of each ``band``."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, cuts = shingles(block["text"])
            size = np.diff(cuts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + _STEP))])
            set_id = mix(sums[cuts[1:]] - sums[cuts[:-1]] + size.astype(np.uint64))
            registers = sketch(hashes, cuts).reshape(len(size), -1, BAND).astype(np.uint64)
            bands = np.full(registers.shape[:2], 0, np.uint64) + np.arange(registers.shape[1], dtype=np.uint64)
            for i in range(BAND):
                bands = mix(bands * _STEP + registers[:, :, i])
            yield pa.RecordBatch.from_arrays([
                block["row_hash"], block["doc_id"], pa.array(set_id.view(np.int64), mask=size == 0), pa.array(size.astype(np.int64)),
                as_lists(bands.ravel(), np.arange(len(size) + 1) * bands.shape[1]),
            ], ["row_hash", "doc_id", "set_id", "n_shingles", "bands"])

    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_hash"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keyed.mapInArrow(describe, "row_hash long, doc_id long, set_id long, n_shingles long, bands array<long>")


def _candidate_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingles of the texts whose ``row_hash`` is in ``wanted``: ``set_id``, ``size``, ``members``, ``registers``."""
    shared = documents.sparkSession.sparkContext.broadcast(bit_filter(wanted, "row_hash"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maybe = batch.filter(pa.array(shared.value.has(batch["row_hash"].to_numpy())))
            for block in blocks([maybe], "text"):
                hashes, cuts = shingles(block["text"])
                registers = pa.array([x.tobytes() for x in sketch(hashes, cuts)], pa.binary())
                yield pa.RecordBatch.from_arrays([block["row_hash"], as_lists(hashes, cuts), registers], ["row_hash", "members", "registers"])

    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    found = keyed.mapInArrow(cut, "row_hash long, members array<long>, registers binary").join(wanted, "row_hash")
    return found.dropDuplicates(["set_id"]).select("set_id", F.size("members").alias("size"), "members", "registers")


def _drop_unshared(sets: DataFrame) -> DataFrame:
    """Keep only shingles that two sets have, rare ones first, and sets that can still reach the similarity with these."""
    spark = sets.sparkSession
    bits = shard_bits(8 * (sets.agg(F.sum(F.size("members"))).first()[0] or 0))
    only = lambda batches: (flat(x["members"])[0] for x in slices(batches))
    packed = sets.select("members").mapInArrow(lambda batches: pack_counts(only(batches), bits), PACKED)
    files = save_counts(packed, bits, work_dir(spark, "shingle-counts"), "shingles")

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CountReader(files)
        for part in slices(batches):
            hashes, cuts = flat(part["members"])
            distinct, which = np.unique(hashes, return_inverse=True)
            times = reader.find(distinct)[1][which]
            row = np.repeat(np.arange(part.num_rows), np.diff(cuts))
            order = np.lexsort((hashes, times, row))
            order = order[times[order] > 1]
            cuts = np.searchsorted(row[order], np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part["set_id"], part["size"], as_lists(hashes[order], cuts), *part.columns[3:]], part.schema.names)

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sets.schema)
    return sets.mapInArrow(drop, kind).where(100 * F.size("members") >= SIMILARITY * F.col("size"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``src``, ``dst`` whose sets are similar."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes = [part[f"{x}_size"].to_numpy().astype(float) for x in "ab"]
            registers = [np.frombuffer(b"".join(part[f"{x}_registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in "ab"]
            near = estimate_similarity(*registers, *sizes)
            # Seven standard errors below the similarity asked for.
            maybe = np.flatnonzero(near >= SIMILARITY / 100 - 7 * np.sqrt(0.25 / REGISTERS))
            part = part.take(pa.array(maybe))
            yield part.select(["src", "dst"]).filter(pa.array(similar(part)))

    both = with_members(pairs, sets, "registers")
    return both.mapInArrow(compare, "src long, dst long")


def _pairs_apart(sets: DataFrame) -> DataFrame:
    """Pairs from different components that may be similar, found by their rarest shingles.

    Rare shingles keep these pairs few also in a large group of copies.
    """
    keys = written(prefix_keys(sets, "component"), "rare-shingles")
    apart = (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component"))
    pairs = keys.alias("a").join(keys.alias("b"), meeting("a", "b") & apart)
    return pairs.select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    ``documents`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``row_hash`` (of id and text), ``n_shingles``, ``component_id``, the smallest id that links
    reach, ``kept``, whether that is the document's own, and ``chosen``.  Texts without words
    are linked with nothing.  Rows without an id link others, but have the id of
    their component only if it has any; rows with the same id are kept or not
    together.  Of each component only one row and its exact repeats are chosen,
    by the smallest id and then ``row_hash``; rows without an id come last.  Two sets at the similarity asked for share no band once in
    200,000 times.
    """
    described = written(describe_sets(documents), "shingle-sets")
    known = described.where("set_id is not null")
    sets = known.groupBy("set_id").agg(F.min_by(F.struct("row_hash", "bands"), "row_hash").alias("_one"))
    sets = written(sets.select("set_id", "_one.*"), "distinct-sets")
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    full = written(bands.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1").select("band"), "full-bands")
    members = written(bands.join(full, "band"), "band-members")

    wanted = sets.select("set_id", "row_hash").join(members.select("set_id").distinct(), "set_id")
    candidates = written(_candidate_sets(documents, written(wanted, "candidates")), "candidate-sets")
    likely = written(_drop_unshared(candidates), "likely-sets")
    likely = written(_drop_unshared(likely), "likelier-sets")

    # Among members of about one size, that with the largest part of shared shingles is the most typical.
    weighed = likely.select("set_id", "size", F.size("members").alias("shared"), size_class(F.col("size")).alias("class"))
    weighed = written(members.join(weighed, "set_id"), "weighed-members")
    typical = weighed.groupBy("band", "class").agg(F.max(F.struct(F.col("shared") / F.col("size"), "size", "set_id")).alias("_top"))
    near = F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1)).alias("class")
    typical = written(typical.select("band", F.col("_top.set_id").alias("dst"), near), "typical-members")
    pairs = weighed.join(typical, ["band", "class"]).where("set_id <> dst").select(F.col("set_id").alias("src"), "dst").distinct()
    links = written(_linked(pairs, likely), "links")
    vertices = likely.select(F.col("set_id").alias("id"))
    groups = written(connected_components(vertices, links), "link-groups")

    placed = weighed.join(groups.withColumnRenamed("id", "set_id"), "set_id")
    apart = placed.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a <> _b").select("band")
    apart = placed.join(apart, "band").select("set_id", "size", "component").distinct().join(likely.select("set_id", "members"), "set_id")
    more = written(_linked(_pairs_apart(apart), likely), "more-links")
    if not more.isEmpty():
        groups = written(connected_components(vertices, links.unionByName(more)), "link-groups")

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")
    lowest = known.groupBy("set_id").agg(F.min(place).alias("_first"))
    lowest = lowest.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = written(lowest, "set-groups")
    first = lowest.groupBy("component").agg(F.min("_first").alias("_one"))
    of_set = lowest.join(first, "component").select("set_id", F.col("_one.doc_id").alias("component_id"), F.col("_one.row_hash").alias("_chosen"))
    of_set = written(of_set, "set-components")
    told = described.select("doc_id", "row_hash", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return told.select(
        "doc_id", "row_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        F.coalesce(F.col("row_hash") == F.col("_chosen"), F.lit(True)).alias("chosen"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and which document of each to keep."""
    return near_duplicates(read(spark, root, "documents")).drop("row_hash", "chosen")
