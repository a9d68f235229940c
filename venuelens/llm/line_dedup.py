"""Remove lines that nearly repeat an earlier line of any document.

An exact set-similarity join finds them.  A line is the set of its words, in
order of rarity.  Words that no other line has cannot match, so lines with too
many of these are unique and leave early.  Similar lines share one of their rarest
words, so each line is listed under these with its size and a sketch, which rule out
nearly all others.  Only lines that are left are compared word by word: first with
the earliest one in each list and then, unless that settles it, with all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.bit_filter import bit_filter
from venuelens.llm.hash_counts import PACKED, CountReader, pack_counts, save_counts, shard_bits
from venuelens.llm.set_join import SIMILARITY, as_lists, similar, slices, with_members
from venuelens.llm.tables import read, written
from venuelens.llm.words import NOT_SPACE, Words, blocks, mix, spread
from venuelens.sources.sinks import work_dir

#: A line under one of its rare words; ``rest`` counts the shared words from this one on.
_ENTRY = np.dtype([
    ("word", "<u4"), ("line", "<i4"), ("doc_id", "<i8"), ("set_id", "<i8"), ("size", "<i4"), ("rest", "<i4"), ("sketch", "<u8", 2), ("open", "?"),
])
#: Entries of large tables are compared in so many rounds, each with its own words, so that few are on disk at once.
_ROUNDS = 4


class _Lines:
    """The lines with words in a block of texts.

    Per line: ``row`` of its text, ``number`` there, ``words`` in all, ``size`` (distinct words)
    and ``set_id``.  ``first[i]:first[i + 1]`` are the distinct words of line ``i`` in
    ``hash``, rare ones first if a reader tells how often words occur (``times``).
    """

    def __init__(self, texts: pa.Array, reader: CountReader | None = None):
        words = Words(texts, NOT_SPACE)
        breaks = np.concatenate([[0], np.cumsum(words.raw == 10)])
        number = breaks[words.start] - breaks[words.offsets[:-1]][words.row]
        new = np.ones(len(number), bool)
        new[1:] = (number[1:] != number[:-1]) | (words.row[1:] != words.row[:-1])
        line = np.cumsum(new) - 1
        distinct, which = np.unique(words.hash, return_inverse=True)
        times = reader.find(distinct)[1] if reader else np.zeros(len(distinct), np.int64)
        order = np.argsort(times, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        both = np.sort(line << 32 | place[which])
        both = both[np.flatnonzero(np.diff(both, prepend=-1))]
        at = order[both & 0xFFFFFFFF]
        self.hash, self.times = distinct[at], times[at]
        self.row, self.number, self.words = words.row[new], number[new], np.bincount(line, minlength=int(new.sum()))
        self.first = np.searchsorted(both >> 32, np.arange(len(self.row) + 1))
        self.size = np.diff(self.first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hash))])
        self.set_id = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def sketches(self) -> list[np.ndarray]:
        """Two times 64 bits per line; two lines' bits differ in no more places than their words do."""
        place = mix(self.hash) >> np.uint64(57)
        bits = np.uint64(1) << (place & np.uint64(63))
        halves = [np.where(place >> np.uint64(6) == half, bits, np.uint64(0)) for half in (0, 1)]
        return [np.bitwise_xor.reduceat(x, self.first[:-1]) if len(self.row) else x for x in halves]


def _least_common(sizes: np.ndarray) -> np.ndarray:
    """How many words similar lines have in common at least, given the sum of their sizes."""
    return -(-sizes * SIMILARITY // (100 + SIMILARITY))


def _may_match(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether entries of one word can be of similar lines, by their sizes, the words left and the sketches."""
    sizes = x["size"][a].astype(np.int64) + x["size"][b]
    common = _least_common(sizes)
    fits = np.flatnonzero(np.minimum(x["rest"][a], x["rest"][b]) >= common)
    apart = np.bitwise_count(x["sketch"][a[fits]] ^ x["sketch"][b[fits]]).sum(1)
    found = np.zeros(len(a), bool)
    found[fits] = apart <= (sizes - 2 * common)[fits]
    return found


def _earlier_matches(x: np.ndarray, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries and pair each with the earliest one of the same word that may match or, if ``every``, open ones with all.

    Entries at the same place, in documents with the same id, have no order here and are all paired.
    """
    x[:] = x[np.lexsort((x["line"], x["doc_id"]))]
    place = np.cumsum((np.diff(x["doc_id"], prepend=0) != 0) | (np.diff(x["line"], prepend=0) != 0))
    word = x["word"].astype(np.int64) << 32
    order = np.argsort(word | x["size"], kind="stable")
    x[:], place, word = x[order], place[order], word[order]
    at, size = np.arange(len(x)), x["size"].astype(np.int64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    first = np.repeat(np.minimum.reduceat(place << 32 | at, starts) & 0xFFFFFFFF, np.diff(np.append(starts, len(x))))
    hit = (place[first] < place) & _may_match(x, at, first)
    found = [] if every else [(at[hit], first[hit])]
    live = np.flatnonzero(x["open"] if every else ~hit)
    # The smaller of two similar lines has so many words left wherever they first meet.
    early = np.flatnonzero(x["rest"] >= _least_common(2 * size))
    key = word | size
    smaller = np.searchsorted(key[early], word | -(-size * SIMILARITY // 100)), np.searchsorted(key[early], key, "right")
    larger = np.searchsorted(key, key, "right"), np.searchsorted(key, word | size * 100 // SIMILARITY, "right")
    for (low, high), mine, among in ((smaller, live, early), (larger, live[np.isin(live, early)], at)):
        n = (high - low)[mine]
        for part in np.split(at[: len(mine)], np.flatnonzero(np.diff(np.cumsum(n) >> 20)) + 1):
            a, b = np.repeat(mine[part], n[part]), among[spread(low[mine[part]], n[part])]
            some = np.flatnonzero((place[b] <= place[a]) & (a != b))
            some = some[_may_match(x, a[some], b[some])]
            found.append((a[some], b[some]))
    a, b = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
    if not every:
        order = np.lexsort((place[b], a))
        a, b = a[order], b[order]
        kept = (place[a] == place[b]) | (np.diff(a, prepend=-1) != 0)
        a, b = a[kept], b[kept]
    return a, b


def _packed_words(words: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Lists of 32-bit words as binary values, which Spark passes on whole."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(words.astype(np.uint32))])


def _unpacked_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of :func:`_packed_words`, and how many each row has."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(np.uint32), np.diff(offsets) // 4


def _rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_unpacked_words(batch["rare"])[0]).astype(np.int64))], ["word"])


def _candidates(sets: DataFrame, bits: int, again: DataFrame | None = None) -> DataFrame:
    """Pairs ``a`` and ``b`` of lines that may be similar, each by document, line number and set.

    Each line is paired with the earliest such line under each of its rare words
    or, if its set is among those to look at ``again``, with all earlier ones.
    """
    broadcast = sets.sparkSession.sparkContext.broadcast
    wanted = None
    if again is not None:
        rare = sets.join(again, "set_id", "left_semi").select("rare").mapInArrow(_rare_words, "word long")
        wanted = broadcast((bit_filter(again, "set_id"), bit_filter(rare, "word")))
    rounds = _ROUNDS if bits > 3 else 1

    def pack(batches: Iterable[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in (x for x in batches if x.num_rows):
            word, n = _unpacked_words(batch["rare"])
            mine = (word >> np.uint32(32 - bits)) % rounds == turn
            if wanted:
                mine &= wanted.value[1].has(word.astype(np.int64))
            mine = np.flatnonzero(mine)
            mine = mine[np.argsort(word[mine])]
            row = np.repeat(np.arange(len(n)), n)[mine]
            entries = np.zeros(len(mine), _ENTRY)
            entries["word"] = word[mine]
            for name in ("line", "doc_id", "set_id", "size"):
                entries[name] = batch[name].to_numpy()[row]
            for i, name in enumerate(("sketch", "sketch2")):
                entries["sketch"][:, i] = batch[name].to_numpy().view(np.uint64)[row]
            entries["rest"] = batch["shared"].to_numpy()[row] - (mine - (np.cumsum(n) - n)[row])
            if wanted:
                entries["open"] = wanted.value[0].has(batch["set_id"].to_numpy())[row]
            found, cuts = np.unique(entries["word"] >> np.uint32(32 - bits), return_index=True)
            # Bytes of equal weight stand together, which compresses well.
            parts = [x.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes() for x in np.split(entries, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(parts[: len(found)], pa.binary())], ["shard", "entries"])

    def meet(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(_ENTRY.itemsize, -1).T for x in rows["entries"]]
        x = np.ascontiguousarray(np.concatenate(parts)).view(_ENTRY).ravel()
        a, b = _earlier_matches(x, wanted is not None)
        different = x["set_id"][a] != x["set_id"][b]
        sides = (("a", a[different]), ("b", b[different]))
        return pa.table({f"{side}_{name}": pa.array(x[name][i].astype(np.int64)) for side, i in sides for name in ("doc_id", "line", "set_id")})

    flat = sets.select("set_id", "first.doc_id", F.col("first.line").cast("int").alias("line"), "size", "shared", "sketch", "sketch2", "rare")
    place = lambda side: F.struct(*(F.col(f"{side}_{name}").alias(name) for name in ("doc_id", "line", "set_id"))).alias(side)
    found = None
    for turn in range(rounds):
        packed = flat.mapInArrow(lambda batches, turn=turn: pack(batches, turn), "shard long, entries binary")
        met = packed.groupBy("shard").applyInArrow(meet, ", ".join(f"{side}_{name} long" for side in "ab" for name in ("doc_id", "line", "set_id")))
        met = met.select(place("a"), place("b"))
        met = written(met, "line-pairs") if rounds > 1 else met
        found = met if found is None else found.union(met)
    return found


def repeated_lines(documents: DataFrame, least_words: int = 1) -> DataFrame:
    """Lines whose set of words has a Jaccard similarity of 0.75 or more with an earlier line's.

    ``documents`` has ``doc_id`` and ``text``.  Lines end at line feeds, and
    earlier means a smaller ``doc_id`` or the same and a smaller line number.
    Returns ``row_hash`` (of id and text), ``line`` (from 0) and ``words``.  Lines
    without words, or with fewer than ``least_words``, are left alone, as are rows
    without an id; rows with the same id and text have the same result.
    """
    spark = documents.sparkSession
    keyed = documents.where("doc_id is not null").select(F.xxhash64("doc_id", "text").alias("row_hash"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = keyed.where("text is not null")
    bits = shard_bits(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_counts((Words(x["text"], NOT_SPACE).hash for x in blocks(batches, "text")), bits)

    files = save_counts(keyed.select("text").mapInArrow(count, PACKED), bits, work_dir(spark, "line-words"), "words")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CountReader(files)
        for block in blocks(batches, "text"):
            x = _Lines(block["text"], reader)
            shared = np.add.reduceat(x.times > 1, x.first[:-1], dtype=np.int64) if len(x.row) else x.size
            # Similar lines have so many words in common that they meet among these.
            rare = shared - -(-x.size * SIMILARITY // 100) + 1
            live = np.flatnonzero((x.words >= least_words) & (rare > 0))
            rare = rare[live]
            words = x.hash[spread((x.first[1:] - shared)[live], rare)]
            at = pa.array(x.row[live])
            yield pa.RecordBatch.from_arrays([
                block["row_hash"].take(at), block["doc_id"].take(at),
                *(pa.array(v[live]) for v in (x.number, x.words, x.set_id)),
                *(pa.array(v[live].astype(np.int32)) for v in (x.size, shared)), *(pa.array(v[live].view(np.int64)) for v in x.sketches()),
                _packed_words(words, np.append(0, np.cumsum(rare))),
            ], ["row_hash", "doc_id", "line", "words", "set_id", "size", "shared", "sketch", "sketch2", "rare"])

    kind = "row_hash long, doc_id long, line long, words long, set_id long, size int, shared int, sketch long, sketch2 long, rare binary"
    lines = written(keyed.mapInArrow(describe, kind), "lines")
    place = F.struct("doc_id", "line", "row_hash")
    same = [F.first(c).alias(c) for c in ("size", "shared", "sketch", "sketch2", "rare")]
    sets = written(lines.groupBy("set_id").agg(F.min(place).alias("first"), *same), "line-sets")
    # One or two words are similar only to the same words, which are one set already.
    listed = sets.where("size > 2")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.select(["src"]).filter(pa.array(similar(part)))

    def matched(found: DataFrame, label: str, every: bool) -> tuple[DataFrame, DataFrame]:
        """Pairs of a set and the earliest one or ``every`` one among its candidates, and the sets that are similar to theirs."""
        both = found.select(F.greatest("a", "b").alias("later"), F.least("a", "b").alias("earlier"))
        pairs = written(both.distinct() if every else both.groupBy("later").agg(F.min("earlier").alias("earlier")), f"{label}-pairs")
        ends = pairs.select(F.explode(F.array("later", "earlier")).alias("x")).select(F.xxhash64("x.doc_id").alias("doc"), "x.set_id")
        ends = ends.select("doc", F.col("set_id").bitwiseXOR(F.col("doc")).alias("set_there"))
        wanted = spark.sparkContext.broadcast((bit_filter(ends, "doc"), bit_filter(ends, "set_there")))

        def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            docs, there = wanted.value
            for batch in batches:
                for block in blocks([batch.filter(pa.array(docs.has(batch["doc"].to_numpy())))], "text"):
                    x = _Lines(block["text"])
                    some = np.flatnonzero(there.has(x.set_id ^ block["doc"].to_numpy()[x.row]))
                    cuts = np.append(0, np.cumsum(x.size[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.set_id[some]), pa.array(x.size[some]), as_lists(x.hash[spread(x.first[some], x.size[some])], cuts)],
                        ["set_id", "size", "members"],
                    )

        full = keyed.select(F.xxhash64("doc_id").alias("doc"), "text").mapInArrow(members, "set_id long, size long, members array<long>")
        full = written(full.dropDuplicates(["set_id"]), f"{label}-members")
        pairs = pairs.select(F.col("later.set_id").alias("src"), F.col("earlier.set_id").alias("dst"))
        return pairs, written(with_members(pairs, full).mapInArrow(compare, "src long").distinct(), label)

    pairs, settled = matched(_candidates(listed, bits), "settled-lines", False)
    unsettled = pairs.select(F.col("src").alias("set_id")).distinct().join(settled.withColumnRenamed("src", "set_id"), "set_id", "left_anti")
    unsettled = written(unsettled, "unsettled-lines")
    _, rest = matched(_candidates(listed, bits, unsettled), "later-lines", True)
    later = settled.union(rest).distinct().select(F.col("src").alias("set_id"), F.lit(True).alias("_later"))
    told = lines.select("row_hash", "doc_id", "line", "words", "set_id").join(sets.select("set_id", "first"), "set_id").join(later, "set_id", "left")
    return told.where(F.col("_later") | (place != F.col("first"))).select("row_hash", "line", "words").distinct()


def remove_lines(text: str, numbers: list[int]) -> str:
    """A text without the lines of these numbers."""
    gone = set(numbers)
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines to remove from each document: ``doc_id``, ``n_lines``,
    ``removed`` (line numbers from 0), ``n_removed`` and ``words_removed``."""
    documents = read(spark, root, "documents")
    found = repeated_lines(documents).groupBy("row_hash").agg(
        F.array_sort(F.collect_list("line")).alias("removed"), F.sum("words").alias("words_removed")
    )
    n_lines = F.coalesce(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long")
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), n_lines.alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<long>"))
    return keyed.join(found, "row_hash", "left").select(
        "doc_id", "n_lines", removed.alias("removed"), F.size(removed).cast("long").alias("n_removed"),
        F.coalesce("words_removed", F.lit(0)).alias("words_removed"),
    )
