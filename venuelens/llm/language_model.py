"""Score texts with an interpolated modified Kneser-Ney model of word triples.

Spark counts the words of the training texts, then the pairs of neighbouring
words, then the triples, each as two pairs that share a word.  The counts lie in
sorted arrays in shared files, which the scoring workers map into memory.  A text
is its words and one end mark; two marks also stand before the first word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.hash_counts import (
    PACKED, CountFiles, CountReader, Shard, as_codes, from_planes, map_file, pack_counts, save_arrays, save_counts, shard_bits,
    to_planes,
)
from venuelens.llm.quality import held_out
from venuelens.llm.tables import read
from venuelens.llm.words import NOT_SPACE, Words, blocks, mix
from venuelens.sources.sinks import released_shuffles, work_dir

END = np.uint64(1)
_RANGE_BITS = 18
#: Each block of texts visits most files, so larger blocks spend less time on each file.
_BLOCK_BYTES = 4 << 20
#: Per word or pair: how often another word follows, how many distinct words follow once, twice, more often, and precede it.
_FIGURES = np.dtype([("total", "<i8"), ("ones", "<i4"), ("twos", "<i4"), ("more", "<i4"), ("before", "<i4")])
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _id_bits(n: int) -> int:
    """Bits for ids below ``n``, with one more value for unknown ones."""
    return max(1, n.bit_length())


def _join(before: np.ndarray, ids: np.ndarray, bits: int) -> np.ndarray:
    """Keys that join two ids of so many bits each, scrambled one to one within their first ``2 * bits`` bits."""
    mask, half, unused = np.uint64((1 << 2 * bits) - 1), np.uint64(bits), np.uint64(64 - 2 * bits)
    one = np.uint64((1 << bits) - 1)
    x = (before.astype(np.uint64) & one) << half | ids.astype(np.uint64) & one
    for factor in _FACTORS:
        x = (x ^ x >> half) * np.uint64(factor) & mask
    return (x ^ x >> half) << unused


def _parts(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`_join`."""
    mask, half = np.uint64((1 << 2 * bits) - 1), np.uint64(bits)
    x = keys >> np.uint64(64 - 2 * bits)
    for factor in reversed(_FACTORS):
        x = (x ^ x >> half) * np.uint64(pow(factor, -1, 1 << 64)) & mask
    x = x ^ x >> half
    return x >> half, x & np.uint64((1 << bits) - 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in a row, and the position of each text's end mark."""
    words = Words(texts, NOT_SPACE)
    return np.insert(words.hash, words.first[1:], END), words.first[1:] + np.arange(len(texts))


def _look_up(reader: CountReader, keys: np.ndarray, figures: FigureReader | None = None) -> tuple[np.ndarray, ...]:
    """Ids of the keys, their counts and, if asked for, their figures."""
    distinct, which = np.unique(keys, return_inverse=True)
    found = reader.find(distinct)
    if figures:
        found = *found, figures.find(found[0])
    return tuple(x[which] for x in found)


def _before(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The value before each one; the last value stands before the first of each text."""
    before = np.roll(values, 1)
    before[[*(ends[:-1] + 1), -1]] = values[-1]
    return before


def _link(reader: CountReader, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys that join each id of a word or pair to the one before; the last id and key are those of the start of a text.

    An id is -1 if its key is unknown; no known key is made of that.
    """
    return _join(_before(ids, ends), ids, _id_bits(len(reader.files)))


def discounts(of: np.ndarray) -> np.ndarray:
    """What to take off counts 0, 1, 2 and more, from how many things have counts 1 to 4."""
    n1, n2, n3, n4 = (float(x) for x in of)
    if not (n1 and n2):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found))])


@dataclass
class Figures:
    """Files with the figures of all words or pairs by ranges of ids, and how many have 1, 2, 3, 4 and more than 2 before them."""

    ranges: dict[int, str]
    of: np.ndarray
    more: int


class FigureReader:
    """Looks ids up in the files of :class:`Figures`."""

    def __init__(self, figures: Figures):
        self.files, self.open = figures.ranges, {}

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Figures of ascending ids, zeros for unknown ones (-1), which may stand anywhere."""
        out = np.zeros(len(ids), _FIGURES)
        known = np.flatnonzero(ids >= 0)
        ids = ids[known]
        number = ids >> _RANGE_BITS
        cuts = np.flatnonzero(np.append(True, number[1:] != number[:-1])).tolist() if len(ids) else []
        for a, b in zip(cuts, [*cuts[1:], len(ids)]):
            if (n := int(number[a])) in self.files:
                if n not in self.open:
                    data = map_file(self.files[n])
                    end = 8 + _FIGURES.itemsize * int(data[:8].view(np.int64)[0])
                    table = data[8:end].view(_FIGURES)
                    self.open[n] = table, data[end:].view(np.min_scalar_type(len(table) - 1))
                table, codes = self.open[n]
                out[known[a:b]] = table[codes[ids[a:b] & ((1 << _RANGE_BITS) - 1)]]
        return out


@dataclass
class TripleModel:
    """Files and totals of a trained model; small enough to send to all workers."""

    words: CountFiles
    pairs: CountFiles
    triples: CountFiles
    of_words: Figures
    of_pairs: Figures
    n_tokens: int
    n_pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float


def train(texts: DataFrame) -> TripleModel:
    """Count the ``text`` column of all rows; null counts as empty."""
    spark = texts.sparkSession
    texts = texts.select("text")
    folder = work_dir(spark, "triple-model")
    bits = shard_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def count(name: str, *known: CountFiles) -> CountFiles:
        """Count words, or what joins two neighbours among the last of the ``known``."""

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            readers = [CountReader(x) for x in known]

            def keys() -> Iterator[np.ndarray]:
                for block in blocks(batches, "text", _BLOCK_BYTES):
                    tokens, ends = _tokens(block["text"])
                    found = np.append(tokens, END)
                    for reader in readers:
                        found = _link(reader, _look_up(reader, found)[0], ends)
                    # Texts start with a pair of marks, which needs an id; the counts of pairs are not used.
                    yield found if len(known) == 1 else found[:-1]

            yield from pack_counts(keys(), bits)

        key_bits = 2 * _id_bits(len(known[-1])) if known else 64
        files = save_counts(texts.mapInArrow(pack, PACKED), bits, folder, name, key_bits)
        if len(known) < 2 and len(files) >= 1 << 32:
            raise ValueError(f"more than 2**32 distinct {name} can't be joined in 64 bits")
        return files

    words = count("words")
    pairs = count("pairs", words)
    triples = count("triples", words, pairs)
    of_pairs = _save_figures(spark, triples, None, folder, "pair-figures")
    of_words = _save_figures(spark, pairs, of_pairs, folder, "word-figures")
    off = discounts(of_words.of)
    held_back = off[1] * of_words.of[0] + off[2] * of_words.of[1] + off[3] * of_words.more
    n_pairs = int(of_pairs.of[:2].sum()) + of_pairs.more
    return TripleModel(
        words, pairs, triples, of_words, of_pairs, int(_totals(spark, words)[0]), n_pairs,
        discounts(_totals(spark, triples)[1:]), discounts(of_pairs.of), off, held_back / n_pairs / (len(words) + 1) if n_pairs else 1.0,
    )


def _save_figures(spark: SparkSession, joined: CountFiles, times: Figures | None, folder: str, name: str) -> Figures:
    """Add up, for each id, what follows and precedes it in the keys that join two ids.

    A key counts as often as its file says or, given ``times``, as it has distinct ids before it.
    """

    bits, key_bits = joined.bits, joined.key_bits

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FigureReader(times) if times else None
        for shard, file, n, first in (x.values() for batch in batches for x in batch.to_pylist()):
            data = Shard(file, shard, n, bits, key_bits)
            counts = reader.find(np.arange(first, first + n))["before"] if reader else data.counts()
            both, counts = _parts(data.keys()[counts > 0], key_bits // 2), counts[counts > 0]
            for second, ids in enumerate(both):
                order = np.argsort(ids)
                ids, mine = ids[order].astype(np.uint32), counts[order].astype(np.uint32)
                cuts = np.flatnonzero(np.append(True, ids[1:] >> _RANGE_BITS != ids[:-1] >> _RANGE_BITS)).tolist() if len(ids) else []
                spans = list(zip(cuts, [*cuts[1:], len(ids)]))
                for i in range(0, len(spans), 64):
                    part = spans[i : i + 64]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(ids[a] >> _RANGE_BITS) for a, _ in part], pa.int64()), pa.array([bool(second)] * len(part)),
                        pa.array([to_planes(ids[a:b]) for a, b in part], pa.binary()),
                        pa.array([b"" if second else to_planes(mine[a:b]) for a, b in part], pa.binary()),
                    ], ["range", "second", "ids", "counts"])

    def save(rows: pa.Table) -> pa.Table:
        number, size = rows["range"][0].as_py(), 1 << _RANGE_BITS
        figures = np.zeros(size, _FIGURES)
        join = lambda column, some: np.concatenate([np.zeros(0, np.uint32), *(from_planes(x, np.uint32) for x in rows.filter(some)[column])])
        second = rows["second"]
        figures["before"] = np.bincount(join("ids", second) & np.uint32(size - 1), minlength=size)
        at, n = join("ids", pc.invert(second)) & np.uint32(size - 1), join("counts", pc.invert(second))
        figures["total"] = np.bincount(at, n, size)
        for k, part in (("ones", n == 1), ("twos", n == 2), ("more", n > 2)):
            figures[k] = np.bincount(at[part], minlength=size)
        of = np.bincount(np.minimum(figures["before"], 5), minlength=6)
        # Most ids have the same few figures, so each of these is listed once.
        a, b, c = figures.view(np.uint64).reshape(-1, 3).T
        _, row, which = np.unique(mix(mix(mix(a) + b) + c), return_index=True, return_inverse=True)
        file = save_arrays(folder, f"{name}-{number}", np.array([len(row)]), figures[row], as_codes(which, len(row)))
        return pa.table({
            "range": pa.array([number], pa.int64()), "file": [file],
            "of": pa.array([of[1:5].tolist()], pa.list_(pa.int64())), "more": pa.array([of[3:].sum()], pa.int64()),
        })

    first = np.cumsum([0, *(n for _, _, n in joined.shards)]).tolist()
    files = spark.createDataFrame([(*shard, at) for shard, at in zip(joined.shards, first)], "shard long, file string, n long, first long")
    ids = files.mapInArrow(split, "range long, second boolean, ids binary, counts binary")
    with released_shuffles(spark):
        saved = ids.groupBy("range").applyInArrow(save, "range long, file string, of array<long>, more long").collect()
    return Figures({r.range: r.file for r in saved}, np.sum([r.of for r in saved] or [[0] * 4], axis=0), sum(r.more for r in saved))


def _totals(spark: SparkSession, files: CountFiles) -> np.ndarray:
    """The sum of all counts, and how many are 1, 2, 3 and 4."""
    bits, key_bits = files.bits, files.key_bits

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, file, n in (x.values() for batch in batches for x in batch.to_pylist()):
            counts = Shard(file, shard, n, bits, key_bits).counts()
            found = [int(counts.sum(dtype=np.int64)), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in found], list("abcde"))

    shards = spark.createDataFrame(files.shards, "shard long, file string, n long")
    found = shards.mapInArrow(add, "a long, b long, c long, d long, e long").agg(*map(F.sum, "abcde")).first()
    return np.array([x or 0 for x in found])


def _discounted(counts: np.ndarray, context: np.ndarray, off: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chances from counts after a context with these figures; what is taken off the counts goes to the ``lower`` order."""
    total = np.maximum(context["total"], 1)
    left = off[1:] @ np.array([context[k] for k in ("ones", "twos", "more")])
    return (counts - off[np.minimum(counts, 3)]) / total + np.where(context["total"] > 0, left / total, 1.0) * lower


class TripleScorer:
    """The model's files as one worker sees them."""

    def __init__(self, model: TripleModel):
        self.model = model
        self.words, self.pairs, self.triples = map(CountReader, (model.words, model.pairs, model.triples))
        self.of_words, self.of_pairs = FigureReader(model.of_words), FigureReader(model.of_pairs)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, known tokens, base score and log10 probability of each text."""
        model = self.model
        tokens, ends = _tokens(texts)
        word, known, of_word = _look_up(self.words, np.append(tokens, END), self.of_words)
        pair, _, of_pair = _look_up(self.pairs, _link(self.words, word, ends), self.of_pairs)
        times = _look_up(self.triples, _link(self.pairs, pair, ends)[:-1])[1]
        before, known = of_word["before"][:-1], known[:-1]
        chance = (before - model.word_discounts[np.minimum(before, 3)]) / max(1, model.n_pairs) + model.unseen
        chance = _discounted(of_pair["before"][:-1], _before(of_word, ends)[:-1], model.pair_discounts, chance)
        chance = _discounted(times, _before(of_pair, ends)[:-1], model.triple_discounts, chance)
        base = np.log10((known + 1) / ((model.n_tokens + len(model.words) + 1)))
        starts = np.append(0, ends[:-1] + 1)
        add = lambda x: np.add.reduceat(x, starts) if len(starts) else x
        return ends - starts + 1, add((known > 0).astype(np.int64)), add(base), add(np.log10(chance))


def score_texts(documents: DataFrame, model: TripleModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probability) to rows with ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    held: list[TripleScorer] = []

    def score(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(TripleScorer(shared.value))
        parts = [held[0].score(x["text"]) for x in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", _BLOCK_BYTES)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, t) for t in (int, int, float, float)]
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n_tokens", "n_known", "base_score", "score"])

    kind = "n_tokens long, n_known long, base_score double, score double"
    return documents.withColumn("_found", F.arrow_udf(score, kind)(F.col("text"))).select(*documents.columns, "_found.*")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of those outside the held-out fold."""
    documents = read(spark, root, "documents")
    fold = held_out("doc_id", 7, 2)
    model = train(documents.where(~fold))
    scored = score_texts(documents.select("doc_id", fold.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
