"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
sample text.  The language whose sample needs the fewest phrases wins.  A suffix
automaton of each sample finds the phrases; it is laid out as a table, so that
thousands of text pieces take their next step together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.quality import held_out
from venuelens.llm.tables import read
from venuelens.llm.words import LOWER, blocks, text_bytes

SAMPLE_PIECES = 64
PIECE_CHARS = 600
SAMPLE_BYTES = 40_000
UNKNOWN = "und"
_STEPS = 256
_b = np.arange(256)
_LETTER = ((_b >= 97) & (_b <= 122)) | (_b >= 128)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, where any run of bytes that are no letters is one space."""
    raw, offsets = text_bytes(texts)
    data = np.where(_LETTER[LOWER[raw]], LOWER[raw], 32).astype(np.uint8)
    if len(data):
        latin = np.zeros(len(data), bool)
        latin[1:] = (raw[:-1] == 0xC3) & (raw[1:] < 0x9F) & (raw[1:] != 0x97)
        data[latin] += 32
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


class PhraseTable:
    """Suffix automaton of one sample as a table of steps.

    ``steps[state + symbol]`` holds the next state times four, plus the number
    of phrases that end there.  ``part[state]`` is what an unfinished phrase
    counts: less than one, the less the more often it occurs in the sample.
    """

    def __init__(self, sample: bytes):
        symbols = sorted({*sample, 32})
        self.symbol = np.full(256, len(symbols), np.int32)
        self.symbol[symbols] = np.arange(len(symbols))
        width = len(symbols) + 1
        after: list[dict[int, int]] = [{}]
        link, length, times, last = [-1], [0], [0], 0
        for c in self.symbol[np.frombuffer(sample, np.uint8)].tolist():
            new, p = len(after), last
            after.append({})
            length.append(length[last] + 1)
            link.append(0)
            times.append(1)
            while p >= 0 and c not in after[p]:
                after[p][c] = new
                p = link[p]
            if p >= 0:
                q = after[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(after)
                    after.append(dict(after[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    times.append(0)
                    while p >= 0 and after[p].get(c) == q:
                        after[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        for state in sorted(range(1, len(after)), key=length.__getitem__, reverse=True):
            times[link[state]] += times[state]
        table = np.full((len(after), width), -1, np.int64)
        for state, to in enumerate(after):
            table[state, list(to)] = list(to.values())
        fresh = np.where(table[0] < 0, 0, table[0])
        ended = 1 + (table[0] < 0)
        steps = np.where(table >= 0, table * width * 4, fresh * width * 4 + ended)
        steps[0] = np.where(table[0] >= 0, table[0] * width * 4, 1)
        self.steps = steps.astype(np.int32).ravel()
        whole = np.log(len(sample) + 2)
        self.part = 1 - np.log(np.maximum(times, 1)) / whole
        self.part[0] = 0
        self.width = width

    def phrases(self, grid: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``grid``; of row ``i`` only the first ``live[i]`` columns count."""
        state = np.zeros(grid.shape[1], np.int32)
        count = np.zeros(grid.shape[1], np.int32)
        codes = self.symbol[grid]
        for row, n in zip(codes, live):
            found = self.steps[state[:n] + row[:n]]
            count[:n] += found & 3
            state[:n] = found >> 2
        return count + self.part[state // self.width]


@lru_cache(maxsize=2)
def _tables(samples: tuple[tuple[str, bytes], ...]) -> list[PhraseTable]:
    return [PhraseTable(text) for _, text in samples]


def count_phrases(texts: pa.Array, tables: list[PhraseTable]) -> np.ndarray:
    """Phrases that each text needs under each table; long texts are parsed in pieces side by side."""
    data, offsets = normalise(texts)
    size = np.diff(offsets)
    pieces = -(-size // _STEPS)
    row = np.repeat(np.arange(len(size)), pieces)
    first = np.cumsum(pieces) - pieces
    begin = offsets[:-1][row] + (np.arange(len(row)) - first[row]) * _STEPS
    length = np.minimum(begin + _STEPS, offsets[1:][row]) - begin
    order = np.argsort(-length, kind="stable")
    row, begin, length = row[order], begin[order], length[order]
    steps = int(length.max(initial=0))
    grid = np.concatenate([data, np.zeros(_STEPS, np.uint8)])[begin + np.arange(steps)[:, None]]
    live = np.searchsorted(-length, -np.arange(steps), "left")
    return np.column_stack([np.bincount(row, t.phrases(grid, live), len(size)) for t in tables])


def sample_languages(labelled: DataFrame, pieces: int = SAMPLE_PIECES, chars: int = PIECE_CHARS) -> tuple[tuple[str, bytes], ...]:
    """Sample text of each language from rows with ``text`` and ``lang``.

    At most ``pieces`` passages of at most ``chars`` characters, picked by hash
    from distinct texts, reach the driver for each language; samples are cut to
    the same length.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    passages = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.substring(F.col("text"), place, F.lit(chars)).alias("passage"), F.xxhash64("text", F.lit(3)).alias("_by")
    )
    # Only hashes are shuffled to find the distinct texts.
    first = F.row_number().over(Window.partitionBy("lang").orderBy("_by"))
    picked = passages.select("lang", "_by").distinct().withColumn("_n", first).where(F.col("_n") <= pieces)
    taken = passages.join(F.broadcast(picked), ["lang", "_by"]).dropDuplicates(["lang", "_by"])
    found: dict[str, list[str]] = {}
    for lang, passage in taken.orderBy("lang", "_n").select("lang", "passage").collect():
        found.setdefault(lang, []).append(passage)
    texts = {k: normalise(pa.array([" ".join(v)]))[0].tobytes() for k, v in found.items()}
    texts = {k: v for k, v in texts.items() if v.strip()}
    return tuple((k, v[:SAMPLE_BYTES]) for k, v in sorted(texts.items()))


def predict_languages(documents: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from ``text`` alone.

    The score is the language's share when each phrase less doubles the odds.
    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts when there is no sample.
    """
    names = np.array([k for k, _ in samples] or [UNKNOWN], object)
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def guess(texts: pa.Array) -> pa.Array:
        best, share = [np.zeros(0, int)], [np.zeros(0)]
        for block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            need = count_phrases(block["text"], _tables(shared.value))
            odds = np.exp2(np.maximum(need.min(axis=1, keepdims=True) - need, -60))
            best.append(need.argmin(axis=1))
            share.append(1 / odds.sum(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(share))], ["lang", "score"]
        )

    if not samples:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    told = documents.withColumn("_told", F.arrow_udf(guess, "lang string, score double")(F.col("text")))
    return told.withColumns({
        "lang_pred": F.when(known, F.col("_told.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("_told.score")).otherwise(0.0),
    }).drop("_told")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    documents = read(spark, root, "documents")
    fold = held_out("doc_id", 3, 1)
    samples = sample_languages(documents.where(~fold).select("text", "lang"))
    told = predict_languages(documents.select("doc_id", "text", fold.alias("held_out")), samples)
    return told.select("doc_id", "held_out", "lang_pred", "score")
