"""Periodic runs: stretches of a text that repeat the same words over and over.

A run has period ``q`` if its words ``q`` apart are equal, and counts if it
holds its period at least four times and six words.  Periods are searched by
octave, ``P`` to ``2 P - 1``.  For each octave a document falls into
overlapping tiles of a few ``P`` words around evenly spaced boundaries, so that
every run crosses one.  Z-functions from the boundary tell how far each period
holds to both sides within the tile.  Runs that leave a tile come out in
fragments, which Spark shuffles by document and period and stitches.  Tiles are
solved where their text lies, so texts without fragments are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import written
from venuelens.llm.words import NOT_SPACE, Words, blocks, gram_hashes, spread

LEAST_TIMES = 4
LEAST_WORDS = 6
_SHORT = 32
_CELLS = 1 << 20
_FRAGMENTS = "array<struct<period:bigint,first:bigint,last:bigint>>"
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def z_function(s: list[int]) -> np.ndarray:
    """For each position, how many values from there on equal those at the beginning."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return np.array(z)


def _repeats_shorter(z: np.ndarray, size: int) -> np.ndarray:
    """For each length below ``size``, whether that many first values are a shorter block several times over."""
    found = np.zeros(size, bool)
    for q in np.flatnonzero(z[: size // 2 + 1] >= np.arange(min(len(z), size // 2 + 1))).tolist():
        if q and not found[q]:
            found[2 * q : q + int(z[q]) + 1 : q] = True
    return found


def _equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """For each pair of places, how many words from there on are equal, ``most`` at most; ``step`` -1 goes backwards."""
    size, live = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    done = 0
    while len(live):
        live = live[words[a[live] + step * done] == words[b[live] + step * done]]
        done += 1
        size[live] = done
        live = live[most[live] > done]
    return size


class _Octave:
    """Tiles of the periods ``least`` to ``2 * least - 1``."""

    def __init__(self, least: int):
        self.least = least
        self.step = max(4, 2 * least)
        # The shortest run covers step + seed - 1 places where its period holds, and so a boundary's whole seed.
        self.seed = min(4, least + 1)
        self.reach = self.step + self.seed

    def candidates(self, words: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Boundaries, texts and periods where a boundary's next few words come again one period later."""
        fits = np.where(count >= max(LEAST_WORDS, LEAST_TIMES * self.least), (count - self.least - self.seed) // self.step + 1, 0)
        text = np.repeat(np.arange(len(count)), fits)
        at = first[text] + self.step * spread(np.zeros(len(count), np.int64), fits)
        seeds = np.append(gram_hashes(words, self.seed), np.zeros(2 * self.least + self.seed, np.uint64))
        later = np.lib.stride_tricks.sliding_window_view(seeds, self.least)
        tile, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        rows = max(1, _CELLS // self.least)
        for i in range(0, len(at), rows):
            x = at[i : i + rows]
            found, shift = np.nonzero(later[x + self.least] == seeds[x][:, None])
            tile.append(found + i)
            period.append(shift + self.least)
        tile, period = np.concatenate(tile), np.concatenate(period)
        return at[tile], text[tile], period

    def _keep(self, period: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Whether a stretch is a run, or leaves its tile and may be part of one."""
        whole = ahead + behind + period >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        return (ahead >= self.seed) & (whole | (ahead >= self.reach) | (behind >= self.step))

    def solve_many(self, words: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as :meth:`solve` for the candidates of all tiles at once; for short periods."""
        ahead = _equal_words(words, at, at + period, np.minimum(end - at - period, self.reach))
        behind = _equal_words(words, at - 1, at + period - 1, np.minimum(at - begin, self.step), -1)
        good = self._keep(period, ahead, behind)
        for times in range(2, 2 * self.least):
            some = np.flatnonzero(good & (period % times == 0))
            part = period[some] // times
            good[some] = _equal_words(words, at[some], at[some] + part, period[some] - part) < period[some] - part
        return np.stack([period, at - begin - behind, at - begin + ahead], axis=1)[good], good

    def solve(self, words: np.ndarray, at: int, begin: int, end: int) -> np.ndarray:
        """Rows of period and first and last place (exclusive) where it holds, around ``at`` in a text from ``begin`` to ``end``.

        A period that is a multiple of a shorter one is left out.
        """
        forward = z_function(words[at : min(end, at + 2 * self.least + self.reach)].tolist())
        low, high = max(begin, at - self.step), min(end, at + 2 * self.least)
        before = words[low:at][::-1].tolist()
        backward = z_function([*before, -1, *words[low:high][::-1].tolist()])[len(before) + 1 :]
        period = np.arange(self.least, high - at)
        ahead, behind = forward[period], backward[high - at - period]
        good = self._keep(period, ahead, behind) & ~_repeats_shorter(forward, 2 * self.least)[period]
        return np.stack([period, at - begin - behind, at - begin + ahead], axis=1)[good]


def _fragments(texts: pa.Array) -> pa.Array:
    """Each text's fragments of runs, a list of period, first and last place."""
    words = Words(texts, NOT_SPACE, lower=False)
    first, last = words.first[:-1], words.first[1:]
    rows, found = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
    least = 1
    while LEAST_TIMES * least <= words.count.max(initial=0):
        octave = _Octave(least)
        at, text, period = octave.candidates(words.hash, first, words.count)
        if least <= _SHORT:
            part, good = octave.solve_many(words.hash, at, first[text], last[text], period)
            found.append(part)
            rows.append(text[good])
        else:
            at, one = np.unique(at, return_index=True)
            for x, i in zip(at.tolist(), text[one].tolist()):
                found.append(octave.solve(words.hash, x, int(first[i]), int(last[i])))
                rows.append(np.full(len(found[-1]), i))
        least *= 2
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(x) for x in found[order].T], ["period", "first", "last"])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _find_fragments(texts: pa.Array) -> pa.Array:
    parts = blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
    return pa.concat_arrays([_fragments(texts[:0]), *(_fragments(x["text"]) for x in parts)])


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, every run of its ``text`` by start and then period: ``start`` (a word's number, from 0), ``length`` and ``period`` in words.

    No neighbouring word continues a run, and its period is its smallest.  Words
    are separated by ASCII white space; case matters.  Null and empty texts have
    no runs; an existing column ``runs`` is replaced.  Repeated rows all stay.
    """
    docs = docs.drop("runs")
    # As a deterministic function it would run for the filter and again for the column.
    seek = F.arrow_udf(_find_fragments, _FRAGMENTS).asNondeterministic()
    sought = docs.select(F.struct("*").alias("doc"), seek("text").alias("fragments"))
    some = written(sought.where(F.size("fragments") > 0).withColumn("row", F.monotonically_increasing_id()), "run-fragments")
    pieces = some.select("row", F.explode("fragments").alias("f")).select("row", "f.*")
    in_order = Window.partitionBy("row", "period").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= F.col("reached"), 0).otherwise(1)
    runs = (
        pieces.withColumn("reached", reached)
        .withColumn("run", F.sum(begins).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "run")
        .agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TIMES * F.col("period")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    )
    in_runs = F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period")))
    none = F.array().cast(_RUNS)
    stitched = some.join(runs, "row", "left").select("doc.*", F.coalesce(in_runs, none).alias("runs"))
    return sought.where(F.size("fragments") == 0).select("doc.*", none.alias("runs")).unionByName(stitched)


def collapse_runs(text: Column, runs: Column) -> Column:
    """The words of a text without repetitions, joined by single spaces: of each run only the first period stays. Null gives ``""``."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
        start, length, period = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
        out = []
        for i, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()
            if ends[i + 1] > ends[i]:
                own = slice(ends[i], ends[i + 1])
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start[own] + period[own], 1)
                np.add.at(change, start[own] + length[own], -1)
                words = [words[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return collapse(text, runs)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs in short: ``doc_id``, ``n_runs``, the run with the most repetitions and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times
    length by period, rounded down) describe the run that holds its period most
    often, of equal ones the first and then that of the smallest period; they
    are null without a run.  ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text without its repetitions.
    """
    more = lambda best, r: best.period.isNull() | (r.length * best.period > best.length * r.period)
    best = F.aggregate("runs", F.expr("cast(null as struct<start:bigint,length:bigint,period:bigint>)"), lambda b, r: F.when(more(b, r), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return find_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(collapse_runs(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"),
    )
