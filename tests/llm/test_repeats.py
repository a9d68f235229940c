"""Periodic runs against a brute-force search.

All texts here are made up for the tests.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from venuelens.llm import repeats


def brute_force(words):
    """Start, length and period of every run, by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, q, n) for (s, n), q in found.items())


def texts():
    r = random.Random(9)
    out = []
    for i in range(500):
        words = []
        while len(words) < r.choice((3, 12, 60, 300)):
            block = [r.choice("abcdé") for _ in range(r.choice((1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 40)))]
            words += (block * r.choice((1, 1, 2, 4, 5, 9)))[: r.randint(1, 400)]
        out.append(r.choice(("\n", " ", " \t ")).join(words) + " " * (i % 3))
    line = [str(r.random()) for _ in range(700)]
    return [*out, None, "", " ", "a", "a a a a a", "a a a a a a", "A a A a A a a a", " ".join(line * 5), "b " * 9000, " ".join(line), out[0]]


def collapsed(words, runs):
    gone = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def docs(spark):
    given = [(i, t, "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(given, "doc_id long, text string, runs string, best string").repartition(3)


def test_runs_match_brute_force(docs):
    """Null and empty texts have no runs; a run of six equal words counts, one of five doesn't."""
    given = {i: (t or "").split() for i, t in enumerate(texts())}
    found = repeats.find_runs(docs).withColumn("short", repeats.collapse_runs(F.col("text"), F.col("runs"))).collect()
    assert len(found) == len(given)
    for row in found:
        want = brute_force(given[row.doc_id]) if len(given[row.doc_id]) < 8000 else [(0, 1, 9000)]
        assert [(r.start, r.period, r.length) for r in row.runs] == want, row.text[:200]
        assert row.short == collapsed(given[row.doc_id], want)


def test_summary(docs):
    found = {r.doc_id: r for r in repeats.summarize_runs(docs).collect()}
    assert len(found) == docs.count()
    for i, text in enumerate(texts()):
        words = (text or "").split()
        if len(words) > 3000:
            continue
        runs = brute_force(words)
        best = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=None)
        row = found[i]
        assert row.n_runs == len(runs)
        assert (row.start, row.period, row.length) == (best or (None, None, None))
        assert row.exponent_milli == (1000 * best[2] // best[1] if best else None)
        lines = "".join(f"{s},{n},{q}\n" for s, q, n in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_no_documents(docs):
    assert repeats.summarize_runs(docs.limit(0)).count() == 0
