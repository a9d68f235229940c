"""Brute-force and property checks of the core operators."""

import random
import re
from fractions import Fraction

import pytest
from venuelens.operators.polarity import score_polarity

WORDS = [
    ("good", "polar", 0.7, None), ("bad", "polar", -0.7, None), ("solid", "polar", 0.1, None),
    ("love", "polar", 0.5, None), ("loved", "polar", 0.7, None), ("awful", "polar", -1.0, None),
    ("clean", "polar", 0.367, None), ("very", "intensifier", None, 1.3),
    ("super", "intensifier", None, 1.4), ("slightly", "intensifier", None, 0.7),
    ("not", "negator", None, None), ("no", "negator", None, None), ("don't", "negator", None, None),
    ("meh", "polar", None, None), ("kinda", "intensifier", None, None),
]
FILLER = ["the", "food", "was", "goods", "lovely", "unclean", "'good", "good'", "nota", "café",
          "NOT", "Very", "GOOD", "Don't", "don", "t", "ok", "👍", "naïve", "x"]
SEPARATORS = [" ", "  ", ", ", "! ", ".", "-", "\n", " ... ", "é", "3"]


def brute_force(text):
    """Direct reading of the scoring rules, with exact fractions."""
    if text is None:
        return None, None
    lex = {w: (k, p, i) for w, k, p, i in WORDS}
    ws = re.findall(r"[a-z']+", text.lower())
    vals = []
    for j, w in enumerate(ws):
        e = lex.get(w)
        if not e or e[0] != "polar" or e[1] is None:
            continue
        v = Fraction(str(e[1]))
        p1 = lex.get(ws[j - 1]) if j >= 1 else None
        p2 = lex.get(ws[j - 2]) if j >= 2 else None
        boosted = p1 is not None and p1[0] == "intensifier"
        if boosted:
            if p1[2] is None:
                continue
            v = max(min(v * Fraction(str(p1[2])), 1), -1)
        negated = (p1 is not None and p1[0] == "negator") or (
            boosted and p2 is not None and p2[0] == "negator")
        if negated:
            v = v * Fraction(-1, 2)
        vals.append(v)
    if not vals:
        return 0.0, 0
    mean = sum(vals) / len(vals)
    return float(mean), 1 if mean > Fraction(1, 10) else (-1 if mean < Fraction(-1, 10) else 0)


def random_texts(n, seed=7):
    rng = random.Random(seed)
    vocab = [w for w, *_ in WORDS] + FILLER
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        parts = []
        for _ in range(k):
            parts.append(rng.choice(vocab))
            parts.append(rng.choice(SEPARATORS))
        out.append("".join(parts))
    return out + ["", None, "not very good", "no super bad", "very not good", "not not good"]


@pytest.mark.parametrize("more_words", [0, 20_000])
def test_polarity_equals_brute_force(spark, more_words):
    texts = random_texts(600)
    words = spark.createDataFrame(WORDS, "word string, kind string, polarity double, intensity double")
    unused = spark.range(more_words).selectExpr("concat('w', id) AS word", "'polar' AS kind", "1D AS polarity", "CAST(NULL AS DOUBLE) AS intensity")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: (r.polarity, r.sentiment_score)
           for r in score_polarity(df, "text", words.unionByName(unused)).collect()}
    for i, t in enumerate(texts):
        want = brute_force(t)
        assert got[i][1] == want[1], (t, got[i], want)
        if want[0] is None:
            assert got[i][0] is None
        else:
            assert got[i][0] == pytest.approx(want[0], abs=1e-12), (t, got[i], want)
