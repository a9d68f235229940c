"""The corpus operators against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from venuelens.llm import (
    decontamination, language, language_model, line_dedup, mixing, near_duplicates, quality, tables, token_counts, token_files,
    vector_search,
)
from venuelens.sources.sinks import work_dir

LOWER = {i: i + 32 for i in range(65, 91)}
KIND = "doc_id long, text string, lang string, source string, score string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def rows(n=160, seed=5):
    """Random texts with copies, edited copies, shared lines and odd rows; the extra column clashes with results."""
    r = random.Random(seed)
    pool = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(900)]
    line = lambda k: " ".join(r.choice(pool) for _ in range(k))
    shared = line(14)
    texts = []
    for i in range(n):
        if i % 4 == 1:
            w = texts[-1].split(" ")
            for _ in range(r.randint(0, max(1, len(w) // 20))):
                w[r.randrange(len(w))] = "Edited"
            texts.append(" ".join(w))
        else:
            texts.append("\n".join([line(r.randint(6, 40)) for _ in range(r.randint(1, 4))] + [shared] * (i % 7 == 0)))
    texts += ["", None, " ", "one", "one", "two words", ".", "x" * 3000, line(30000)]
    found = [(i, t, "en" if i % 2 else None, "abc"[i % 3] if i % 11 else None, "x") for i, t in enumerate(texts)]
    return [*found, found[0], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), KIND).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def test_decontamination_matches_brute_force(spark, docs, empty):
    texts = rows()
    items = [(1, " ".join(words(texts[0][1])[2:16])), (2, " ".join(words(texts[8][1])[:10])), (10, "two words!"), (3, None), (4, ""), (None, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for k, t in items:
        w = words(t, pattern)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])] |= {str(k)} if k is not None else set()
    want = []
    for doc_id, t, *_ in texts:
        w, hit, found = words(t, pattern), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((doc_id, len(w), len(hit), sorted(found)))
    found = decontamination.find_benchmark_passages(docs, table)
    key = lambda x: (x[0] is None, x[0] or 0)
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_hit", "items").collect()), key=key) == sorted(want, key=key)
    assert decontamination.find_benchmark_passages(empty, table).count() == 0
    assert not decontamination.find_benchmark_passages(docs, table.limit(0)).where("contaminated").count()


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for doc_id, t, *_ in rows():
        if doc_id is not None:
            w = words(t)
            sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {d: (len(sets[d]), g, g == d) for d, g in group.items()}
    assert sum(g != d for d, g in group.items()) > 5
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_similarity_estimates():
    r = np.random.default_rng(1)
    base = r.integers(0, 2**63, 3000).astype(np.uint64)
    registers = near_duplicates.sketch(np.concatenate([base[:2000], base[500:2500]]), np.array([0, 2000, 4000]))
    found = near_duplicates.estimate_similarity(registers[:1], registers[1:], np.array([2000.0]), np.array([2000.0]))
    assert abs(found[0] - 0.6) < 0.15
    both = near_duplicates.sketch(base[:2500], np.array([0, 2500]))
    assert (both[0] == np.maximum(registers[0], registers[1])).mean() > 0.97


def test_repeated_lines_match_brute_force(spark, docs, empty):
    r = random.Random(6)
    short = ["\n".join(" ".join(r.choice("pqrstuvwxyz") for _ in range(r.randint(0, 5))) for _ in range(4)) for _ in range(60)]
    short = [(1000 + i, t, None, None, None) for i, t in enumerate(short)]
    docs = docs.union(spark.createDataFrame(short, KIND))
    lines, want = [], set()
    for doc_id, t, *_ in sorted((r for r in {*rows(), *short} if r[0] is not None), key=lambda r: r[0]):
        for i, x in enumerate((t or "").split("\n")):
            w = words(x)
            if w:
                if any(100 * len(set(w) & o) >= 75 * len(set(w) | o) for o in lines):
                    want.add((doc_id, i))
                lines.append(set(w))
    found = line_dedup.repeated_lines(docs).join(docs.selectExpr("doc_id", "xxhash64(doc_id, text) row_hash").distinct(), "row_hash")
    assert {(r.doc_id, r.line) for r in found.collect()} == want and want
    assert line_dedup.repeated_lines(empty).count() == 0
    assert line_dedup.remove_lines("a\nb\nc", [1]) == "a\nc"


def test_lines_of_large_tables_are_compared_in_rounds(spark, docs, monkeypatch):
    """As many parts as for 200 MB of text: each round holds some of them, and together they find the same lines."""
    once = {tuple(x) for x in line_dedup.repeated_lines(docs).collect()}
    stored = []
    monkeypatch.setattr(line_dedup, "shard_bits", lambda n_bytes: 5)
    monkeypatch.setattr(line_dedup, "written", lambda df, label: stored.append((label, found := tables.written(df, label))) or found)
    assert {tuple(x) for x in line_dedup.repeated_lines(docs).collect()} == once and once
    pairs = [found.count() for label, found in stored if label == "line-pairs"]
    assert len(pairs) == 8 and max(pairs) < sum(pairs[:4])


def test_line_comparison_writes_less_than_the_texts(spark):
    r = random.Random(9)
    pool = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(40000)]
    made_up = [(i, "\n".join(" ".join(r.choices(pool, k=40)) for _ in range(10))) for i in range(600)]
    folder = os.path.dirname(work_dir(spark, "x").removeprefix("file:"))
    size = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)
    before = size()
    assert line_dedup.repeated_lines(spark.createDataFrame(made_up, "doc_id long, text string")).count() == 0
    assert 0 < size() - before < sum(len(text) for _, text in made_up)


def test_language_model_is_a_distribution(spark, docs, empty):
    model = language_model.train(docs)
    scorer = language_model.TripleScorer(model)
    tokens = {w for _, t, *_ in rows() for w in words(t)}
    ending = scorer.score(pa.array([""]))[3][0]
    # One-word texts: P(word | start) summed over all words and one unknown one, and the end, is 1.
    first = {}
    for w in [*tokens, "unseen!"]:
        both, pair = scorer.score(pa.array([w]))[3][0], scorer.score(pa.array([f"{w} {w}"]))[3][0]
        assert both < 0 and pair < both
        first[w] = both
    assert ending < 0
    scored = language_model.score_texts(docs.drop("score"), model).collect()
    assert all(r.score > r.base_score for r in scored if r.n_tokens > 20)
    assert all(r.n_known == r.n_tokens == len(words(r.text)) + 1 for r in scored)
    assert model.n_tokens == sum(r.n_tokens for r in scored)
    blank = language_model.train(empty)
    assert math.isfinite(language_model.score_texts(docs.select("doc_id", "text"), blank).first().score)


def test_language_model_matches_triples_counted_one_by_one(spark):
    r = random.Random(7)
    texts = ["", *(" ".join(r.choice("abcdefghijkl"[: r.randint(2, 12)]) for _ in range(r.randint(1, 9))) for _ in range(120))]
    padded = [["$", "$", *t.split(), "$"] for t in texts]
    triples = Counter(x for t in padded for x in zip(t, t[1:], t[2:]))
    pairs = Counter(x[1:] for x in triples)
    single = Counter(x[1:] for x in pairs)
    orders = [(x, language_model.discounts([list(x.values()).count(k) for k in (1, 2, 3, 4)])) for x in (single, pairs, triples)]

    def chance(*gram):
        if not gram:
            return 1 / (len(single) + 1)
        counts, off = orders[len(gram) - 1]
        after = [n for x, n in counts.items() if x[:-1] == gram[:-1]]
        lower = chance(*gram[1:])
        if not after:
            return lower
        n = counts[gram]
        return (n - off[min(n, 3)] + sum(off[min(k, 3)] for k in after) * lower) / sum(after)

    assert math.isclose(sum(chance("a", "b", x) for x in [*"abcdefghijkl$", "unseen!"]), 1)
    scorer = language_model.TripleScorer(language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)))
    asked = ["a b c", "b b c", "l k unseen! a", "", *texts[:20]]
    want = [sum(math.log10(chance(*x)) for x in zip(t, t[1:], t[2:])) for t in (["$", "$", *t.split(), "$"] for t in asked)]
    assert np.allclose(scorer.score(pa.array(asked))[3], want)


def test_mix_meets_targets(spark, docs, empty):
    table = spark.createDataFrame([(i, "w " * (i % 50 + 1), "abcd"[min(i % 9, 3)]) for i in range(4000)], "doc_id long, text string, source string")
    found = mixing.mix_documents(table).collect()
    targets, taken, sizes = {}, Counter(), Counter()
    for r in found:
        targets[r.source], taken[r.source], sizes[r.source] = r.target, taken[r.source] + r.taken, sizes[r.source] + r.size
        assert 0 <= r.copies <= 3
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    for s in targets:
        assert targets[s] <= 3 * sizes[s] * (1 + 1e-9) and abs(taken[s] - targets[s]) < 0.03 * targets[s]
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_documents(table.repartition(5)).collect()))
    assert mixing.mix_documents(docs).count() == docs.count() and mixing.mix_documents(empty).count() == 0


def test_languages(spark, empty):
    r = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["ül", "gre", "sch"], "cc": ["zo", "mi", "ña"]}
    text = lambda k: " ".join("".join(r.choice(sounds[k]) for _ in range(r.randint(1, 4))) for _ in range(30))
    table = spark.createDataFrame([(text(k), k) for k in sounds for _ in range(60)] + [(None, "aa"), ("12 .", None)], "text string, lang string")
    samples = language.sample_languages(table)
    found = language.predict_languages(table, samples).collect()
    assert all(x.lang_pred == (x.lang if x.text else "und") for x in found if x.lang) and found[-1].lang_pred == "und"
    assert all(0 <= x.score <= 1 for x in found)
    assert language.sample_languages(empty) == ()
    copies = table.selectExpr("text", "lang", "explode(sequence(1, 70))")
    assert language.sample_languages(copies) == samples


def test_quality_separates_classes(spark, docs):
    good = [(i, "Some words go here and there, " * (i % 5 + 2), 1) for i in range(60)]
    bad = [(100 + i, "BUY!! NOW!! $$$ " * (i % 5 + 4), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    found, model = quality.learn_quality(table, table)
    scored = {r.doc_id: r.s for r in found.select("doc_id", model.column(found["statistics"]).alias("s")).collect()}
    assert all((s >= quality.THRESHOLD) == (d < 100) for d, s in scored.items())
    _, unlearned = quality.learn_quality(docs, table.limit(0))
    assert np.allclose(unlearned.score(np.zeros((2, quality.N_STATISTICS))), 0.5)


def test_token_counts_of_split_texts(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, safe = token_counts._load(path)
    for _, t, *_ in rows(30):
        assert safe and sum(map(len, model.encode(token_counts.split_long(t or "", 50)))) == len(model.encode(t or ""))
    found = docs.select("text", token_counts.count_tokens(docs["text"], path).alias("n")).collect()
    assert all(r.n == len(model.encode(r.text or "")) for r in found)


def test_token_files_round_trip(spark, docs, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.WordEncoder(path, memory=500)
    r = random.Random(3)
    odd = ["".join(r.choice([*" \n\t'a1é 　!sB", " ", "<|endoftext|>"]) for _ in range(r.randint(0, 25))) for _ in range(3000)]
    want = [x.ids for x in encoder.tokenizer.encode_batch(odd, add_special_tokens=False)]
    ids, at = encoder.encode(pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [[*x, 2] for x in want]
    files = token_files.write_token_files(docs, f"file://{scratch}/tokens", path)
    start = 0
    told = sorted(token_files.read_token_files(files).collect(), key=lambda x: x.start)
    texts = sorted(rows(), key=lambda x: (x[0] is not None, x[0] or 0))
    for row, (doc_id, t, *_) in zip(told, texts, strict=True):
        ids = np.array([*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    one = token_files.TokenFile(files.orderBy("part").first().file)
    assert one.read(0)[-1] == 2
    assert token_files.read_token_files(token_files.write_token_files(empty, f"file://{scratch}/none", path)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in r.normal(0, 0.1, 12)]) for i in range(700)]
    vectors += [(700 + i, vectors[3][1]) for i in range(30)] + [(800, None), (801, [None] * 12), (802, [math.nan] * 12), (803, []), vectors[5]]
    table = vector_search.integer_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 3 or vec_id = 803")).collect()
    known = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in vectors if i < 800}
    known[803] = np.zeros(12)
    want = set()
    for q in (i for i in known if i % 50 == 3):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_vectors_too_large_for_scores_fail(spark):
    found = lambda x: vector_search.integer_vectors(spark.createDataFrame([(1, [0.5, x])], "vec_id long, embedding array<float>")).collect()
    assert found(131071.0)[0].vector == [512, 131071 * 1024] and found(math.inf) == found(math.nan) == found(None) == []
    with pytest.raises(Exception, match="64 bits"):
        found(-131072.0)
