import random
from itertools import combinations

from tests.compare import assert_same, duck
from venuelens.plans import baskets


def test_sets_match_brute_force(spark, scratch):
    """Made-up reviewers, one of whom reviewed everything."""
    r = random.Random(8)
    seen = {u: set(r.sample("abcdefgh", r.randint(2, 6))) for u in range(60)} | {99: set("abcdefghxyz")}
    rows = [(str(u), b, str(i)) for u, bs in seen.items() for b in bs for i in range(r.randint(1, 2))] + [(None, "a", "x")]
    found = baskets.common_reviewers(spark.createDataFrame(rows, "user_id string, business_id string, review_id string"), scratch).collect()
    count = {s: sum(set(s) <= bs for bs in seen.values()) for n in range(1, 9) for s in combinations("abcdefgh", n)}
    want = {(", ".join(x for x in s if x != b), b, n, n / count[tuple(x for x in s if x != b)])
            for s, n in count.items() if n >= 10 and len(s) > 1 for b in s}
    assert len(found) == len(want) > 50 and set(map(tuple, found)) == want


def test_reviewers_of_thousands(spark, scratch):
    """Made-up reviewers: ten share two businesses, and two of them reviewed thousands that others know too."""
    known = [(f"u{i}", b) for i in range(10) for b in ("p", "q")]
    rows = known + [(f"u{i}", f"b{j}") for i in (0, 1) for j in range(4000)] + [(f"v{j}-{n}", f"b{j}") for j in range(4000) for n in range(8)]
    found = baskets.common_reviewers(spark.createDataFrame(rows, "user_id string, business_id string"), scratch)
    assert {tuple(x) for x in found.collect()} == {("p", "q", 10, 1.0), ("q", "p", 10, 1.0)}


def test_sets_of_tables(spark, sf001, odd, scratch):
    for root in (sf001, odd):
        pairs = """WITH p AS (SELECT DISTINCT user_id, business_id AS b FROM reviews WHERE user_id IS NOT NULL),
        n AS (SELECT b, count(*) AS n FROM p GROUP BY b),
        pair AS (SELECT x.b AS x, y.b AS y, count(*) AS users FROM p x JOIN p y ON x.user_id = y.user_id AND x.b <> y.b GROUP BY ALL)
        SELECT x AS given, y AS suggested, users, users / n AS confidence FROM pair JOIN n ON b = x WHERE users >= 10"""
        assert_same(baskets.reviewed_together(spark, root).where("not contains(given, ',')"), duck(root), pairs)
    assert baskets.common_reviewers(spark.read.parquet(f"{odd}/reviews.parquet").limit(0), scratch).isEmpty()
