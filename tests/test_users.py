import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from venuelens.operators import graph
from venuelens.operators.graph import pagerank
from venuelens.plans import friends as fr
from venuelens.plans import users as u

CASES = [
    (u.user_clean, u.USER_CLEAN_SQL),
    (u.user_enrich, u.USER_ENRICH_SQL),
    (u.user_by_tier, u.USER_BY_TIER_SQL),
    (u.user_tier_all_users, u.USER_TIER_ALL_USERS_SQL),
    (fr.friend_degree_histogram, fr.FRIEND_DEGREE_HISTOGRAM_SQL),
    (fr.friend_reciprocity, fr.FRIEND_RECIPROCITY_SQL),
    (fr.friend_components, fr.FRIEND_COMPONENTS_SQL),
    (fr.friend_suggestions, fr.FRIEND_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(query(spark, root), duck(root), sql, digits=8)


def test_edge_users(spark):
    ten = ", ".join(f"f{i}" for i in range(10))
    nine = ", ".join(f"f{i}" for i in range(9))
    rows = [
        ("a", "A", 21, ten), ("b", "B", 20, ten), ("c", "C", 21, nine),
        ("d", "D", 10, "f1, f2, f3, f4"), ("e", "E", 26, "None"), ("f", "F", 3, "x"),
        ("g", "G", 2, "x"), ("h", "H", 50, None),
    ]
    df = spark.createDataFrame(rows, "user_id string, name string, review_count bigint, friends string")
    assert [r.user_id for r in u.clean_users(df).collect()] == ["a"]
    tiers = {r.user_id: (r.activity_score, r.user_tier) for r in u.tier_users(u.with_counts(df)).collect()}
    want = {"a": (5.488938, "High"), "b": (5.442418, "High"), "c": (5.393628, "High"),
            "d": (4.007333, "High"), "e": (3.988984, "Medium"), "f": (2.079442, "Medium"),
            "g": (1.791759, "Low")}
    for k, (score, tier) in want.items():
        assert abs(tiers[k][0] - score) < 1e-6 and tiers[k][1] == tier
    assert tiers["h"] == (None, "Low")


def test_influence_matches_dense_solution(spark, data_root):
    root = f"{data_root}/sf0.01"
    users = spark.read.parquet(f"{root}/users.parquet")
    got = {r.user_id: r.influence for r in fr.user_influence_rank(spark, root).collect()}
    ids = sorted(r.user_id for r in users.select("user_id").collect())
    index = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    out = [set() for _ in range(n)]
    for r in users.select("user_id", "friends").collect():
        if r.friends is None:
            continue
        for f in r.friends.split(", "):
            if f in index and f not in ("None", ""):
                out[index[r.user_id]].add(index[f])
    m = np.zeros((n, n))
    for s, targets in enumerate(out):
        for t in targets:
            m[t, s] = 1.0 / len(targets)
    dangling = np.array([len(t) == 0 for t in out], dtype=float)
    # Exact solution of x = 0.15/n + 0.85 (M x + (d . x) / n).
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    x = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    worst = max(abs(got[k] - x[index[k]]) / x[index[k]] for k in ids)
    assert worst < 1e-3


def test_components_on_a_chain(spark):
    # A long path needs many label-propagation steps; star contraction needs few.
    n = 300
    rows = [(f"u{i:04d}", f"u{i + 1:04d}" if i + 1 < n else "None") for i in range(n)]
    rows += [("z1", "z2"), ("z2", "nobody"), ("z3", None)]
    users = spark.createDataFrame(rows, "user_id string, friends string")
    got = {r.user_id: (r.component_id, r.component_size) for r in fr.components(users).collect()}
    assert got["u0299"] == ("u0000", n)
    assert got["z2"] == ("z1", 2) and got["z3"] == ("z3", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elite_years_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(u.elite_year_counts(spark, root), duck(root), u.ELITE_YEAR_COUNTS_SQL)


def test_elite_years_edge_rows(spark):
    rows = [("a", "2019,2020,2019", 10, 4.0), ("b", "", 5, 3.0), ("c", None, 1, 1.0), ("d", "2020, 2021", 20, None)]
    df = spark.createDataFrame(rows, "user_id string, elite string, review_count bigint, average_stars double")
    got = {r.elite_year: (r.users, r.avg_review_count, r.avg_stars_given) for r in u.elite_years(df).collect()}
    assert got == {"2019": (1, 10.0, 4.0), "2020": (2, 15.0, 4.0), "2021": (1, 20.0, None)}


def test_pagerank_fails_if_it_has_not_converged(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long")
    with pytest.raises(RuntimeError, match="converge"):
        pagerank(edges.selectExpr("src as id"), edges, max_iter=1)


def test_edges_of_a_hub_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = spark.range(1, 300_000).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst")).repartition(16)
        linked = graph._large_star(star, graph._Rounds())
        assert len(linked.collect()) == 299_999
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_suggestions_of_crowded_friends(spark, sf001, monkeypatch):
    """Lists dealt over several tasks give the same counts."""
    monkeypatch.setattr(fr, "CROWD", 3)
    assert_same(fr.friend_suggestions(spark, sf001), duck(sf001), fr.FRIEND_SUGGESTIONS_SQL)


def test_suggestions_counted_in_parts(spark, sf001, monkeypatch):
    """Users who are sent many lists count them in several parts; only numbers are shuffled for that, no ids."""
    monkeypatch.setattr(fr, "CROWD", 3)
    monkeypatch.setattr(fr, "SENT", 20)
    found = fr.friend_suggestions(spark, sf001)
    assert_same(found, duck(sf001), fr.FRIEND_SUGGESTIONS_SQL)
    assert "hashpartitioning(user_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_ranks_of_numbered_users(spark, monkeypatch):
    """Every round shuffles the edges, so these hold numbers; long lists of edges in parts give the same ranks."""
    users = spark.createDataFrame([("a", "b, c, d, x"), ("b", "a, c"), ("c", "None"), ("d", None)], "user_id string, friends string")
    want = dict(map(tuple, fr.influence(users).collect()))
    seen = []
    monkeypatch.setattr(fr, "pagerank", lambda vertices, edges, *more: seen.append(edges.dtypes) or pagerank(vertices, edges, *more))
    monkeypatch.setattr(graph, "_LIST", 1)
    found = dict(map(tuple, fr.influence(users).collect()))
    assert seen == [[("src", "int"), ("dst", "int")]]
    assert found.keys() == want.keys() == set("abcd") and all(abs(found[u] - want[u]) < 1e-9 for u in want)
