import numpy as np

from venuelens.operators import matches


def test_best_products_match_brute_force(spark):
    """More users and products than fit into a block, some users without any taste or with many products seen."""
    r = np.random.default_rng(4)
    users, products = r.normal(size=(4200, 8)).astype("f4"), (r.normal(size=(4300, 8)) * r.pareto(2, (4300, 1))).astype("f4")
    users[::50] = 0
    scores = users @ products.T
    seen = [np.argsort(-s)[: 30 if i % 7 else 2000].tolist() for i, s in enumerate(scores)]
    table = lambda vectors, *more: spark.createDataFrame(list(zip(range(len(vectors)), vectors.tolist(), *more)), "id int, vector array<float>" + ", seen array<int>" * len(more))
    found = matches.best_products(table(users, seen), matches.pack_products(table(products)), 5).toPandas()
    assert len(found) == 5 * len(users) and not found.duplicated(["user", "product"]).any()
    for user, rows in found.groupby("user"):
        scores[user, seen[user]] = -np.inf
        assert np.isfinite(scores[user, rows["product"]]).all()
        assert np.allclose(np.sort(rows["score"]), np.sort(scores[user])[-5:], atol=1e-4)


def test_few_products(spark):
    users = spark.createDataFrame([(1, [1.0], [7]), (2, [1.0], [7, 8])], "id int, vector array<float>, seen array<int>")
    products = spark.createDataFrame([(7, [3.0]), (8, [2.0])], "id int, vector array<float>")
    assert [tuple(x) for x in matches.best_products(users, matches.pack_products(products), 5).collect()] == [(1, 8, 2.0)]


def test_short_vectors_are_not_scored_for_everyone():
    none = np.zeros(0, np.int32)
    best = matches._Best(np.arange(3), np.array([[1, 0], [0, 2], [0, 0]], "f4"), none, none, 2)
    assert best.meet(np.arange(4), np.array([[5, 5], [4, 4], [3, 3], [5, 0]], "f4")) == 3
    assert best.meet(np.arange(4, 6), np.array([[1, 1], [0, 1]], "f4")) == 0
