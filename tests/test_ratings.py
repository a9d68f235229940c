import numpy as np
import pytest

from tests.compare import duck
from venuelens.plans import files, ratings, users


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fair_ratings_solve_the_normal_equations(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = duck(root).execute("SELECT DISTINCT review_id, business_id, user_id, stars FROM reviews WHERE user_id IS NOT NULL").fetchall()
    places, b = np.unique([r[1] for r in rows], return_inverse=True)
    people, u = np.unique([r[2] for r in rows], return_inverse=True)
    stars = np.array([r[3] for r in rows])
    terms = np.zeros((len(rows), len(places) + len(people)))
    terms[np.arange(len(rows)), b] = terms[np.arange(len(rows)), len(places) + u] = 1
    exact = np.linalg.solve(terms.T @ terms + 5 * np.eye(terms.shape[1]), terms.T @ (stars - stars.mean())) + stars.mean()
    got = {r.business_id: r.fair_stars for r in ratings.business_fair_ratings(spark, root).collect()}
    assert set(got) == set(places)
    assert max(abs(got[p] / x - 1) for p, x in zip(places, exact)) < 1e-4


def test_merging_a_snapshot_again_changes_nothing(spark, scratch):
    schema = "id string, v int"
    old = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    new = spark.createDataFrame([("b", None), ("c", 3)], schema)
    files.write_version(old, scratch)
    first = files.upsert_snapshot(scratch, new, ["id"])
    assert {tuple(r) for r in first.collect()} == {("a", 1, "kept"), ("b", None, "updated"), ("c", 3, "inserted")}
    # A version whose writer stopped midway: its folder was never entered in the list.
    new.write.parquet(f"{scratch}/rows-cut-short")
    second = files.upsert_snapshot(scratch, new, ["id"])
    assert {tuple(r) for r in second.collect()} == {("a", 1, "kept"), ("b", None, "unchanged"), ("c", 3, "unchanged")}
