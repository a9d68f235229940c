import random

from pyspark.sql import functions as F

from venuelens.plans import recommend


def test_taste_beats_popularity(spark, scratch):
    """Made-up reviewers of four tastes, whose next review is held out; one taste is more common than the others."""
    r = random.Random(2)
    rows, held_out = [], {}
    for u in range(400):
        taste = r.choice((0, 0, 0, 1, 2, 3))
        liked = r.sample(range(20), 8)
        *seen, last = [f"{taste}-{i}" for i in liked]
        rows += [(f"u{u}", b, r.choice((4.0, 5.0))) for b in seen]
        held_out[f"u{u}"] = last
    rows += [("busy", f"{t}-{i}", 4.0) for t in range(4) for i in range(18)] + [(None, "0-1", 5.0), ("u0", rows[0][1], None)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    found = recommend.recommend(ratings, scratch, 5).collect()
    popular = {x.business_id for x in recommend.most_reviewed(ratings.select("user_id", "business_id"), 5).collect()}
    hits = sum(held_out.get(x.user_id) == x.business_id for x in found)
    assert hits > 2 * sum(b in popular for b in held_out.values()) and hits > 80
    seen = {x[:2] for x in rows}
    assert not [x for x in found if (x.user_id, x.business_id) in seen]
    # The busy reviewer has left out eight businesses and still gets five.
    assert sorted(x.rank for x in found if x.user_id == "busy") == [1, 2, 3, 4, 5]


def test_every_profile_gets_new_open_businesses(spark, sf001, odd, scratch):
    for n, root in enumerate((sf001, odd)):
        paths = [f"{root}/{name}.parquet" for name in ("reviews", "users", "businesses")]
        found = recommend.business_recommendation(spark, *paths, f"{scratch}/{n}").cache()
        reviews, users, businesses = (spark.read.parquet(p) for p in paths)
        assert found.join(reviews, ["user_id", "business_id"], "left_semi").isEmpty()
        assert found.join(businesses.where("is_open = 1"), "business_id", "left_anti").isEmpty()
        assert found.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("ranks")).where("n <> 10 or ranks <> 10").isEmpty()
        assert found.select("user_id").distinct().count() == users.select("user_id").distinct().count()


def test_no_reviews(spark, scratch):
    ratings = spark.createDataFrame([], "user_id string, business_id string, stars double")
    assert recommend.recommend(ratings, scratch).isEmpty()
