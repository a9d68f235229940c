"""Businesses that users would like, learned from who reviewed what."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.frame import numbered
from venuelens.operators.matches import best_products, pack_products
from venuelens.sources import read_table, write_table
from venuelens.sources.schemas import BUSINESSES, REVIEWS, USERS
from venuelens.sources.sinks import work_dir

# Ratings below this speak against a business.
NEUTRAL_STARS = 2.5


def recommend(ratings: DataFrame, scratch: str, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """The ``k`` businesses that each reviewer should like most, without those they reviewed.

    ``ratings`` holds ``user_id``, ``business_id`` and ``stars``; several ratings of a
    business by one user count as their mean, and one without stars as neutral praise.
    Returns ``user_id``, ``business_id``, ``rank`` and ``score``, the expected preference.
    Intermediate tables go to the folder ``scratch``.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    known = ratings.where("user_id is not null and business_id is not null")
    liking = F.coalesce(F.avg("stars"), F.lit(NEUTRAL_STARS + 1)) - NEUTRAL_STARS
    rated = known.groupBy("user_id", "business_id").agg(liking.cast("float").alias("liking"))
    users, businesses = stored(numbered(known, "user_id", "user"), "users"), stored(numbered(known, "business_id", "business"), "businesses")
    numbers = stored(rated.join(users, "user_id").join(businesses, "business_id").select("user", "business", "liking"), "ratings")
    if numbers.isEmpty():
        return spark.createDataFrame([], "user_id string, business_id string, rank int, score float")
    als = ALS(userCol="user", itemCol="business", ratingCol="liking", implicitPrefs=True, rank=rank, alpha=10.0, regParam=0.1, maxIter=8, seed=seed)
    model = als.fit(numbers)

    packed = stored(pack_products(model.itemFactors.withColumnRenamed("features", "vector")), "vectors")
    seen = numbers.groupBy(F.col("user").alias("id")).agg(F.collect_list("business").alias("seen"))
    asking = stored(model.userFactors.withColumnRenamed("features", "vector").join(seen, "id"), "asking")
    new = best_products(asking, packed, k).withColumnRenamed("product", "business").join(businesses, "business")
    order = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "business_id"))
    best = new.withColumn("rank", order).where(F.col("rank") <= k)
    return best.join(users, "user").select("user_id", "business_id", "rank", "score")


def most_reviewed(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most reviewers, as ``business_id`` and ``rank``."""
    counted = ratings.where("user_id is not null and business_id is not null").distinct().groupBy("business_id").agg(F.count("*").alias("n"))
    top = counted.orderBy(F.desc("n"), "business_id").limit(k)
    return top.select("business_id", F.row_number().over(Window.orderBy(F.desc("n"), "business_id")).alias("rank"))


def business_recommendation(
    spark: SparkSession, reviews_path: str, users_path: str, businesses_path: str, output_root: str, k: int = 10,
) -> DataFrame:
    """Write ``k`` open businesses for each user profile to ``recommendations`` and return them.

    Columns are ``user_id``, ``business_id``, ``rank`` and ``score``.  Users who reviewed
    no open business get the most reviewed ones, with a NULL score.  Nobody gets a
    business that they reviewed.  A rerun replaces the output.
    """
    root = output_root.rstrip("/")
    reviews = read_table(spark, reviews_path, REVIEWS).select("user_id", "business_id", "stars")
    open_ones = read_table(spark, businesses_path, BUSINESSES).where("is_open = 1").select("business_id").distinct()
    profiles = read_table(spark, users_path, USERS).select("user_id").distinct()
    ratings = reviews.join(open_ones, "business_id", "left_semi")
    learned = recommend(ratings, f"{root}/learning", k)
    write_table(learned, f"{root}/learned")
    learned = spark.read.schema(learned.schema).parquet(f"{root}/learned")
    popular = most_reviewed(ratings.select("user_id", "business_id"), k)
    newcomers = profiles.join(ratings, "user_id", "left_anti").crossJoin(F.broadcast(popular))
    both = learned.join(profiles, "user_id", "left_semi").unionByName(newcomers.withColumn("score", F.lit(None).cast("float")))
    write_table(both, f"{root}/recommendations")
    return spark.read.schema(both.schema).parquet(f"{root}/recommendations")


def run_business_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Run the recommendation job on a folder of input tables."""
    paths = [f"{root}/{name}.parquet" for name in ("reviews", "users", "businesses")]
    return business_recommendation(spark, *paths, work_dir(spark, "recommendation"))
