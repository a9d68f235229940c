"""Ratings over time and between reviewers: earlier ratings, returning authors, fair means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions import date_prefix
from venuelens.operators.graph import checkpointed
from venuelens.sources import load


def _earlier(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Number and summed stars of the reviews with the same ``key`` before each ``date``.

    Sums run over the days of a key first and then within a day, so that no
    task gets all reviews of a busy business.
    """
    sums = lambda n, s: (F.sum(n).alias("_n"), F.sum(s).alias("_s"))
    day = F.substring("date", 1, 10).alias("_day")
    moments = reviews.where(F.col(key).isNotNull()).groupBy(key, "date").agg(F.count("*").alias("_n"), F.sum("stars").alias("_s"))
    moments = moments.select("*", day)
    rows_before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    days = moments.groupBy(key, "_day").agg(*sums("_n", "_s"))
    past = rows_before(key).orderBy("_day")
    days = days.select(key, "_day", before("_n", past).alias("_days_n"), before("_s", past).alias("_days_s"))
    today = rows_before(key, "_day").orderBy("date")
    moments = moments.select(key, "date", "_day", before("_n", today).alias("_n"), before("_s", today).alias("_s"))
    return moments.join(days, [key, "_day"]).select(
        key, "date", (F.col("_n") + F.col("_days_n")).alias(f"{name}_prior_reviews"), (F.col("_s") + F.col("_days_s")).alias(f"_{name}_sum")
    )


def prior_ratings(reviews: DataFrame) -> DataFrame:
    """Each distinct review with the number and mean stars of its business's and
    its author's earlier reviews.  Reviews of the same second are not earlier."""
    rated = reviews.select("review_id", "business_id", "user_id", "stars", "date").distinct()
    joined = rated.join(_earlier(rated, "business_id", "business"), ["business_id", "date"], "left")
    joined = joined.join(_earlier(rated, "user_id", "author"), ["user_id", "date"], "left")
    figures = []
    for name in ("business", "author"):
        n = F.coalesce(f"{name}_prior_reviews", F.lit(0))
        figures += [n.alias(f"{name}_prior_reviews"), F.when(n > 0, F.col(f"_{name}_sum") / n).alias(f"{name}_prior_stars")]
    return joined.select("review_id", "business_id", "user_id", "stars", *figures)


def retention(reviews: DataFrame) -> DataFrame:
    """Of the users who first reviewed in ``cohort_year``, how many reviewed again ``years_since`` later."""
    dated = reviews.select("user_id", F.year(date_prefix("date")).alias("_year")).where("user_id is not null and _year is not null")
    years = dated.groupBy("user_id").agg(F.collect_set("_year").alias("_years"))
    active = years.select(F.array_min("_years").alias("cohort_year"), F.explode("_years").alias("_year"))
    active = active.groupBy("cohort_year", (F.col("_year") - F.col("cohort_year")).alias("years_since")).agg(F.count("*").alias("active"))
    reviewers = F.max(F.when(F.col("years_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_year"))
    active = active.withColumn("reviewers", reviewers)
    return active.select("cohort_year", "years_since", "reviewers", "active", (F.col("active") / F.col("reviewers")).alias("retention"))


def fair_ratings(reviews: DataFrame, penalty: float = 5.0, tol: float = 1e-5, max_rounds: int = 500) -> DataFrame:
    """Mean stars per business, corrected for how strict its reviewers are.

    A rating is taken as the overall mean plus an offset of the business and one
    of the user.  The offsets minimise the squared errors plus ``penalty`` times
    the squared offsets, which draws businesses with few reviews to the mean.
    Users and businesses are solved in turn until no offset moves by ``tol``.
    """
    rated = reviews.where("user_id is not null").select("review_id", "business_id", "user_id", "stars").distinct()
    pairs = checkpointed(rated.groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("s")))
    mean = pairs.agg(F.sum("s") / F.sum("n")).first()[0] or 0.0

    def offsets(of: str, other: str, known: DataFrame) -> DataFrame:
        left = F.sum(F.col("s") - F.col("n") * (F.lit(mean) + F.col("offset")))
        return pairs.join(known, other).groupBy(of).agg((left / (F.sum("n") + penalty)).alias("offset"))

    figures = pairs.groupBy("business_id").agg(F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars"))
    businesses = checkpointed(figures.select("business_id", F.lit(0.0).alias("offset")))
    for _ in range(max_rounds):
        users = offsets("user_id", "business_id", businesses)
        moved = offsets("business_id", "user_id", users).join(businesses.withColumnRenamed("offset", "_old"), "business_id")
        moved = checkpointed(moved)
        change = moved.agg(F.max(F.abs(F.col("offset") - F.col("_old")))).first()[0] or 0.0
        businesses = moved.drop("_old")
        if change < tol:
            break
    else:
        raise RuntimeError(f"ratings did not converge in {max_rounds} rounds")
    return figures.join(businesses, "business_id").select("business_id", "reviews", "avg_stars", (F.lit(mean) + F.col("offset")).alias("fair_stars"))


def shifts(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """The moment when each business's rating changed most.

    ``shift_date`` parts the reviews dated before it from all others, at least
    ``min_reviews`` on each side, so that the squared errors around the two means
    are least.  Equally good moments (to nine digits) give the earliest.
    Businesses that can't be parted so are left out.
    """
    rated = reviews.select("review_id", "business_id", "stars", "date").distinct()
    # Both sums are stored before they are joined: Spark splits a busy business over tasks only if no side is an aggregate.
    totals = checkpointed(rated.groupBy("business_id").agg(F.count("*").alias("_n"), F.sum("stars").alias("_s")))
    parted = _earlier(rated, "business_id", "business").join(totals, "business_id")
    b, s = F.col("business_prior_reviews"), F.col("_business_sum")
    parted = parted.select(
        "business_id", F.col("date").alias("shift_date"), b.alias("reviews_before"), (s / b).alias("stars_before"),
        (F.col("_n") - b).alias("reviews_after"), ((F.col("_s") - s) / F.nullif(F.col("_n") - b, F.lit(0))).alias("stars_after"),
    ).where((F.col("reviews_before") >= min_reviews) & (F.col("reviews_after") >= min_reviews))
    gap = F.col("stars_after") - F.col("stars_before")
    share = F.col("reviews_before") * F.col("reviews_after") / (F.col("reviews_before") + F.col("reviews_after"))
    parted = checkpointed(parted.withColumn("_strength", share * gap * gap))
    best = checkpointed(parted.groupBy("business_id").agg(F.max("_strength").alias("_best")))
    strongest = parted.join(best, "business_id").where(F.col("_strength") >= F.col("_best") * (1 - 1e-9))
    kept = [c for c in parted.columns if c not in ("business_id", "_strength")]
    return strongest.groupBy("business_id").agg(F.min(F.struct(*kept)).alias("_first")).select("business_id", "_first.*")


# Queries over a folder of input tables ------------------------------------


def review_prior_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each review beside the ratings given before it."""
    return prior_ratings(load(spark, root, "reviews"))


def reviewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning reviewers per year of first review."""
    return retention(load(spark, root, "reviews"))


def business_fair_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of businesses corrected for their reviewers."""
    return fair_ratings(load(spark, root, "reviews"))


def rating_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each business got better or worse."""
    return shifts(load(spark, root, "reviews"))


# Expected-result SQL (DuckDB) -----------------------------------------------

REVIEW_PRIOR_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM reviews),
b AS (SELECT x.review_id, count(y.review_id) AS n, avg(y.stars) AS s
      FROM r x LEFT JOIN r y ON y.business_id = x.business_id AND y.date < x.date GROUP BY 1),
a AS (SELECT x.review_id, count(y.review_id) AS n, avg(y.stars) AS s
      FROM r x LEFT JOIN r y ON y.user_id = x.user_id AND y.date < x.date GROUP BY 1)
SELECT r.review_id, r.business_id, r.user_id, r.stars, b.n AS business_prior_reviews, b.s AS business_prior_stars,
       a.n AS author_prior_reviews, a.s AS author_prior_stars
FROM r JOIN b USING (review_id) JOIN a USING (review_id)
"""

REVIEWER_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT user_id, year(TRY_CAST(substr(date, 1, 10) AS DATE)) AS y FROM reviews
           WHERE user_id IS NOT NULL AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
c AS (SELECT user_id, y, min(y) OVER (PARTITION BY user_id) AS c FROM y WHERE y IS NOT NULL),
n AS (SELECT c, count(DISTINCT user_id) AS n FROM c GROUP BY 1)
SELECT CAST(c.c AS INTEGER) AS cohort_year, CAST(c.y - c.c AS INTEGER) AS years_since, any_value(n.n) AS reviewers,
       count(*) AS active, count(*) / any_value(n.n) AS retention
FROM c JOIN n ON n.c = c.c GROUP BY 1, 2
"""

RATING_SHIFTS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, stars, date FROM reviews),
d AS (SELECT DISTINCT business_id, date FROM r),
p AS (SELECT d.business_id, d.date AS shift_date,
             count(*) FILTER (r.date < d.date) AS reviews_before, avg(stars) FILTER (r.date < d.date) AS stars_before,
             count(*) FILTER (r.date >= d.date) AS reviews_after, avg(stars) FILTER (r.date >= d.date) AS stars_after
      FROM d JOIN r ON r.business_id = d.business_id GROUP BY ALL),
q AS (SELECT *, reviews_before * reviews_after / (reviews_before + reviews_after) * pow(stars_after - stars_before, 2) AS strength
      FROM p WHERE reviews_before >= 10 AND reviews_after >= 10),
m AS (SELECT *, max(strength) OVER (PARTITION BY business_id) AS best FROM q)
SELECT business_id, shift_date, reviews_before, stars_before, reviews_after, stars_after
FROM m WHERE strength >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY shift_date) = 1
"""
