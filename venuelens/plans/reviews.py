"""Reviews: de-duplication, enrichment and summaries.

Copies of a review share its ``review_id`` and are identical.  Enrichment runs
per row first and copies are dropped afterwards, on the narrow enriched rows,
so the long review texts never travel through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions import char_length, date_prefix, tag_vibes
from venuelens.operators.frame import require_columns
from venuelens.operators.polarity import score_polarity
from venuelens.sources import load
from venuelens.plans.tips import POLARITY_SQL_TEMPLATE, VIBES_SQL_EXPR

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
ENRICHED_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "review_date",
    "vibe_keywords", "polarity", "sentiment_score", "review_length",
]
REQUIRED = ["user_id", "business_id", "text", "date"]


def count_copies(reviews: DataFrame) -> DataFrame:
    """One row per review with the number of ``copies``."""
    return reviews.groupBy(*REVIEW_COLUMNS).agg(F.count("*").alias("copies"))


def enrich_reviews(reviews: DataFrame, words: DataFrame) -> DataFrame:
    """One row per complete review with a valid date: ``review_date``, mood
    labels, polarity, sentiment label and length.  Copies are removed after
    enrichment, on rows without the text."""
    complete = require_columns(reviews, REQUIRED).withColumn("review_date", date_prefix("date"))
    complete = complete.where(F.col("review_date").isNotNull())
    tagged = tag_vibes(complete, "text").withColumn("review_length", char_length("text"))
    scored = score_polarity(tagged, "text", words)
    # Copies are identical, so a distinct over the narrow enriched columns
    # keeps one row per review and plans as a hash aggregate.
    return scored.select(*ENRICHED_COLUMNS).distinct()


def summarize_per_business(enriched: DataFrame) -> DataFrame:
    """Reviews and mean stars per business."""
    return enriched.groupBy("business_id").agg(
        F.count("*").alias("review_total"), F.avg("stars").alias("avg_stars")
    )


def sentiment_by_stars(enriched: DataFrame) -> DataFrame:
    """Per star rating: reviews, mean polarity, share positive, mean length."""
    return enriched.groupBy("stars").agg(
        F.count("*").alias("reviews"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg(F.when(F.col("sentiment_score") == 1, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg("review_length").alias("avg_length"),
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """(business_id, review_id, stars) once per review; copies collapse in
    each task before the shuffle."""
    return reviews.select("business_id", "review_id", "stars").distinct()


def review_figures(reviews: DataFrame) -> DataFrame:
    """Per business: distinct reviews and their mean stars."""
    return distinct_reviews(reviews).groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("avg_review_stars")
    )


def listing_vs_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each listing's stated rating and review count next to its actual
    reviews.  Reviews are reduced to one row per business before the join."""
    figures = review_figures(reviews)
    joined = businesses.select(
        "business_id",
        F.col("stars").alias("listed_stars"),
        F.col("review_count").alias("listed_reviews"),
    ).join(figures, "business_id", "left")
    return joined.select(
        "business_id",
        "listed_stars",
        "listed_reviews",
        F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"),
        "avg_review_stars",
        (F.col("avg_review_stars") - F.col("listed_stars")).alias("star_gap"),
    )


def distinct_reviewers(reviews: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct authors per business from sketches of at most
    2**``precision`` registers; sketches merge across tasks, so a business with a
    large share of reviews costs one small sketch per task."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision))
    return reviews.groupBy("business_id").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("reviewers"))


def mentions(tips: DataFrame, reviews: DataFrame, term: str = "patio") -> DataFrame:
    """Per business: tips (repeats counted) and distinct reviews whose text
    contains ``term``, ignoring case."""
    needle = term.lower()

    def hit(c: str):
        return F.lower(F.col(c)).contains(needle)

    tip_hits = (
        tips.where(F.col("business_id").isNotNull() & hit("text"))
        .groupBy("business_id")
        .agg(F.count("*").alias("tip_mentions"))
    )
    review_hits = (
        reviews.where(hit("text"))
        .select("business_id", "review_id")
        .distinct()
        .groupBy("business_id")
        .agg(F.count("*").alias("review_mentions"))
    )
    both = tip_hits.join(review_hits, "business_id", "full")
    return both.select(
        "business_id",
        F.coalesce("tip_mentions", F.lit(0)).alias("tip_mentions"),
        F.coalesce("review_mentions", F.lit(0)).alias("review_mentions"),
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Per business and calendar month of the review date: distinct reviews,
    their mean stars, and the change in review count from the business's
    previous month with reviews (NULL for its first month)."""
    month = F.trunc(date_prefix("date"), "month")
    distinct = reviews.select("business_id", "review_id", "stars", "date").distinct()
    per_month = (
        distinct.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars"))
    )
    w = Window.partitionBy("business_id").orderBy("month")
    return per_month.withColumn("review_change", F.col("reviews") - F.lag("reviews").over(w))


# Queries over a folder of input tables ------------------------------------


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_reviews(load(spark, root, "reviews"), load(spark, root, "polarity_words"))


def review_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per review with its number of copies."""
    return count_copies(load(spark, root, "reviews"))


def review_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Enriched reviews, one per review_id."""
    return _enriched(spark, root)


def review_sentiment_by_stars(spark: SparkSession, root: str) -> DataFrame:
    """How review sentiment relates to the star rating."""
    return sentiment_by_stars(_enriched(spark, root))


def business_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listed rating and review count against the actual reviews."""
    return listing_vs_reviews(load(spark, root, "businesses"), load(spark, root, "reviews"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return distinct_reviewers(load(spark, root, "reviews"))


def review_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distinct reviews and mean stars per business, with the change
    from the previous reviewed month."""
    return monthly_trend(load(spark, root, "reviews"))


def keyword_mentions_by_business(spark: SparkSession, root: str, term: str = "patio") -> DataFrame:
    """Tips and reviews per business mentioning a term."""
    return mentions(load(spark, root, "tips"), load(spark, root, "reviews"), term)


# Expected-result SQL (DuckDB) -----------------------------------------------

REVIEW_DEDUPE_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       CAST(count(*) AS BIGINT) AS copies
FROM reviews GROUP BY ALL
"""

_REVIEWS_KEPT_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, text,
       CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) AS review_date
FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL
"""

REVIEW_ENRICH_SQL = f"""
WITH k AS (SELECT * FROM ({_REVIEWS_KEPT_SQL}) WHERE review_date IS NOT NULL),
p AS ({POLARITY_SQL_TEMPLATE.format(src="SELECT text FROM k")})
SELECT k.review_id, k.user_id, k.business_id, k.stars, k.review_date,
       {VIBES_SQL_EXPR} AS vibe_keywords, p.polarity, p.sentiment_score,
       CAST(length(k.text) AS INTEGER) AS review_length
FROM (SELECT *, lower(text) AS lt FROM k) k JOIN p ON p.text = k.text
"""

REVIEW_SENTIMENT_BY_STARS_SQL = f"""
SELECT stars, CAST(count(*) AS BIGINT) AS reviews, avg(polarity) AS avg_polarity,
       avg(CASE WHEN sentiment_score = 1 THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(review_length) AS avg_length
FROM ({REVIEW_ENRICH_SQL}) GROUP BY stars
"""

BUSINESS_REVIEW_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT business_id, review_id, stars FROM reviews),
f AS (SELECT business_id, count(*) AS n, avg(stars) AS s FROM r GROUP BY business_id)
SELECT b.business_id, b.stars AS listed_stars, b.review_count AS listed_reviews,
       CAST(coalesce(f.n, 0) AS BIGINT) AS reviews, f.s AS avg_review_stars,
       f.s - b.stars AS star_gap
FROM businesses b LEFT JOIN f ON f.business_id = b.business_id
"""

KEYWORD_MENTIONS_BY_BUSINESS_SQL = """
WITH t AS (SELECT business_id, count(*) AS n FROM tips
           WHERE business_id IS NOT NULL AND contains(lower(text), 'patio') GROUP BY 1),
r AS (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews
      WHERE contains(lower(text), 'patio') GROUP BY 1)
SELECT coalesce(t.business_id, r.business_id) AS business_id,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tip_mentions,
       CAST(coalesce(r.n, 0) AS BIGINT) AS review_mentions
FROM t FULL JOIN r ON t.business_id = r.business_id
"""

REVIEW_MONTHLY_TREND_SQL = """
WITH r AS (SELECT DISTINCT business_id, review_id, stars, date FROM reviews),
m AS (SELECT business_id,
             CAST(date_trunc('month', CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END) AS DATE) AS month, stars
      FROM r),
g AS (SELECT business_id, month, count(*) AS reviews, avg(stars) AS avg_stars
      FROM m WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, CAST(reviews AS BIGINT) AS reviews, avg_stars,
       CAST(reviews - lag(reviews) OVER (PARTITION BY business_id ORDER BY month) AS BIGINT)
           AS review_change
FROM g
"""
