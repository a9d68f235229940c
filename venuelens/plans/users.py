"""User profiles: cleaning, activity scores and tiers.

``friend_count`` is the number of entries of the packed friends list (repeats,
``"None"`` and ``""`` each count 1, as the raw list reads).  The activity score
is ``ln(review_count + 1) + ln(friend_count + 1)`` and the tier bands it:
``High`` above 4, ``Medium`` above 2, ``Low`` otherwise or when unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import split_list
from venuelens.operators.frame import band, require_columns
from venuelens.plans.reviews import REVIEW_ENRICH_SQL, review_enrich
from venuelens.plans.tips import TIP_ENRICH_SQL, clean_tips, enrich_tips
from venuelens.sources import load

# Activity tiers: (score strictly above, label), checked in order.
TIERS = [(4.0, "High"), (2.0, "Medium")]
LOWEST_TIER = "Low"


def with_counts(users: DataFrame, sep: str = ", ") -> DataFrame:
    """Add ``friend_count`` and take ``review_count`` as a 32-bit integer
    (NULL when missing or out of range)."""
    return users.withColumn("friend_count", F.array_size(split_list("friends", sep))).withColumn(
        "review_count", F.col("review_count").try_cast("int")
    )


def clean_users(users: DataFrame, min_reviews: int = 20, min_friends: int = 10) -> DataFrame:
    """Complete profiles with more than ``min_reviews`` reviews and at least
    ``min_friends`` listed friends."""
    counted = require_columns(
        with_counts(users), ["user_id", "name", "review_count", "friend_count"]
    )
    kept = counted.where(
        (F.col("review_count") > min_reviews) & (F.col("friend_count") >= min_friends)
    )
    return kept.select("user_id", "name", "review_count", "friend_count")


def activity_score():
    return F.ln(F.col("review_count").cast("double") + 1) + F.ln(
        F.col("friend_count").cast("double") + 1
    )


def tier_users(users: DataFrame, tiers=TIERS, lowest: str = LOWEST_TIER) -> DataFrame:
    """Add ``activity_score`` and ``user_tier``."""
    scored = users.withColumn("activity_score", activity_score())
    return scored.withColumn("user_tier", band(F.col("activity_score"), tiers, lowest))


def summarize_tiers(tiered: DataFrame) -> DataFrame:
    """Per tier: users and their mean review count, friend count and score."""
    return tiered.groupBy("user_tier").agg(
        F.count("*").alias("user_count"),
        F.avg("review_count").alias("avg_review_count"),
        F.avg("friend_count").alias("avg_friend_count"),
        F.avg("activity_score").alias("avg_activity_score"),
    )


def tier_tip_activity(tiered: DataFrame, enriched_tips: DataFrame) -> DataFrame:
    """Per tier: users, their cleaned tips, how many of them tipped, and the
    mean sentiment of those tips.  Tips are reduced to one row per author
    before the join."""
    per_user = enriched_tips.groupBy("user_id").agg(
        F.count("*").alias("_tips"), F.sum("sentiment_score").alias("_sent")
    )
    joined = tiered.select("user_id", "user_tier").join(per_user, "user_id", "left")
    return joined.groupBy("user_tier").agg(
        F.count("*").alias("users"),
        F.coalesce(F.sum("_tips"), F.lit(0)).cast("bigint").alias("tips"),
        F.count("_tips").alias("tipping_users"),
        (F.sum("_sent") / F.sum("_tips")).alias("avg_sentiment"),
    )


def tier_review_sentiment(tiered: DataFrame, enriched_reviews: DataFrame) -> DataFrame:
    """Per tier: users, their distinct reviews, how many of them reviewed, and
    the mean sentiment of those reviews."""
    return tier_tip_activity(tiered, enriched_reviews).withColumnsRenamed({"tips": "reviews", "tipping_users": "reviewing_users"})


def elite_years(users: DataFrame, sep: str = ",") -> DataFrame:
    """Per elite year named in the profiles: users holding it and their mean
    review count and mean rating given.  A profile naming a year twice counts
    once; blank entries are ignored."""
    years = F.array_distinct(
        F.filter(F.transform(split_list("elite", sep), lambda y: F.trim(y)), lambda y: y != "")
    )
    exploded = users.select(F.explode(years).alias("elite_year"), "review_count", "average_stars")
    return exploded.groupBy("elite_year").agg(
        F.count("*").alias("users"),
        F.avg("review_count").alias("avg_review_count"),
        F.avg("average_stars").alias("avg_stars_given"),
    )


# Queries over a folder of input tables ------------------------------------


def user_review_tier_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Review activity and sentiment per activity tier of all users."""
    return tier_review_sentiment(tier_users(with_counts(load(spark, root, "users"))), review_enrich(spark, root))


def user_clean(spark: SparkSession, root: str) -> DataFrame:
    """Complete, active user profiles with their friend count."""
    return clean_users(load(spark, root, "users"))


def user_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned users with activity score and tier."""
    return tier_users(clean_users(load(spark, root, "users")))


def user_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Per-tier summary of cleaned users."""
    return summarize_tiers(tier_users(clean_users(load(spark, root, "users"))))


def user_tier_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Per-tier summary of every profile, without the activity filter."""
    return summarize_tiers(tier_users(with_counts(load(spark, root, "users"))))


def elite_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per elite year with their mean review count and rating given."""
    return elite_years(load(spark, root, "users"))


def user_tier_tip_activity(spark: SparkSession, root: str) -> DataFrame:
    """Tip activity and sentiment per activity tier of all users."""
    tips = enrich_tips(clean_tips(load(spark, root, "tips")), load(spark, root, "polarity_words"))
    return tier_tip_activity(tier_users(with_counts(load(spark, root, "users"))), tips)


# Expected-result SQL (DuckDB) -----------------------------------------------

_COUNTED_SQL = """
SELECT user_id, name, TRY_CAST(review_count AS INTEGER) AS review_count,
       CAST(len(string_split(friends, ', ')) AS INTEGER) AS friend_count
FROM users
"""

USER_CLEAN_SQL = f"""
SELECT * FROM ({_COUNTED_SQL})
WHERE user_id IS NOT NULL AND name IS NOT NULL AND review_count IS NOT NULL
  AND friend_count IS NOT NULL AND review_count > 20 AND friend_count >= 10
"""

_TIER_SQL = """
SELECT *, CASE WHEN activity_score > 4 THEN 'High' WHEN activity_score > 2 THEN 'Medium'
               ELSE 'Low' END AS user_tier
FROM (SELECT *, ln(review_count + 1.0) + ln(friend_count + 1.0) AS activity_score FROM ({src}))
"""

USER_ENRICH_SQL = _TIER_SQL.format(src=USER_CLEAN_SQL)

_BY_TIER_SQL = """
SELECT user_tier, CAST(count(*) AS BIGINT) AS user_count, avg(review_count) AS avg_review_count,
       avg(friend_count) AS avg_friend_count, avg(activity_score) AS avg_activity_score
FROM ({src}) GROUP BY user_tier
"""

USER_BY_TIER_SQL = _BY_TIER_SQL.format(src=USER_ENRICH_SQL)

USER_TIER_ALL_USERS_SQL = _BY_TIER_SQL.format(src=_TIER_SQL.format(src=_COUNTED_SQL))


USER_TIER_TIP_ACTIVITY_SQL = f"""
WITH u AS ({_TIER_SQL.format(src=_COUNTED_SQL)}),
t AS (SELECT user_id, count(*) AS n, sum(sentiment_score) AS s FROM ({TIP_ENRICH_SQL}) GROUP BY 1)
SELECT u.user_tier, CAST(count(*) AS BIGINT) AS users, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS tips,
       CAST(count(t.n) AS BIGINT) AS tipping_users, sum(t.s) / sum(t.n) AS avg_sentiment
FROM u LEFT JOIN t ON t.user_id = u.user_id
GROUP BY u.user_tier
"""

USER_REVIEW_TIER_SENTIMENT_SQL = f"""
WITH u AS ({_TIER_SQL.format(src=_COUNTED_SQL)}),
r AS (SELECT user_id, count(*) AS n, sum(sentiment_score) AS s FROM ({REVIEW_ENRICH_SQL}) GROUP BY 1)
SELECT u.user_tier, count(*) AS users, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviews,
       count(r.n) AS reviewing_users, sum(r.s) / sum(r.n) AS avg_sentiment
FROM u LEFT JOIN r ON r.user_id = u.user_id
GROUP BY u.user_tier
"""

ELITE_YEAR_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, trim(y) AS elite_year, review_count, average_stars
           FROM (SELECT user_id, unnest(string_split(elite, ',')) AS y, review_count, average_stars
                 FROM users WHERE elite IS NOT NULL)
           WHERE trim(y) <> '')
SELECT elite_year, CAST(count(*) AS BIGINT) AS users, avg(review_count) AS avg_review_count,
       avg(average_stars) AS avg_stars_given
FROM e GROUP BY elite_year
"""
