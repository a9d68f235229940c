"""Queries joining several tables, all keyed by ``business_id``.

The fact tables (visits, tips, reviews) are first reduced to a few rows per
business with map-side pre-aggregation; only then are they joined to the
listing.  A business holding a large share of all visits or reviews therefore
reaches the join as a handful of rows, and the joins run between tables of
roughly one row per business, co-partitioned by the aggregations before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import weekday_name
from venuelens.operators.frame import share_within
from venuelens.plans.business import (
    BUSINESS_CLEAN_SQL,
    BUSINESS_ENRICH_SQL,
    clean_businesses,
    enrich_businesses,
)
from venuelens.plans.checkins import CHECKIN_VISITS_SQL, count_totals, unpack_visits
from venuelens.plans.reviews import review_figures
from venuelens.plans.tips import TIP_ENRICH_SQL, add_vibes, clean_tips, enrich_tips
from venuelens.sources import load
from venuelens.sources.schemas import WEEKDAYS


def visit_heatmap(visits: DataFrame, businesses: DataFrame) -> DataFrame:
    """Parsed visits per city, weekday and hour of the visited listing."""
    per_business = (
        visits.where(F.col("timestamp").isNotNull())
        .groupBy("business_id", weekday_name("check_in_date").alias("day_of_week"), "check_in_hour")
        .agg(F.count("*").alias("_n"))
    )
    joined = per_business.join(businesses.select("business_id", "city"), "business_id")
    return joined.groupBy("city", "day_of_week", "check_in_hour").agg(F.sum("_n").alias("visits"))


def visits_while_closed(visits: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per listing with opening hours and parsed visits: the visits outside its hours, and their share.

    A closing time not after the opening time falls on the next day.  Days
    without two valid times are closed.
    """
    clock = "([01]?[0-9]|2[0-3]):([0-5]?[0-9])"
    shape = f"^{clock}-{clock}$"
    hours = []
    for day in WEEKDAYS:
        text = F.col("hours")[day]
        part = [F.regexp_extract(text, shape, i).try_cast("int") for i in range(1, 5)]
        opens, closes = part[0] * 60 + part[1], part[2] * 60 + part[3]
        hours.append(F.struct(opens.alias("opens"), F.when(closes > opens, closes).otherwise(closes + 1440).alias("closes")))
    listed = businesses.where("hours is not null").select("business_id", F.array(*hours).alias("_hours"))
    time = F.col("timestamp")
    # At most one row per minute of the week and business.
    minutes = visits.where(time.isNotNull()).groupBy(
        "business_id", F.weekday("check_in_date").alias("_day"), (F.hour(time) * 60 + F.minute(time)).alias("_minute")
    ).agg(F.count("*").alias("_n"))
    today, before = F.col("_hours")[F.col("_day")], F.col("_hours")[(F.col("_day") + 6) % 7]
    since_today = (today["opens"] <= F.col("_minute")) & (F.col("_minute") < today["closes"])
    since_before = F.col("_minute") + 1440 < before["closes"]
    closed = F.when(since_today | since_before, 0).otherwise(F.col("_n"))
    counted = minutes.join(listed, "business_id").groupBy("business_id").agg(
        F.sum("_n").alias("visits"), F.sum(closed).alias("closed_visits")
    )
    return counted.withColumn("closed_share", F.col("closed_visits") / F.col("visits"))


def category_seasonality(visits: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Share of each main category's parsed visits per month of year."""
    per_business = (
        visits.where(F.col("check_in_date").isNotNull())
        .groupBy("business_id", F.month("check_in_date").alias("check_in_month"))
        .agg(F.count("*").alias("_n"))
    )
    joined = per_business.join(cleaned.select("business_id", "main_category"), "business_id")
    monthly = joined.groupBy("main_category", "check_in_month").agg(F.sum("_n").alias("visits"))
    return share_within(monthly, "main_category", "visits", "monthly_percentage")


def scorecard(enriched: DataFrame, visits: DataFrame, tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per enriched listing with its visits, tip sentiment and actual
    review figures."""
    totals = count_totals(visits)
    tip_stats = tips.groupBy("business_id").agg(
        F.count("*").alias("tips"), F.avg("sentiment_score").alias("avg_tip_sentiment")
    )
    figures = review_figures(reviews)
    base = enriched.select("business_id", "popularity_score", "popularity_rank_city")
    joined = base.join(totals, "business_id", "left").join(tip_stats, "business_id", "left").join(
        figures, "business_id", "left"
    )
    return joined.select(
        "business_id",
        "popularity_score",
        "popularity_rank_city",
        F.coalesce("total_check_ins", F.lit(0)).alias("total_check_ins"),
        F.coalesce("tips", F.lit(0)).alias("tips"),
        "avg_tip_sentiment",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "avg_review_stars",
    )


def city_overview(businesses: DataFrame, visits: DataFrame, tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per raw city value: listings, open listings, and the visits, tips and
    distinct reviews of its listings."""
    v = visits.groupBy("business_id").agg(F.count("*").alias("_visits"))
    t = tips.groupBy("business_id").agg(F.count("*").alias("_tips"))
    r = reviews.select("business_id", "review_id").distinct().groupBy("business_id").agg(
        F.count("*").alias("_reviews")
    )
    base = businesses.select("business_id", "city", "is_open")
    joined = base.join(v, "business_id", "left").join(t, "business_id", "left").join(
        r, "business_id", "left"
    )
    return joined.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count(F.when(F.col("is_open") == 1, 1)).alias("open_listings"),
        F.coalesce(F.sum("_visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.sum("_tips"), F.lit(0)).cast("bigint").alias("tips"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def vibe_mix(enriched_tips: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Mood labels of tips per main category of the tipped listing, with each
    label's share of the category's tips."""
    per_label = (
        enriched_tips.select("business_id", F.explode("vibe_keywords").alias("vibe"))
        .groupBy("business_id", "vibe")
        .agg(F.count("*").alias("_n"))
    )
    per_business = enriched_tips.groupBy("business_id").agg(F.count("*").alias("_rows"))
    cats = cleaned.select("business_id", "main_category")
    labels = per_label.join(cats, "business_id").groupBy("main_category", "vibe").agg(
        F.sum("_n").alias("tips")
    )
    totals = per_business.join(cats, "business_id").groupBy("main_category").agg(
        F.sum("_rows").alias("_total")
    )
    return labels.join(totals, "main_category").select(
        "main_category", "vibe", "tips", (F.col("tips") / F.col("_total") * 100).alias("share")
    )


# Queries over a folder of input tables ------------------------------------


def _tips(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tips(clean_tips(load(spark, root, "tips")), load(spark, root, "polarity_words"))


def city_visit_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Visits per city, weekday and hour."""
    return visit_heatmap(unpack_visits(load(spark, root, "checkins")), load(spark, root, "businesses"))


def closed_hour_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits outside opening hours per listing, which point to wrong hours."""
    return visits_while_closed(unpack_visits(load(spark, root, "checkins")), load(spark, root, "businesses"))


def category_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of each main category's visits."""
    cleaned = clean_businesses(load(spark, root, "businesses"))
    return category_seasonality(unpack_visits(load(spark, root, "checkins")), cleaned)


def business_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Rank, visits, tip sentiment and review figures per cleaned listing."""
    enriched = enrich_businesses(clean_businesses(load(spark, root, "businesses")))
    return scorecard(
        enriched, unpack_visits(load(spark, root, "checkins")), _tips(spark, root),
        load(spark, root, "reviews"),
    )


def city_activity_overview(spark: SparkSession, root: str) -> DataFrame:
    """Listings, visits, tips and reviews per city."""
    return city_overview(
        load(spark, root, "businesses"), unpack_visits(load(spark, root, "checkins")),
        load(spark, root, "tips"), load(spark, root, "reviews"),
    )


def category_vibe_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mood labels of tips per main category."""
    return vibe_mix(add_vibes(clean_tips(load(spark, root, "tips"))), clean_businesses(load(spark, root, "businesses")))


# Expected-result SQL (DuckDB) -----------------------------------------------

CITY_VISIT_HEATMAP_SQL = f"""
SELECT b.city, dayname(v.check_in_date) AS day_of_week, v.check_in_hour,
       CAST(count(*) AS BIGINT) AS visits
FROM ({CHECKIN_VISITS_SQL}) v JOIN businesses b ON b.business_id = v.business_id
WHERE v.timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

CLOSED_HOUR_VISITS_SQL = f"""
WITH h AS (SELECT business_id, unnest(map_entries(MAP {{
               'Monday': hours.Monday, 'Tuesday': hours.Tuesday, 'Wednesday': hours.Wednesday, 'Thursday': hours.Thursday,
               'Friday': hours.Friday, 'Saturday': hours.Saturday, 'Sunday': hours.Sunday}}), recursive := true)
           FROM businesses WHERE hours IS NOT NULL),
p AS (SELECT business_id, key, [CAST(x AS INTEGER) FOR x IN regexp_extract_all(value, '[0-9]+')] AS p
      FROM h WHERE regexp_full_match(value, '[0-9]{{1,2}}:[0-9]{{1,2}}-[0-9]{{1,2}}:[0-9]{{1,2}}')),
t AS (SELECT business_id, key, to_minutes(p[1] * 60 + p[2]) AS o,
             to_minutes(p[3] * 60 + p[4] + CASE WHEN (p[3], p[4]) > (p[1], p[2]) THEN 0 ELSE 1440 END) AS c
      FROM p WHERE p[1] < 24 AND p[3] < 24 AND p[2] < 60 AND p[4] < 60),
v AS (SELECT business_id, timestamp AS ts, row_number() OVER () AS id FROM ({CHECKIN_VISITS_SQL}) WHERE timestamp IS NOT NULL),
d AS (SELECT v.*, CAST(v.ts AS DATE) - back.x AS day FROM v, (VALUES (0), (1)) AS back(x)),
i AS (SELECT DISTINCT d.id FROM d JOIN t ON t.business_id = d.business_id AND t.key = dayname(d.day)
      WHERE d.ts >= d.day + t.o AND d.ts < d.day + t.c)
SELECT v.business_id, count(*) AS visits, count(*) - count(i.id) AS closed_visits, (count(*) - count(i.id)) / count(*) AS closed_share
FROM v JOIN businesses b ON b.business_id = v.business_id AND b.hours IS NOT NULL LEFT JOIN i ON i.id = v.id
GROUP BY 1
"""

CATEGORY_MONTHLY_SEASONALITY_SQL = f"""
WITH j AS (SELECT c.main_category, CAST(month(v.check_in_date) AS INTEGER) AS m
           FROM ({CHECKIN_VISITS_SQL}) v JOIN ({BUSINESS_CLEAN_SQL}) c ON c.business_id = v.business_id
           WHERE v.check_in_date IS NOT NULL),
g AS (SELECT main_category, m AS check_in_month, count(*) AS visits FROM j GROUP BY 1, 2)
SELECT main_category, check_in_month, CAST(visits AS BIGINT) AS visits,
       visits / sum(visits) OVER (PARTITION BY main_category) * 100 AS monthly_percentage
FROM g
"""

BUSINESS_SCORECARD_SQL = f"""
WITH e AS ({BUSINESS_ENRICH_SQL}),
v AS (SELECT business_id, count(*) AS n FROM ({CHECKIN_VISITS_SQL}) GROUP BY 1),
t AS (SELECT business_id, count(*) AS n, avg(sentiment_score) AS s FROM ({TIP_ENRICH_SQL}) GROUP BY 1),
r AS (SELECT business_id, count(DISTINCT review_id) AS n, avg(stars) AS s
      FROM (SELECT DISTINCT business_id, review_id, stars FROM reviews) GROUP BY 1)
SELECT e.business_id, e.popularity_score, e.popularity_rank_city,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_check_ins,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tips, t.s AS avg_tip_sentiment,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, r.s AS avg_review_stars
FROM e LEFT JOIN v ON v.business_id = e.business_id
       LEFT JOIN t ON t.business_id = e.business_id
       LEFT JOIN r ON r.business_id = e.business_id
"""

CITY_ACTIVITY_OVERVIEW_SQL = f"""
WITH v AS (SELECT business_id, count(*) AS n FROM ({CHECKIN_VISITS_SQL}) GROUP BY 1),
t AS (SELECT business_id, count(*) AS n FROM tips GROUP BY 1),
r AS (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY 1)
SELECT b.city, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE b.is_open = 1) AS BIGINT) AS open_listings,
       CAST(coalesce(sum(v.n), 0) AS BIGINT) AS visits,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS tips,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviews
FROM businesses b LEFT JOIN v ON v.business_id = b.business_id
     LEFT JOIN t ON t.business_id = b.business_id
     LEFT JOIN r ON r.business_id = b.business_id
GROUP BY b.city
"""

CATEGORY_VIBE_MIX_SQL = f"""
WITH j AS (SELECT c.main_category, t.vibe_keywords
           FROM ({TIP_ENRICH_SQL}) t JOIN ({BUSINESS_CLEAN_SQL}) c ON c.business_id = t.business_id),
tot AS (SELECT main_category, count(*) AS n FROM j GROUP BY 1),
l AS (SELECT main_category, unnest(vibe_keywords) AS vibe FROM j)
SELECT l.main_category, l.vibe, CAST(count(*) AS BIGINT) AS tips,
       count(*) / any_value(tot.n) * 100 AS share
FROM l JOIN tot ON tot.main_category = l.main_category
GROUP BY 1, 2
"""
