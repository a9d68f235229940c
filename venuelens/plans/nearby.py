"""Competition around each business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import split_list
from venuelens.operators.nearby import places_within
from venuelens.sources import load


def count_competitors(businesses: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Open businesses of the same main category within ``radius_km`` of each open business.

    ``competitors`` is their number, ``nearest_km`` the distance of the nearest (0 at
    the same place) and ``competitor_stars`` their mean rating; the last two are NULL
    without one.  Businesses without a location or categories are left out.

    Businesses at one place are added up first, so that a crowded mall costs one row.
    """
    located = businesses.where("is_open = 1 and latitude is not null and longitude is not null and categories is not null")
    shops = located.select("business_id", F.get(split_list("categories"), 0).alias("main_category"), "latitude", "longitude", "stars")
    place = ["main_category", "latitude", "longitude"]
    places = shops.groupBy(*place).agg(F.count("*").alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("total"))
    around = places_within(places, ["main_category"], radius_km)
    elsewhere = (F.col("other.latitude") != F.col("latitude")) | (F.col("other.longitude") != F.col("longitude"))
    sums = around.groupBy(*place).agg(
        F.sum("other.n").alias("n"), F.sum("other.rated").alias("rated"), F.sum("other.total").alias("total"),
        F.min(F.when(elsewhere | (F.col("other.n") > 1), F.col("distance_km"))).alias("nearest_km"),
    )
    rated = F.col("rated") - F.when(F.col("stars").isNotNull(), 1).otherwise(0)
    others = F.col("total") - F.coalesce("stars", F.lit(0.0))
    return shops.join(sums, place, "left").select(
        "business_id", "main_category",
        F.coalesce(F.col("n") - 1, F.lit(0)).cast("long").alias("competitors"),
        "nearest_km",
        F.when(rated > 0, others / rated).alias("competitor_stars"),
    )


def nearby_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Competitors within two kilometres of each open business."""
    return count_competitors(load(spark, root, "businesses"))


NEARBY_COMPETITORS_SQL = """
WITH shop AS (
  SELECT row_number() OVER () AS r, business_id, string_split(categories, ', ')[1] AS main_category,
         radians(latitude) AS lat, radians(longitude) AS lon, stars
  FROM businesses
  WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND categories IS NOT NULL
), pair AS (
  SELECT a.r, b.stars,
         2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
                                       + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS km
  FROM shop a JOIN shop b ON a.main_category = b.main_category AND a.r <> b.r
), near AS (SELECT r, count(*) AS n, min(km) AS km, avg(stars) AS stars FROM pair WHERE km <= 2 GROUP BY r)
SELECT business_id, main_category, coalesce(n, 0) AS competitors, km AS nearest_km, near.stars AS competitor_stars
FROM shop LEFT JOIN near USING (r)
"""
