"""Monthly visits per city: how they develop, and how many to expect.

All cities share one trend and one seasonal pattern, learned from their sums, since
most cities have too few visits to show their own.  A city adds its recent level and,
the more visits it has, its own growth.  Months are numbered from year 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.plans.checkins import unpack_visits
from venuelens.sources import read_table, write_table
from venuelens.sources.schemas import BUSINESSES, CHECKINS
from venuelens.sources.sinks import work_dir

# Months that the trend and the seasonal pattern are learned from.
LEARNED_MONTHS = 36
# A visit counts half as much for a city's level this many months later.
HALF_LIFE = 6.0
# Visits in a year from which a city's own growth counts more than that of all.
OWN_GROWTH_VISITS = 100


def monthly_visits(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Parsed visits per city of the business and month: ``city``, ``month``, ``visits``.

    Visits are counted per business before they meet the listings."""
    visits = unpack_visits(checkins).where(F.col("timestamp").isNotNull())
    month = (F.year("timestamp") * 12 + F.month("timestamp") - 1).alias("month")
    counted = visits.groupBy("business_id", month).agg(F.count("*").alias("visits"))
    cities = businesses.select("business_id", "city").distinct()
    return counted.join(cities, "business_id").groupBy("city", "month").agg(F.sum("visits").alias("visits"))


def _common_pattern(past: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """The monthly growth of all visits, in one row, and the seasonal factor of each month of the year."""
    totals = past.groupBy("month").agg(F.sum("visits").alias("visits")).where(F.col("month") >= start - LEARNED_MONTHS)
    # Compared with the same month a year before, so that the seasons don't look like growth.
    year_before = totals.select((F.col("month") + 12).alias("month"), F.col("visits").alias("before"))
    yearly = totals.join(year_before, "month").agg(F.avg(F.ln(F.col("visits") / F.col("before"))).alias("yearly"))
    growth = yearly.select((F.coalesce("yearly", F.lit(0.0)) / 12).alias("growth"))
    level = totals.crossJoin(growth).select((F.col("month") % 12).alias("season"), (F.col("visits") * F.exp(F.col("growth") * (start - F.col("month")))).alias("level"))
    seasons = level.groupBy("season").agg(F.avg("level").alias("level"))
    mean = seasons.agg(F.avg("level").alias("mean"))
    return growth, seasons.crossJoin(mean).select("season", (F.col("level") / F.col("mean")).alias("factor"))


def forecast_visits(monthly: DataFrame, start: int, months: int = 12) -> DataFrame:
    """Expected visits of each city in ``months`` months from ``start`` on: ``city``, ``month``, ``forecast_visits``.

    Learns only from visits before ``start``; a city without any has no forecast.
    A month of the year that the record lacks counts as an average one.
    """
    past = monthly.where(F.col("month") < start)
    growth, seasons = _common_pattern(past, start)
    spark = monthly.sparkSession

    def expected(numbers: DataFrame) -> DataFrame:
        """The common pattern in given months, relative to the level just before ``start``."""
        found = numbers.withColumn("season", F.col("month") % 12).join(seasons, "season", "left").crossJoin(growth)
        return found.withColumn("factor", F.coalesce("factor", F.lit(1.0)))

    weight = F.pow(F.lit(0.5), (start - 1 - F.col("month")) / HALF_LIFE)
    first = past.agg(F.coalesce(F.min("month"), F.lit(start)).alias("first"))
    record = first.select(F.explode(F.sequence("first", F.lit(start))).alias("month")).where(F.col("month") < start)
    # What a city with a level of one visit a month would have had, weighted like its visits.
    common = expected(record).agg(F.sum(weight * F.col("factor") * F.exp(F.col("growth") * (F.col("month") - start + 1))).alias("common"))
    in_year = lambda ago: F.sum(F.when(F.col("month").between(start - 12 * ago, start - 12 * ago + 11), F.col("visits")).otherwise(0))
    cities = past.groupBy("city").agg(F.sum(weight * F.col("visits")).alias("weighted"), in_year(1).alias("last"), in_year(2).alias("before"))
    ahead = expected(spark.range(start, start + months).select(F.col("id").cast("int").alias("month"))).crossJoin(common)
    own = (F.col("last") + OWN_GROWTH_VISITS * F.exp(12 * F.col("growth"))) / (F.col("before") + OWN_GROWTH_VISITS)
    visits = F.col("weighted") / F.col("common") * F.col("factor") * F.pow(own, (F.col("month") - start + 1) / 12)
    return cities.crossJoin(F.broadcast(ahead)).select("city", "month", visits.alias("forecast_visits"))


def _of_year(month: str) -> list:
    return [F.floor(F.col(month) / 12).cast("int").alias("year"), (F.col(month) % 12 + 1).cast("int").alias("month")]


def visit_forecast(spark: SparkSession, checkins_path: str, businesses_path: str, output_root: str) -> DataFrame:
    """Test the forecast on the last calendar year of the record and forecast the twelve months after it.

    Writes ``visit_forecast_test`` (``city``, ``month``, ``forecast_visits``,
    ``actual_visits`` up to the latest visit's month), learned from earlier years only,
    and ``visit_forecast`` (``city``, ``year``, ``month``, ``forecast_visits``), learned
    from the whole record.  A rerun replaces both.  Returns the test.
    """
    root = output_root.rstrip("/")
    counted = monthly_visits(read_table(spark, checkins_path, CHECKINS), read_table(spark, businesses_path, BUSINESSES))
    write_table(counted, f"{root}/monthly_visits")
    monthly = spark.read.schema(counted.schema).parquet(f"{root}/monthly_visits")
    latest = monthly.agg(F.max("month")).first()[0] or 0
    january = latest - latest % 12
    actual = monthly.where(F.col("month") >= january).select(F.col("city").alias("_city"), F.col("month").alias("_month"), "visits")
    expected = forecast_visits(monthly, january, latest - january + 1)
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.col("month") == F.col("_month"))
    test = expected.join(actual, same, "left").select(
        "city", _of_year("month")[1], "forecast_visits", F.coalesce("visits", F.lit(0)).cast("long").alias("actual_visits"))
    write_table(test, f"{root}/visit_forecast_test")
    write_table(forecast_visits(monthly, latest + 1).select("city", *_of_year("month"), "forecast_visits"), f"{root}/visit_forecast")
    return spark.read.schema(test.schema).parquet(f"{root}/visit_forecast_test")


def run_visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Run the forecast job on a folder of input tables."""
    return visit_forecast(spark, f"{root}/checkins.parquet", f"{root}/businesses.parquet", work_dir(spark, "visit-forecast"))
