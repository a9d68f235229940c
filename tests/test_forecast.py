import os

import pytest
from pyspark.sql import functions as F

from venuelens.plans import forecast


def test_last_year_is_forecast_well(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.1")
    found = forecast.visit_forecast(spark, f"{root}/checkins.parquet", f"{root}/businesses.parquet", scratch)
    error = F.sum(F.abs(F.col("forecast_visits") - F.col("actual_visits"))) / F.sum("actual_visits")
    error, total, least = found.agg(error, F.sum("actual_visits"), F.min("forecast_visits")).first()
    assert total >= 10000 and error < 0.17 and least >= 0
    assert found.count() == found.select("city", "month").distinct().count() == 12 * found.select("city").distinct().count()
    ahead = spark.read.parquet(f"{scratch}/visit_forecast")
    assert {r.year for r in ahead.select("year").distinct().collect()} == {2025}
    assert ahead.groupBy("city").count().where("count <> 12").isEmpty()
    # Visits grow, so next year's total is above this year's.
    assert ahead.agg(F.sum("forecast_visits")).first()[0] > total


def test_steady_growth_and_season_are_found(spark):
    """Made-up visits of two cities that grow by 2% a month and double each December; one city has no name."""
    level = lambda t: 1000 * 1.02 ** (t - 24000) * (2 if t % 12 == 11 else 1)
    rows = [(city, t, round(size * level(t))) for t in range(24000, 24060) for city, size in (("a", 5), (None, 1))]
    monthly = spark.createDataFrame(rows, "city string, month int, visits long")
    found = {(r.city, r.month): r.forecast_visits for r in forecast.forecast_visits(monthly, 24048).collect()}
    assert len(found) == 24
    for (city, month), visits in found.items():
        assert visits == pytest.approx((5 if city else 1) * level(month), rel=0.03)
    assert forecast.forecast_visits(monthly, 24000).count() == 0


def test_odd_tables(spark, odd, scratch):
    assert forecast.visit_forecast(spark, f"{odd}/checkins.parquet", f"{odd}/businesses.parquet", scratch).count() > 0
