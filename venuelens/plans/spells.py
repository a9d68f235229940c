"""Spells of visits and of silence: sessions, and busy businesses that fell silent.

Both work on visits counted by business and time.  They first look at each day of a
business by itself and then at its days in order, so the visits of a busy business are
spread over tasks and only a few rows a day meet in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.plans.checkins import CHECKIN_VISITS_SQL, unpack_visits
from venuelens.sources import load


def count_by_time(visits: DataFrame) -> DataFrame:
    """``visits`` per ``business_id`` and ``timestamp``; unparseable times and unknown businesses are left out."""
    known = visits.where("business_id is not null and timestamp is not null")
    return known.groupBy("business_id", "timestamp").agg(F.count("*").alias("visits"))


def _join_spells(spells: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Join spells that lie less than ``gap_minutes`` apart."""
    order = Window.partitionBy(*within).orderBy("session_start")
    reached = F.max("last_visit").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("session_start") >= F.col("reached") + F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = F.when(F.col("reached").isNull() | apart, 1).otherwise(0)
    numbered = spells.withColumn("reached", reached).withColumn("begins", begins)
    numbered = numbered.withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "number").agg(
        F.min("session_start").alias("session_start"), F.max("last_visit").alias("last_visit"), F.sum("visits").alias("visits"))


def sessions(counted: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Unbroken spells of visits per business: ``session_start``, ``last_visit`` and ``visits``.

    ``counted`` is the result of :func:`count_by_time`.  Visits less than ``gap_minutes``
    apart belong together, and so do chains of them, however long.
    """
    moments = counted.select("business_id", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("last_visit"), "visits")
    in_day = _join_spells(moments.withColumn("day", F.to_date("session_start")), ["business_id", "day"], gap_minutes)
    return _join_spells(in_day, ["business_id"], gap_minutes).select("business_id", "session_start", "last_visit", "visits")


def silent_businesses(counted: DataFrame, busy_visits: int = 5, silent_days: int = 30) -> DataFrame:
    """Busy businesses that fell silent: ``business_id``, ``last_visit`` and ``recent_visits``.

    A business is busy at its last visit if it had ``busy_visits`` within the
    ``silent_days`` before.  It has fallen silent once the record goes on for more than
    ``silent_days`` without another visit; the record ends with the latest visit to any
    business, so nobody has to wait for its return.  Each silence counts.
    """
    span = F.make_dt_interval(days=F.lit(silent_days))
    dated = counted.withColumn("day", F.to_date("timestamp"))
    days = dated.groupBy("business_id", "day").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last_visit"), F.sum("visits").alias("n"))
    latest = days.agg(F.max("last_visit").alias("latest"))
    order = Window.partitionBy("business_id").orderBy(F.unix_date("day"))
    spells = days.select(
        "business_id", "day", "last_visit", F.lead("first").over(order).alias("next"),
        F.sum("n").over(order.rangeBetween(1 - silent_days, 0)).alias("whole_days"),
    ).crossJoin(F.broadcast(latest))
    silent = spells.where((F.col("next").isNull() | (F.col("next") > F.col("last_visit") + span)) & (F.col("latest") > F.col("last_visit") + span))
    # Of the first day within reach, only the hours after that of the last visit count.
    edge = dated.select("business_id", "day", "timestamp", F.col("visits").alias("edge"))
    joined = silent.withColumn("day", F.date_sub("day", silent_days)).join(edge, ["business_id", "day"], "left")
    late = F.when(F.col("timestamp") > F.col("last_visit") - span, F.col("edge")).otherwise(0)
    found = joined.groupBy("business_id", "last_visit").agg((F.max("whole_days") + F.sum(late)).alias("recent_visits"))
    return found.where(F.col("recent_visits") >= busy_visits)


def sessions_of_table(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the whole check-in table."""
    return sessions(count_by_time(unpack_visits(load(spark, root, "checkins"))))


VISIT_SESSIONS_SQL = f"""
WITH v AS (SELECT business_id, timestamp AS t FROM ({CHECKIN_VISITS_SQL}) WHERE business_id IS NOT NULL AND timestamp IS NOT NULL),
b AS (SELECT *, coalesce(t >= lag(t) OVER w + INTERVAL 30 MINUTE, true)::INT AS begins FROM v WINDOW w AS (PARTITION BY business_id ORDER BY t)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY business_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS number FROM b)
SELECT business_id, min(t) AS session_start, max(t) AS last_visit, count(*) AS visits FROM s GROUP BY business_id, number
"""

SILENT_BUSINESS_ALERTS_SQL = f"""
WITH v AS (SELECT business_id, timestamp AS t FROM ({CHECKIN_VISITS_SQL}) WHERE business_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT business_id, t,
             count(*) OVER (PARTITION BY business_id ORDER BY t RANGE BETWEEN INTERVAL '29 days 23:59:59' PRECEDING AND CURRENT ROW) AS recent,
             count(*) OVER (PARTITION BY business_id ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING)
             - count(*) OVER (PARTITION BY business_id, t) AS later
      FROM v)
SELECT DISTINCT business_id, t AS last_visit, recent AS recent_visits
FROM c WHERE recent >= 5 AND later = 0 AND t + INTERVAL 30 DAY < (SELECT max(t) FROM v)
"""
