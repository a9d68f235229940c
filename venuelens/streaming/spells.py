"""Streams whose late rows may change earlier results.

A late visit can join two sessions or disprove an alert, and a late review can match an
old tip.  So the streams keep what has arrived in exactly one copy, and results follow
from that with the same functions as for whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import date_prefix, strict_timestamp
from venuelens.plans.checkins import unpack_visits
from venuelens.plans.spells import count_by_time, sessions, silent_businesses
from venuelens.sources.schemas import CHECKINS, REVIEWS, TIPS
from venuelens.sources.tables import read_if_exists
from venuelens.streaming.jobs import _keep_newest, _paths, _run, _table, read_stream
from venuelens.streaming.keyed_table import KeyedTable


def visit_times_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running number of visits per business and time, the input of
    :func:`~venuelens.plans.spells.sessions` and :func:`~venuelens.plans.spells.silent_businesses`."""
    visits = unpack_visits(read_stream(spark, folder, CHECKINS, glob, files_per_batch))
    return _keep_newest(spark, count_by_time(visits), KeyedTable(table_path, ["business_id", "timestamp"]), checkpoint)


def _time_of(date: str) -> Column:
    """A row's time; midnight if its date has no time part."""
    return F.coalesce(strict_timestamp(date), F.when(F.length(date) == 10, date_prefix(date).cast("timestamp_ntz")))


def tip_review_stream(
    spark: SparkSession, tip_folder: str, review_folder: str, sink: str, checkpoint: str, max_days: int = 7,
    ended: bool = False, glob: str = "*.parquet", files_per_batch: int | None = None,
) -> DataFrame:
    """Each tip beside its author's reviews of the same business at most ``max_days`` before or after it.

    Returns ``user_id``, ``business_id``, ``text``, ``tip_time``, ``review_id`` and
    ``review_stars``.  Copies of a review count once, repeated tips each.  A tip without a
    match comes out with a NULL review once both streams are more than ``max_days`` past
    it, or at once if the streams have ``ended``; a later match takes the place of that row.
    """
    known = "user_id is not null and business_id is not null"
    tips = read_stream(spark, tip_folder, TIPS, glob, files_per_batch).where(known).withColumn("tip_time", _time_of("date"))
    tips = tips.where("tip_time is not null").select("user_id", "business_id", "text", "tip_time")
    reviews = read_stream(spark, review_folder, REVIEWS, glob, files_per_batch).where(known).withColumn("review_time", _time_of("date"))
    reviews = reviews.where("review_time is not null").select(
        F.col("user_id").alias("_user"), F.col("business_id").alias("_business"), "review_id", F.col("stars").alias("review_stars"), "review_time",
    ).dropDuplicates(["review_id"])
    bound = F.make_dt_interval(days=F.lit(max_days))
    near = F.col("review_time").between(F.col("tip_time") - bound, F.col("tip_time") + bound)
    same = (F.col("user_id") == F.col("_user")) & (F.col("business_id") == F.col("_business"))
    pairs = tips.join(reviews, same & near).select(*tips.columns, "review_id", "review_stars")

    found = {}
    for name, rows in (("tips", tips), ("pairs", pairs), ("times", reviews.select("review_time"))):
        _run(rows.writeStream.format("parquet").option("path", f"{sink}/{name}").option("checkpointLocation", f"{checkpoint}/{name}"))
        found[name] = read_if_exists(spark, f"{sink}/{name}", rows.schema)
    key = ["user_id", "business_id", "tip_time"]
    alone = found["tips"].join(found["pairs"].select(*key).distinct(), key, "left_anti")
    if not ended:
        ends = found["tips"].agg(F.max("tip_time").alias("tips_end")).crossJoin(found["times"].agg(F.max("review_time").alias("reviews_end")))
        past = (F.col("tip_time") + bound < F.col("tips_end")) & (F.col("tip_time") + bound < F.col("reviews_end"))
        alone = alone.crossJoin(F.broadcast(ends)).where(past).select(*tips.columns)
    return found["pairs"].unionByName(alone, allowMissingColumns=True)


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of visits less than 30 minutes apart, from the check-in stream."""
    sink, checkpoint = _paths(spark, "visit-sessions")
    return sessions(visit_times_stream(spark, _table(root, "checkins"), sink, checkpoint))


def silent_business_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Busy businesses without visits for 30 days, from the check-in stream."""
    sink, checkpoint = _paths(spark, "silent-businesses")
    return silent_businesses(visit_times_stream(spark, _table(root, "checkins"), sink, checkpoint))


def tip_review_match_stream(spark: SparkSession, root: str) -> DataFrame:
    """Tips beside reviews of the same author and business within a week, after both streams have ended."""
    sink, checkpoint = _paths(spark, "tip-review-match")
    return tip_review_stream(spark, _table(root, "tips"), _table(root, "reviews"), sink, checkpoint, ended=True)


TIP_REVIEW_MATCH_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS r, user_id, business_id, text, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(date AS TIMESTAMP) END AS tip_time
  FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
), v AS (
  SELECT DISTINCT user_id, business_id, review_id, stars, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(date AS TIMESTAMP) END AS review_time
  FROM reviews
)
SELECT t.user_id, t.business_id, text, tip_time, review_id, stars AS review_stars
FROM t LEFT JOIN v ON t.user_id = v.user_id AND t.business_id = v.business_id AND review_time BETWEEN tip_time - INTERVAL 7 DAY AND tip_time + INTERVAL 7 DAY
WHERE tip_time IS NOT NULL
"""
