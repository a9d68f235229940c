"""Check-in logs: unpacking, visit counts and calendar trends.

A check-in row packs many visit times of one business into one string.  The
logs are unpacked into one row per visit (malformed entries stay, with NULL
time fields) and then counted per business by month, hour, weekday, day and
year.  Every trend is an aggregation with map-side combining, so a business
holding a large share of all visits costs one partial count per task, and the
windows that follow run over a handful of pre-aggregated rows per business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions import split_list, strict_timestamp, weekday_name
from venuelens.functions.columns import WEEKDAY_NAMES
from venuelens.operators.frame import mark_first, share_within, top_with_ties
from venuelens.sources import load

VISIT_COLUMNS = ["business_id", "timestamp", "check_in_date", "check_in_hour"]


def unpack_visits(checkins: DataFrame, sep: str = ", ") -> DataFrame:
    """One row per logged entry: ``business_id``, ``timestamp`` (zone-free,
    NULL when malformed), ``check_in_date`` and ``check_in_hour``.

    The packed string is dropped right after the split, so long logs are not
    carried through the plan.
    """
    entries = checkins.where(F.col("date").isNotNull()).select(
        "business_id", F.explode(split_list("date", sep)).alias("_entry")
    )
    ts = strict_timestamp("_entry")
    return entries.select(
        "business_id",
        ts.alias("timestamp"),
        ts.cast("date").alias("check_in_date"),
        F.hour(ts).alias("check_in_hour"),
    )


def count_totals(visits: DataFrame) -> DataFrame:
    """Visits per business, malformed and repeated entries included."""
    return visits.groupBy("business_id").agg(F.count("*").alias("total_check_ins"))


def count_monthly(visits: DataFrame) -> DataFrame:
    """Visits per business and month of year (years pooled, NULL bucket for
    unparseable visits) with each month's percentage of the business's
    visits, as float."""
    monthly = visits.groupBy("business_id", F.month("check_in_date").alias("check_in_month")).agg(
        F.count("*").alias("monthly_check_ins")
    )
    return share_within(monthly, "business_id", "monthly_check_ins", "monthly_percentage", cast="float")


def count_hourly(visits: DataFrame) -> DataFrame:
    """Hour-of-day histogram per business (NULL bucket for unparseable)."""
    return visits.groupBy("business_id", "check_in_hour").agg(F.count("*").alias("hourly_check_ins"))


def peak_hours(hourly: DataFrame) -> DataFrame:
    """The busiest hour bucket(s) of each business, all ties kept."""
    return top_with_ties(hourly, "business_id", F.col("hourly_check_ins").desc(), 1)


def count_weekday(visits: DataFrame) -> DataFrame:
    """Visits per business and weekday name with ``peak_day`` set on the single
    busiest row of each business (ties to the earliest weekday, Monday first,
    the NULL bucket last)."""
    daily = visits.groupBy("business_id", weekday_name("check_in_date").alias("day_of_week")).agg(
        F.count("*").alias("daily_check_ins")
    )
    order_of_day = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("day_of_week"))
    return mark_first(
        daily,
        "business_id",
        [F.col("daily_check_ins").desc(), order_of_day.asc_nulls_last()],
        F.col("day_of_week"),
        "peak_day",
    )


def count_daily(visits: DataFrame) -> DataFrame:
    """Visits per business and calendar day, parsed visits only."""
    return (
        visits.where(F.col("check_in_date").isNotNull())
        .groupBy("business_id", "check_in_date")
        .agg(F.count("*").alias("visits"))
    )


def count_yearly(visits: DataFrame) -> DataFrame:
    """Visits per business and year with the previous calendar year's count
    (0 when that year has no visits)."""
    yearly = (
        visits.where(F.col("check_in_date").isNotNull())
        .groupBy("business_id", F.year("check_in_date").alias("year"))
        .agg(F.count("*").alias("yearly_visits"))
    )
    w = Window.partitionBy("business_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_count = F.lag("yearly_visits").over(w)
    return yearly.withColumn(
        "prior_year_visits",
        F.when(prev_year == F.col("year") - 1, prev_count).otherwise(F.lit(0)).cast("bigint"),
    )


def visit_span(visits: DataFrame) -> DataFrame:
    """First and last visit, active days and span in days per business.

    Days are collapsed first, so the distinct-day count needs no per-business
    set of dates."""
    days = (
        visits.where(F.col("business_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("business_id", "check_in_date")
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    spans = days.groupBy("business_id").agg(
        F.min("_first").alias("first_visit"),
        F.max("_last").alias("last_visit"),
        F.count("*").alias("active_days"),
    )
    return spans.withColumn(
        "span_days", F.datediff(F.col("last_visit").cast("date"), F.col("first_visit").cast("date"))
    )


def merge_logs(checkins: DataFrame, sep: str = ", ", chunk_chars: int = 10) -> DataFrame:
    """Merge each business's check-in rows into one log sorted by byte order.

    Entries are first sorted and joined within chunks that share their first
    ``chunk_chars`` characters (for well-formed entries, one day), which are
    contiguous ranges of the final order.  Sorting therefore runs in many
    small groups spread over the cluster; the last step only concatenates the
    pre-sorted chunks of a business in chunk order.
    """
    entries = checkins.where(
        F.col("business_id").isNotNull() & F.col("date").isNotNull()
    ).select("business_id", F.explode(split_list("date", sep)).alias("_entry"))
    chunks = entries.groupBy("business_id", F.substring("_entry", 1, chunk_chars).alias("_chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("_entry")), sep).alias("_text"),
        F.count("*").alias("_n"),
    )
    merged = chunks.groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"),
        F.sum("_n").alias("entries"),
    )
    return merged.select(
        "business_id",
        F.array_join(F.transform("_parts", lambda p: p["_text"]), sep).alias("date"),
        "entries",
    )


def heavy_hitters(visits: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all parsed visits with a known
    business, with their visit count and share.

    Counts are exact: each task pre-aggregates its visits per business, so the
    shuffle carries one row per business and task, and the total is a one-row
    aggregate broadcast to the filter.
    """
    parsed = visits.where(F.col("business_id").isNotNull() & F.col("timestamp").isNotNull())
    counts = parsed.groupBy("business_id").agg(F.count("*").alias("visits"))
    total = counts.agg(F.sum("visits").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("visits") >= F.lit(share) * F.col("_total"))
        .select("business_id", "visits", (F.col("visits") / F.col("_total")).alias("share"))
    )


def dormant_businesses(businesses: DataFrame, visits: DataFrame, idle_days: int = 365) -> DataFrame:
    """Open listings whose last parsed visit is more than ``idle_days`` before
    the latest visit date of the whole log, or that have no parsed visit."""
    parsed = visits.where(F.col("check_in_date").isNotNull())
    last = parsed.groupBy("business_id").agg(F.max("check_in_date").alias("last_visit_date"))
    latest = parsed.agg(F.max("check_in_date").alias("_latest"))
    open_ids = businesses.where(F.col("is_open") == 1).select("business_id")
    joined = open_ids.join(last, "business_id", "left").crossJoin(F.broadcast(latest))
    idle = F.datediff(F.col("_latest"), F.col("last_visit_date"))
    return joined.where(F.col("last_visit_date").isNull() | (idle > idle_days)).select(
        "business_id", "last_visit_date", idle.alias("days_idle")
    )


# Queries over a folder of input tables ------------------------------------


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return unpack_visits(load(spark, root, "checkins"))


def checkin_visits(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged visit with parsed time, date and hour."""
    return _visits(spark, root)


def checkin_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total logged visits per business."""
    return count_totals(_visits(spark, root))


def checkin_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Visits per business and month with each month's percentage."""
    return count_monthly(_visits(spark, root))


def checkin_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day histogram per business."""
    return count_hourly(_visits(spark, root))


def checkin_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Busiest hours of each business, ties kept."""
    return peak_hours(count_hourly(_visits(spark, root)))


def checkin_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Visits per weekday with the single peak weekday marked."""
    return count_weekday(_visits(spark, root))


def checkin_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily visit series per business."""
    return count_daily(_visits(spark, root))


def checkin_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly visits per business with the prior year's count."""
    return count_yearly(_visits(spark, root))


def checkin_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last visit, active days and span per business."""
    return visit_span(_visits(spark, root))


def checkin_log_merge(spark: SparkSession, root: str) -> DataFrame:
    """One ordered visit log per business."""
    return merge_logs(load(spark, root, "checkins"))


def approx_top_checkin_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Businesses with at least 1% of all parsed visits."""
    return heavy_hitters(_visits(spark, root), 0.01)


def business_dormancy(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses idle for over a year of the check-in record."""
    return dormant_businesses(load(spark, root, "businesses"), _visits(spark, root))


# Expected-result SQL (DuckDB) -----------------------------------------------

CHECKIN_VISITS_SQL = """
WITH e AS (SELECT business_id, unnest(string_split(date, ', ')) AS entry
           FROM checkins WHERE date IS NOT NULL),
t AS (SELECT business_id,
             CASE WHEN regexp_full_match(entry, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(entry, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM e)
SELECT business_id, ts AS timestamp, CAST(ts AS DATE) AS check_in_date,
       CAST(hour(ts) AS INTEGER) AS check_in_hour
FROM t
"""

CHECKIN_TOTALS_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL})
SELECT business_id, CAST(count(*) AS BIGINT) AS total_check_ins FROM v GROUP BY business_id
"""

CHECKIN_MONTHLY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL}),
m AS (SELECT business_id, CAST(month(check_in_date) AS INTEGER) AS check_in_month,
             CAST(count(*) AS BIGINT) AS monthly_check_ins
      FROM v GROUP BY 1, 2)
SELECT business_id, check_in_month, monthly_check_ins,
       CAST(monthly_check_ins / sum(monthly_check_ins) OVER (PARTITION BY business_id) * 100
            AS FLOAT) AS monthly_percentage
FROM m
"""

CHECKIN_HOURLY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL})
SELECT business_id, check_in_hour, CAST(count(*) AS BIGINT) AS hourly_check_ins
FROM v GROUP BY 1, 2
"""

CHECKIN_PEAK_HOURS_SQL = f"""
WITH h AS ({CHECKIN_HOURLY_SQL})
SELECT business_id, check_in_hour, hourly_check_ins FROM h
QUALIFY hourly_check_ins = max(hourly_check_ins) OVER (PARTITION BY business_id)
"""

CHECKIN_WEEKDAY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL}),
d AS (SELECT business_id, dayname(check_in_date) AS day_of_week,
             isodow(check_in_date) AS dow, CAST(count(*) AS BIGINT) AS daily_check_ins
      FROM v GROUP BY 1, 2, 3)
SELECT business_id, day_of_week, daily_check_ins,
       CASE WHEN row_number() OVER (PARTITION BY business_id
                                    ORDER BY daily_check_ins DESC, dow ASC NULLS LAST) = 1
            THEN day_of_week END AS peak_day
FROM d
"""

CHECKIN_DAILY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL})
SELECT business_id, check_in_date, CAST(count(*) AS BIGINT) AS visits
FROM v WHERE check_in_date IS NOT NULL GROUP BY 1, 2
"""

CHECKIN_YEARLY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL}),
y AS (SELECT business_id, CAST(year(check_in_date) AS INTEGER) AS year,
             CAST(count(*) AS BIGINT) AS yearly_visits
      FROM v WHERE check_in_date IS NOT NULL GROUP BY 1, 2)
SELECT a.business_id, a.year, a.yearly_visits,
       CAST(coalesce(b.yearly_visits, 0) AS BIGINT) AS prior_year_visits
FROM y a LEFT JOIN y b
  ON a.business_id IS NOT DISTINCT FROM b.business_id AND b.year = a.year - 1
"""

CHECKIN_SPAN_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL})
SELECT business_id, min(timestamp) AS first_visit, max(timestamp) AS last_visit,
       CAST(count(DISTINCT check_in_date) AS BIGINT) AS active_days,
       CAST(date_diff('day', CAST(min(timestamp) AS DATE), CAST(max(timestamp) AS DATE))
            AS INTEGER) AS span_days
FROM v WHERE business_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY business_id
"""

CHECKIN_LOG_MERGE_SQL = """
WITH e AS (SELECT business_id, unnest(string_split(date, ', ')) AS entry
           FROM checkins WHERE business_id IS NOT NULL AND date IS NOT NULL)
SELECT business_id, array_to_string(list_sort(list(entry)), ', ') AS date,
       CAST(count(*) AS BIGINT) AS entries
FROM e GROUP BY business_id
"""

APPROX_TOP_CHECKIN_BUSINESSES_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL}),
c AS (SELECT business_id, count(*) AS n FROM v
      WHERE business_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT business_id, CAST(n AS BIGINT) AS visits, n / total AS share
FROM c, t WHERE n >= 0.01 * total
"""

BUSINESS_DORMANCY_SQL = f"""
WITH v AS ({CHECKIN_VISITS_SQL}),
last AS (SELECT business_id, max(check_in_date) AS last_visit_date FROM v
         WHERE check_in_date IS NOT NULL GROUP BY 1),
ref AS (SELECT max(check_in_date) AS r FROM v)
SELECT b.business_id, l.last_visit_date,
       CAST(date_diff('day', l.last_visit_date, ref.r) AS INTEGER) AS days_idle
FROM businesses b LEFT JOIN last l ON b.business_id = l.business_id, ref
WHERE b.is_open = 1
  AND (l.last_visit_date IS NULL OR date_diff('day', l.last_visit_date, ref.r) > 365)
"""
