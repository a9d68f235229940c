"""Whole jobs: read one input table, run its stages, write named outputs.

Each job reads its input once with a declared schema, writes its first
output, and builds every further output from that written table.  Reading the
written table back cuts the lineage to the raw input, so a lost executor
never forces a second parse of the raw files, and each output folder is
written with one save mode:

* ``overwrite`` (the default) replaces the folder, so rerunning a stopped job
  leaves exactly one complete copy of each output;
* ``errorifexists`` refuses to touch a folder that already exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import weekday_name
from venuelens.functions.columns import WEEKDAY_NAMES
from venuelens.operators.frame import mark_first, share_within, top_with_ties
from venuelens.plans.business import (
    BUSINESS_BY_CATEGORY_SQL,
    BUSINESS_BY_CITY_SQL,
    BUSINESS_CLEAN_SQL,
    CLEAN_COLUMNS,
    clean_businesses,
    enrich_businesses,
    publish_businesses,
    summarize_by_city,
    summarize_by_main_category,
)
from venuelens.plans.checkins import (
    CHECKIN_MONTHLY_SQL,
    CHECKIN_PEAK_HOURS_SQL,
    CHECKIN_TOTALS_SQL,
    CHECKIN_VISITS_SQL,
    CHECKIN_WEEKDAY_SQL,
    VISIT_COLUMNS,
    unpack_visits,
)
from venuelens.plans.reviews import REVIEW_ENRICH_SQL, enrich_reviews, summarize_per_business
from venuelens.plans.tips import (
    TIP_COLUMNS,
    TIP_ENRICH_SQL,
    TIPS_PER_BUSINESS_SQL,
    clean_tips,
    count_per_business,
    enrich_tips,
)
from venuelens.plans.users import (
    USER_BY_TIER_SQL,
    USER_CLEAN_SQL,
    USER_ENRICH_SQL,
    clean_users,
    summarize_tiers,
    tier_users,
)
from venuelens.sources import read_table, write_table
from venuelens.sources.tables import path_exists
from venuelens.sources.schemas import BUSINESSES, CHECKINS, POLARITY_WORDS, REVIEWS, TIPS, USERS
from venuelens.sources.sinks import work_dir


@dataclass
class JobResult:
    """Output folders of one job run, by output name, and their format."""

    outputs: dict[str, str] = field(default_factory=dict)
    fmt: str = "parquet"

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.outputs[name])


def _save(result: JobResult, name: str, df: DataFrame, root: str, mode: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}"
    write_table(df, path, result.fmt, mode)
    result.outputs[name] = path
    return df.sparkSession.read.format(result.fmt).schema(df.schema).load(path)


def business_job(
    spark: SparkSession, input_path: str, output_root: str, fmt: str = "parquet",
    mode: str = "overwrite", input_format: str | None = None,
) -> JobResult:
    """Clean and score listings, rank and scale them, and write the cleaned,
    published, per-city and per-category tables."""
    result = JobResult(fmt=fmt)
    raw = read_table(spark, input_path, BUSINESSES, input_format)
    cleaned = _save(result, "businesses_cleaned", clean_businesses(raw), output_root, mode)
    published = publish_businesses(enrich_businesses(cleaned))
    _save(result, "businesses_published", published, output_root, mode)
    _save(result, "business_by_city", summarize_by_city(cleaned), output_root, mode)
    _save(result, "business_by_category", summarize_by_main_category(cleaned), output_root, mode)
    return result


def business_filter_job(
    spark: SparkSession, input_path: str, output_root: str, fmt: str = "parquet",
    input_format: str | None = None,
) -> JobResult:
    """Write the cleaned, scored listings to ``<output_root>/filtered_business``,
    replacing earlier output."""
    result = JobResult(fmt=fmt)
    raw = read_table(spark, input_path, BUSINESSES, input_format)
    cleaned = clean_businesses(raw).select(*CLEAN_COLUMNS)
    _save(result, "filtered_business", cleaned, output_root, "overwrite")
    return result


def _visit_cube(visits: DataFrame) -> DataFrame:
    """Visits per business, month, hour and weekday: at most a few thousand
    rows per business, from which every trend table is summed."""
    return visits.groupBy(
        "business_id",
        F.month("check_in_date").alias("check_in_month"),
        "check_in_hour",
        weekday_name("check_in_date").alias("day_of_week"),
    ).agg(F.count("*").alias("n"))


def checkin_job(
    spark: SparkSession, input_path: str, output_root: str, fmt: str = "parquet",
    mode: str = "overwrite", input_format: str | None = None,
) -> JobResult:
    """Unpack visit logs, write the visits, then the totals, monthly, peak-hour
    and weekday trend tables."""
    result = JobResult(fmt=fmt)
    raw = read_table(spark, input_path, CHECKINS, input_format)
    visits = _save(result, "checkin_visits", unpack_visits(raw).select(*VISIT_COLUMNS), output_root, mode)
    cube = _visit_cube(visits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = cube.groupBy("business_id").agg(F.sum("n").alias("total_check_ins"))
        monthly = cube.groupBy("business_id", "check_in_month").agg(F.sum("n").alias("monthly_check_ins"))
        monthly = share_within(monthly, "business_id", "monthly_check_ins", "monthly_percentage", cast="float")
        hourly = cube.groupBy("business_id", "check_in_hour").agg(F.sum("n").alias("hourly_check_ins"))
        peaks = top_with_ties(hourly, "business_id", F.col("hourly_check_ins").desc(), 1)
        daily = cube.groupBy("business_id", "day_of_week").agg(F.sum("n").alias("daily_check_ins"))
        order_of_day = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("day_of_week"))
        weekday = mark_first(
            daily, "business_id",
            [F.col("daily_check_ins").desc(), order_of_day.asc_nulls_last()],
            F.col("day_of_week"), "peak_day",
        )
        for name, df in [
            ("checkin_totals", totals.select("business_id", F.col("total_check_ins").cast("bigint").alias("total_check_ins"))),
            ("checkin_monthly", monthly.select("business_id", "check_in_month", F.col("monthly_check_ins").cast("bigint").alias("monthly_check_ins"), "monthly_percentage")),
            ("checkin_peak_hours", peaks.select("business_id", "check_in_hour", F.col("hourly_check_ins").cast("bigint").alias("hourly_check_ins"))),
            ("checkin_weekday", weekday.select("business_id", "day_of_week", F.col("daily_check_ins").cast("bigint").alias("daily_check_ins"), "peak_day")),
        ]:
            _save(result, name, df, output_root, mode)
    finally:
        cube.unpersist()
    return result


def user_job(
    spark: SparkSession, input_path: str, output_root: str, fmt: str = "parquet",
    mode: str = "overwrite", input_format: str | None = None,
) -> JobResult:
    """Keep active users, score and tier them, and write the cleaned,
    enriched and per-tier tables."""
    result = JobResult(fmt=fmt)
    raw = read_table(spark, input_path, USERS, input_format)
    cleaned = _save(result, "users_cleaned", clean_users(raw), output_root, mode)
    enriched = _save(result, "users_enriched", tier_users(cleaned), output_root, mode)
    _save(result, "user_by_tier", summarize_tiers(enriched), output_root, mode)
    return result


def tip_job(
    spark: SparkSession, input_path: str, words_path: str, output_root: str,
    fmt: str = "parquet", mode: str = "errorifexists", input_format: str | None = None,
) -> JobResult:
    """Keep complete recent tips, tag mood, label sentiment and measure length;
    write the enriched tips and tips per business.  By default refuses to
    write anything if one of its folders already exists."""
    result = JobResult(fmt=fmt)
    for name in ("tips_enriched", "tips_per_business"):
        if mode == "errorifexists" and path_exists(spark, f"{output_root.rstrip('/')}/{name}"):
            raise FileExistsError(f"{output_root.rstrip('/')}/{name} already exists")
    raw = read_table(spark, input_path, TIPS, input_format)
    words = read_table(spark, words_path, POLARITY_WORDS)
    enriched = enrich_tips(clean_tips(raw), words).select(
        *TIP_COLUMNS, "vibe_keywords", "sentiment_score", "tip_length"
    )
    enriched = _save(result, "tips_enriched", enriched, output_root, mode)
    _save(result, "tips_per_business", count_per_business(enriched), output_root, mode)
    return result


def review_job(
    spark: SparkSession, input_path: str, words_path: str, output_root: str,
    fmt: str = "parquet", mode: str = "overwrite", input_format: str | None = None,
) -> JobResult:
    """Drop repeated and incomplete reviews, tag mood and sentiment, and write
    the enriched reviews and the per-business summary."""
    result = JobResult(fmt=fmt)
    raw = read_table(spark, input_path, REVIEWS, input_format)
    words = read_table(spark, words_path, POLARITY_WORDS)
    enriched = _save(result, "reviews_enriched", enrich_reviews(raw, words), output_root, mode)
    _save(result, "review_by_business", summarize_per_business(enriched), output_root, mode)
    return result


# Output folders of the batch run, in run order.
BATCH_OUTPUTS = [
    "businesses_cleaned", "businesses_published", "business_by_city", "business_by_category",
    "checkin_visits", "checkin_totals", "checkin_monthly", "checkin_peak_hours", "checkin_weekday",
    "users_cleaned", "users_enriched", "user_by_tier", "tips_enriched", "tips_per_business",
]


def _input(root: str, name: str, input_format: str) -> str:
    return f"{root.rstrip('/')}/{name}.{'json' if input_format == 'json' else 'parquet'}"


def batch_run(
    spark: SparkSession, input_root: str, output_root: str, fmt: str = "parquet",
    input_format: str = "parquet",
) -> DataFrame:
    """Run the business, check-in, user and tip jobs in turn and return one
    row per output folder with the rows it holds.  All outputs are written
    with ``overwrite``, so a rerun reproduces each exactly once."""
    results = [
        business_job(spark, _input(input_root, "businesses", input_format), output_root, fmt, input_format=input_format),
        checkin_job(spark, _input(input_root, "checkins", input_format), output_root, fmt, input_format=input_format),
        user_job(spark, _input(input_root, "users", input_format), output_root, fmt, input_format=input_format),
        tip_job(
            spark, _input(input_root, "tips", input_format), _input(input_root, "polarity_words", "parquet"),
            output_root, fmt, mode="overwrite", input_format=input_format,
        ),
    ]
    folders = {}
    for r in results:
        folders.update(r.outputs)
    counts = [
        spark.read.format(fmt).load(folders[name]).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("output_name"), "row_count"
        )
        for name in BATCH_OUTPUTS
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


# Queries over a folder of input tables: each run writes under a fresh folder
# of the session's shared checkpoint location and returns its main output.


def run_business_job(spark: SparkSession, root: str) -> DataFrame:
    """Business job; returns the published listings."""
    out = work_dir(spark, "business-job")
    return business_job(spark, f"{root}/businesses.parquet", out).read(spark, "businesses_published")


def run_business_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Filter job; returns the cleaned listings written to filtered_business."""
    out = work_dir(spark, "business-filter-job")
    return business_filter_job(spark, f"{root}/businesses.parquet", out).read(spark, "filtered_business")


def run_checkin_job(spark: SparkSession, root: str) -> DataFrame:
    """Check-in job; returns the visits."""
    out = work_dir(spark, "checkin-job")
    return checkin_job(spark, f"{root}/checkins.parquet", out).read(spark, "checkin_visits")


def run_user_job(spark: SparkSession, root: str) -> DataFrame:
    """User job; returns the enriched users."""
    out = work_dir(spark, "user-job")
    return user_job(spark, f"{root}/users.parquet", out).read(spark, "users_enriched")


def run_tip_job(spark: SparkSession, root: str) -> DataFrame:
    """Tip job; returns the enriched tips."""
    out = work_dir(spark, "tip-job")
    return tip_job(spark, f"{root}/tips.parquet", f"{root}/polarity_words.parquet", out).read(
        spark, "tips_enriched"
    )


def run_review_job(spark: SparkSession, root: str) -> DataFrame:
    """Review job; returns the enriched reviews."""
    out = work_dir(spark, "review-job")
    return review_job(spark, f"{root}/reviews.parquet", f"{root}/polarity_words.parquet", out).read(
        spark, "reviews_enriched"
    )


def run_batch(spark: SparkSession, root: str) -> DataFrame:
    """All four jobs in one session; returns rows written per output."""
    return batch_run(spark, root, work_dir(spark, "batch-run"))


# Expected-result SQL (DuckDB): what each job returns -----------------------

BUSINESS_JOB_SQL = f"""
WITH c AS (
  SELECT b.name, b.city, b.state, b.postal_code, b.latitude, b.longitude, b.stars,
         string_split(b.categories, ', ') AS categories,
         string_split(b.categories, ', ')[1] AS main_category,
         b.review_count * b.stars AS popularity_score,
         b.stars + b.review_count + len(string_split(b.categories, ', ')) AS suggestion_probability
  FROM businesses b
  WHERE b.business_id IN (SELECT business_id FROM ({BUSINESS_CLEAN_SQL}))),
m AS (SELECT min(popularity_score) AS lo, max(popularity_score) AS hi FROM c)
SELECT c.*,
       CAST(rank() OVER (PARTITION BY city ORDER BY popularity_score DESC NULLS LAST) AS INTEGER)
           AS popularity_rank_city,
       CAST((popularity_score - lo) / NULLIF(hi - lo, 0) AS FLOAT) AS normalized_popularity
FROM c, m
"""

BUSINESS_FILTER_JOB_SQL = BUSINESS_CLEAN_SQL
CHECKIN_JOB_SQL = CHECKIN_VISITS_SQL
USER_JOB_SQL = USER_ENRICH_SQL
TIP_JOB_SQL = TIP_ENRICH_SQL
REVIEW_JOB_SQL = REVIEW_ENRICH_SQL

_OUTPUT_SQL = {
    "businesses_cleaned": BUSINESS_CLEAN_SQL,
    "businesses_published": BUSINESS_JOB_SQL,
    "business_by_city": BUSINESS_BY_CITY_SQL,
    "business_by_category": BUSINESS_BY_CATEGORY_SQL,
    "checkin_visits": CHECKIN_VISITS_SQL,
    "checkin_totals": CHECKIN_TOTALS_SQL,
    "checkin_monthly": CHECKIN_MONTHLY_SQL,
    "checkin_peak_hours": CHECKIN_PEAK_HOURS_SQL,
    "checkin_weekday": CHECKIN_WEEKDAY_SQL,
    "users_cleaned": USER_CLEAN_SQL,
    "users_enriched": USER_ENRICH_SQL,
    "user_by_tier": USER_BY_TIER_SQL,
    "tips_enriched": TIP_ENRICH_SQL,
    "tips_per_business": TIPS_PER_BUSINESS_SQL,
}

BATCH_RUN_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _OUTPUT_SQL.items()
)
