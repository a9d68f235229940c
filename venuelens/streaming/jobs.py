"""Streaming jobs over folders of arriving files.

Each job reads its table as a stream of Parquet files with a declared schema
(``glob`` selects which files of the folder belong to the stream), keeps its
progress and operator state in ``checkpoint``, and writes to ``sink``.  A run
processes everything available and stops (``availableNow``); running it again
with the same checkpoint resumes where it stopped, neither losing nor
repeating rows:

* appending jobs write through the file sink, whose commit log makes each
  batch appear exactly once, or through per-batch folders that a replayed
  batch overwrites with the same rows;
* keyed jobs emit updated rows only (``update`` mode) and upsert them into a
  :class:`KeyedTable`, where a replayed batch replaces only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.functions import date_prefix, hour_start, strict_timestamp
from venuelens.plans.checkins import CHECKIN_TOTALS_SQL, CHECKIN_VISITS_SQL, unpack_visits
from venuelens.plans.tips import TIP_COLUMNS, TIP_ENRICH_SQL, clean_tips, enrich_tips
from venuelens.sources.schemas import CHECKINS, POLARITY_WORDS, REVIEWS, TIPS
from venuelens.sources.sinks import work_dir
from venuelens.sources.tables import read_if_exists
from venuelens.streaming.keyed_table import BATCH, KeyedTable


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows written to a sink folder; empty when no batch wrote any."""
    return read_if_exists(spark, sink, schema).select(*schema.fieldNames())


def _keep_newest(spark: SparkSession, rows: DataFrame, table: KeyedTable, checkpoint: str) -> DataFrame:
    """Run a stream of updated rows into ``table`` and return the table's rows."""
    _run(rows.writeStream.outputMode("update").foreachBatch(table.upsert).option("checkpointLocation", checkpoint))
    return table.read(spark, rows.schema)


def enrich_tip_stream(
    spark: SparkSession, folder: str, words_path: str, sink: str, checkpoint: str,
    glob: str = "*.parquet", files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and enrich arriving tips and append them to ``sink``.

    Each micro-batch is enriched with the batch plan (so the word list may be
    of any size) and written to its own ``batch_id`` folder; a replayed batch
    overwrites its folder with the same rows.  Returns the sink's rows."""
    words = spark.read.schema(POLARITY_WORDS).parquet(words_path)
    stream = read_stream(spark, folder, TIPS, glob, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = enrich_tips(clean_tips(batch), words).select(
            *TIP_COLUMNS, "vibe_keywords", "sentiment_score", "tip_length"
        )
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH}={batch_id}")

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    schema = enrich_tips(clean_tips(spark.createDataFrame([], TIPS)), words).select(
        *TIP_COLUMNS, "vibe_keywords", "sentiment_score", "tip_length"
    ).schema
    return _read_sink(spark, sink, schema)


def dedupe_tip_stream(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pass each distinct tip on once: the set of rows already seen is kept
    in the checkpointed state store.  Returns the sink's rows."""
    stream = read_stream(spark, folder, TIPS, glob, files_per_batch)
    _run(
        stream.dropDuplicates(TIP_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _read_sink(spark, sink, TIPS)


def checkin_totals_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running visit totals per business, upserted into a keyed table."""
    visits = unpack_visits(read_stream(spark, folder, CHECKINS, glob, files_per_batch))
    totals = visits.groupBy("business_id").agg(F.count("*").alias("total_check_ins"))
    return _keep_newest(spark, totals, KeyedTable(table_path, ["business_id"]), checkpoint)


def surge_alerts_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, threshold: int = 3,
    glob: str = "*.parquet", files_per_batch: int | None = None,
) -> DataFrame:
    """Business clock-hours with at least ``threshold`` parsed visits.  Late
    visits still count: the hourly counts have no watermark."""
    visits = unpack_visits(read_stream(spark, folder, CHECKINS, glob, files_per_batch))
    hourly = (
        visits.where(F.col("business_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("business_id", hour_start("timestamp").alias("window_start"))
        .agg(F.count("*").alias("visits"))
        .where(F.col("visits") >= threshold)
    )
    return _keep_newest(spark, hourly, KeyedTable(table_path, ["business_id", "window_start"]), checkpoint)


def review_business_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per business: distinct reviews, mean stars and latest date text, with
    repeated review ids dropped across batches, upserted by business."""
    reviews = read_stream(spark, folder, REVIEWS, glob, files_per_batch)
    per_business = reviews.dropDuplicates(["review_id"]).groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars"),
        F.max("date").alias("last_review"),
    )
    return _keep_newest(spark, per_business, KeyedTable(table_path, ["business_id"]), checkpoint)


def review_daily_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily distinct reviews and mean stars per business by review date.
    Late reviews are accepted whenever they arrive (no watermark)."""
    reviews = read_stream(spark, folder, REVIEWS, glob, files_per_batch)
    daily = (
        reviews.dropDuplicates(["review_id"])
        .withColumn("day", date_prefix("date"))
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "day")
        .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars"))
    )
    return _keep_newest(spark, daily, KeyedTable(table_path, ["business_id", "day"]), checkpoint)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def review_hourly_watermarked_stream(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, lateness: str = "30 days",
    glob: str = "*.parquet", files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly review counts per business by review time, with a lateness
    bound: reviews more than ``lateness`` older than the latest review time
    seen are dropped, and copies of a review id within the bound are counted once.
    Hours that may still change are included.

    The zone-free review time is mapped to the instant with the same UTC wall
    clock, so hour windows follow the written time in every session zone."""
    reviews = read_stream(spark, folder, REVIEWS, glob, files_per_batch)
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, _ts)")
    timed = (
        reviews.withColumn("_ts", strict_timestamp("date"))
        .where(F.col("_ts").isNotNull())
        .withColumn("event_time", F.timestamp_micros(micros))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["review_id"])
    )
    hourly = timed.groupBy("business_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("reviews")
    )
    start_ntz = F.expr(f"timestampadd(MICROSECOND, unix_micros(w.start), {_EPOCH_NTZ})")
    out = hourly.select("business_id", start_ntz.alias("window_start"), "reviews")
    return _keep_newest(spark, out, KeyedTable(table_path, ["business_id", "window_start"]), checkpoint)


# Queries over a folder of input tables: the table file itself is the stream
# source, and each run keeps its sink and checkpoint under a fresh folder of
# the session's shared checkpoint location.


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _table(root: str, name: str) -> str:
    """Path of a table for a stream, be it one file or a folder of part files.

    The braces make it a pattern, which a stream also takes for a single file."""
    return f"{root}/{{{name}.parquet}}"


def tip_stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Stream tips, clean and enrich them, append to a restartable sink."""
    sink, ckpt = _paths(spark, "tip-stream-enrich")
    return enrich_tip_stream(spark, _table(root, "tips"), f"{root}/polarity_words.parquet", sink, ckpt)


def tip_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Stream tips, passing each distinct tip once."""
    sink, ckpt = _paths(spark, "tip-stream-dedupe")
    return dedupe_tip_stream(spark, _table(root, "tips"), sink, ckpt)


def checkin_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running visit totals per business from the check-in stream."""
    sink, ckpt = _paths(spark, "checkin-stream-totals")
    return checkin_totals_stream(spark, _table(root, "checkins"), sink, ckpt)


def checkin_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Business-hours with at least three check-ins."""
    sink, ckpt = _paths(spark, "checkin-surge-alerts")
    return surge_alerts_stream(spark, _table(root, "checkins"), sink, ckpt)


def review_stream_business_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-business review figures upserted from the review stream."""
    sink, ckpt = _paths(spark, "review-stream-upsert")
    return review_business_stream(spark, _table(root, "reviews"), sink, ckpt)


def review_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily review figures per business from the review stream."""
    sink, ckpt = _paths(spark, "review-stream-daily")
    return review_daily_stream(spark, _table(root, "reviews"), sink, ckpt)


def review_stream_watermarked_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly review counts per business with a 30-day lateness bound."""
    sink, ckpt = _paths(spark, "review-stream-watermarked")
    return review_hourly_watermarked_stream(spark, _table(root, "reviews"), sink, ckpt)


# Expected-result SQL (DuckDB): the final result of each stream once the whole
# table has arrived.

TIP_STREAM_ENRICH_SQL = TIP_ENRICH_SQL
CHECKIN_STREAM_TOTALS_SQL = CHECKIN_TOTALS_SQL

TIP_STREAM_DEDUPE_SQL = """
SELECT DISTINCT user_id, business_id, text, date, compliment_count FROM tips
"""

CHECKIN_SURGE_ALERTS_SQL = f"""
SELECT business_id, date_trunc('hour', timestamp) AS window_start, CAST(count(*) AS BIGINT) AS visits
FROM ({CHECKIN_VISITS_SQL})
WHERE business_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""

REVIEW_STREAM_BUSINESS_UPSERT_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS avg_stars,
       max(date) AS last_review
FROM (SELECT DISTINCT review_id, business_id, stars, date FROM reviews)
GROUP BY business_id
"""

REVIEW_STREAM_DAILY_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, stars,
                  CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) AS day
           FROM reviews)
SELECT business_id, day, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS avg_stars
FROM r WHERE day IS NOT NULL GROUP BY 1, 2
"""
