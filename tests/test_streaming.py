import os

import pytest

from tests.compare import spark_rows
from venuelens.plans import checkins as c
from venuelens.plans import reviews as r
from venuelens.plans import tips as t
from venuelens.streaming import jobs as sj
from venuelens.streaming.keyed_table import KeyedTable


def _land(spark, src, folder, parts):
    """Split a table into several Parquet files, as if they had arrived one
    after another."""
    spark.read.parquet(src).repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _two_runs(spark, scratch, table, parts, run):
    """Stream the first files, stop, let the rest arrive, and resume from the
    same checkpoint."""
    staged = os.path.join(scratch, "staged")
    files = _land(spark, table, staged, parts)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(staged, f), os.path.join(landing, f))
    run(landing)
    for f in files[half:]:
        os.link(os.path.join(staged, f), os.path.join(landing, f))
    return run(landing)


def test_tip_enrich_survives_restart(spark, sf001, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    words = f"{sf001}/polarity_words.parquet"
    got = _two_runs(spark, scratch, f"{sf001}/tips.parquet", 4,
                    lambda d: sj.enrich_tip_stream(spark, d, words, sink, ckpt, files_per_batch=1))
    assert spark_rows(got) == spark_rows(t.tip_enrich(spark, sf001))


def test_tip_dedupe_across_batches(spark, sf001, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    got = _two_runs(spark, scratch, f"{sf001}/tips.parquet", 4,
                    lambda d: sj.dedupe_tip_stream(spark, d, sink, ckpt, files_per_batch=1))
    want = t.tip_dedupe(spark, sf001).drop("copies")
    assert spark_rows(got) == spark_rows(want)


def test_checkin_totals_upsert(spark, sf001, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    got = _two_runs(spark, scratch, f"{sf001}/checkins.parquet", 5,
                    lambda d: sj.checkin_totals_stream(spark, d, table, ckpt, files_per_batch=1))
    assert spark_rows(got) == spark_rows(c.checkin_totals(spark, sf001))


def test_surge_alerts(spark, sf001, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    got = _two_runs(spark, scratch, f"{sf001}/checkins.parquet", 3,
                    lambda d: sj.surge_alerts_stream(spark, d, table, ckpt, files_per_batch=1))
    visits = c.checkin_visits(spark, sf001).where("business_id IS NOT NULL AND timestamp IS NOT NULL")
    want = visits.selectExpr("business_id", "date_trunc('hour', timestamp) AS window_start").groupBy(
        "business_id", "window_start").count().where("count >= 3")
    assert spark_rows(got) == spark_rows(want)


def test_review_business_upsert(spark, sf001, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    got = _two_runs(spark, scratch, f"{sf001}/reviews.parquet", 4,
                    lambda d: sj.review_business_stream(spark, d, table, ckpt, files_per_batch=1))
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").dropDuplicates(["review_id"])
    want = reviews.groupBy("business_id").agg({"review_id": "count", "stars": "avg", "date": "max"})
    want = want.select("business_id", "count(review_id)", "avg(stars)", "max(date)")
    assert spark_rows(got) == spark_rows(want)


def test_review_daily(spark, sf001, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    got = _two_runs(spark, scratch, f"{sf001}/reviews.parquet", 4,
                    lambda d: sj.review_daily_stream(spark, d, table, ckpt, files_per_batch=1))
    from venuelens.functions import date_prefix
    from pyspark.sql import functions as F
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").dropDuplicates(["review_id"])
    want = reviews.withColumn("day", date_prefix("date")).where("day IS NOT NULL").groupBy(
        "business_id", "day").agg(F.count("*"), F.avg("stars"))
    assert spark_rows(got) == spark_rows(want)


def test_watermarked_counts_are_bounded_by_exact_counts(spark, sf001, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    got = sj.review_hourly_watermarked_stream(
        spark, f"{sf001}", sink, ckpt, glob="reviews.parquet")
    from pyspark.sql import functions as F
    from venuelens.functions import strict_timestamp
    exact = (spark.read.parquet(f"{sf001}/reviews.parquet").dropDuplicates(["review_id"])
             .withColumn("ts", strict_timestamp("date")).where("ts IS NOT NULL")
             .groupBy("business_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
             .agg(F.count("*").alias("n")))
    joined = got.join(exact, ["business_id", "window_start"], "left")
    assert joined.where("n IS NULL OR reviews > n").count() == 0
    assert got.count() == exact.count()


def test_empty_stream_gives_empty_results(spark, sf001, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    words = f"{sf001}/polarity_words.parquet"
    got = sj.enrich_tip_stream(spark, empty, words, f"{scratch}/o1", f"{scratch}/c1")
    assert got.count() == 0 and "sentiment_score" in got.columns
    assert sj.checkin_totals_stream(spark, empty, f"{scratch}/t2", f"{scratch}/c2").count() == 0
    assert sj.review_hourly_watermarked_stream(spark, empty, f"{scratch}/o3", f"{scratch}/c3").count() == 0


def test_watermark_drops_late_reviews_and_keeps_open_hours(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    # Made-up reviews: the last but one comes more than 30 days late.
    for i, date in enumerate(["2020-03-01 10:05:00", "2020-03-02 11:00:00", "2020-01-01 09:00:00", "2020-03-02 11:59:59"]):
        row = spark.createDataFrame([(f"r{i}", "b", date)], "review_id string, business_id string, date string")
        row.write.mode("append").parquet(landing)
        got = sj.review_hourly_watermarked_stream(spark, landing, table, ckpt)
    assert {str(r.window_start): r.reviews for r in got.collect()} == {"2020-03-01 10:00:00": 1, "2020-03-02 11:00:00": 2}


def _stored(table, spark):
    schema = spark.createDataFrame([], "k string, v bigint").schema
    return {r.k: r.v for r in table.read(spark, schema).collect()}


def test_keyed_table_upserts(spark, scratch):
    table = KeyedTable(f"{scratch}/kt", ["k"], merge_every=2)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v bigint")
    assert _stored(table, spark) == {}
    table.upsert(batch(("a", 1), ("b", 2), (None, 3)), 0)
    table.upsert(batch(("b", 20), (None, 30), ("c", 4)), 1)
    table.upsert(batch(("b", 20), (None, 30), ("c", 4)), 1)  # replayed
    assert _stored(table, spark) == {"a": 1, "b": 20, None: 30, "c": 4}
    for _ in range(2):
        table.upsert(batch((None, 31), ("d", 5)), 2)  # begins a new version
        assert _stored(table, spark) == {"a": 1, "b": 20, None: 31, "c": 4, "d": 5}


def test_a_write_cut_short_loses_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/kt", ["k"], merge_every=2)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v bigint")
    table.upsert(batch(("a", 1), ("b", 2)), 0)
    table.upsert(batch(("a", 3)), 1)
    broken = batch(("b", 4), ("c", 5)).selectExpr("k", "if(k = 'c', CAST(raise_error('stopped') AS BIGINT), v) AS v")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(broken, 2)
    assert _stored(table, spark) == {"a": 3, "b": 2}
    table.upsert(batch(("b", 4), ("c", 5)), 2)
    assert _stored(table, spark) == {"a": 3, "b": 4, "c": 5}


@pytest.mark.parametrize("query", [
    sj.tip_stream_enrich, sj.tip_stream_dedupe, sj.checkin_stream_totals, sj.checkin_surge_alerts,
    sj.review_stream_business_upsert, sj.review_stream_daily, sj.review_stream_watermarked_counts,
])
def test_tables_stored_as_folders_give_the_same_rows(spark, data_root, scratch, query):
    root = os.path.join(data_root, "sf0.001")
    for name in ("tips", "checkins", "reviews", "polarity_words"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    assert spark_rows(query(spark, scratch)) == spark_rows(query(spark, root))
