import os
import subprocess
import sys

import pytest

from tests.compare import assert_same, duck, spark_rows
from venuelens.plans import checkins as c
from venuelens.plans import jobs
from venuelens.plans import tips as t
from venuelens.plans import users as u


def test_checkin_job_matches_queries(spark, sf001, scratch):
    result = jobs.checkin_job(spark, f"{sf001}/checkins.parquet", scratch)
    pairs = [
        ("checkin_visits", c.checkin_visits), ("checkin_totals", c.checkin_totals),
        ("checkin_monthly", c.checkin_monthly), ("checkin_peak_hours", c.checkin_peak_hours),
        ("checkin_weekday", c.checkin_weekday),
    ]
    for name, query in pairs:
        assert spark_rows(result.read(spark, name), 6) == spark_rows(query(spark, sf001), 6), name


def test_json_output_round_trip(spark, sf001, scratch):
    result = jobs.user_job(spark, f"{sf001}/users.parquet", scratch, fmt="json")
    got = spark.read.schema(u.user_enrich(spark, sf001).schema).json(result.outputs["users_enriched"])
    assert spark_rows(got, 8) == spark_rows(u.user_enrich(spark, sf001), 8)


def test_tip_job_refuses_existing_folder(spark, sf001, scratch):
    result = jobs.tip_job(spark, f"{sf001}/tips.parquet", f"{sf001}/polarity_words.parquet", scratch)
    assert spark_rows(result.read(spark, "tips_enriched")) == spark_rows(t.tip_enrich(spark, sf001))
    with pytest.raises(Exception):
        jobs.tip_job(spark, f"{sf001}/tips.parquet", f"{sf001}/polarity_words.parquet", scratch)


def test_tip_job_writes_nothing_if_a_later_folder_exists(spark, sf001, scratch):
    spark.range(1).write.parquet(f"{scratch}/tips_per_business")
    with pytest.raises(FileExistsError):
        jobs.tip_job(spark, f"{sf001}/tips.parquet", f"{sf001}/polarity_words.parquet", scratch)
    assert not os.path.exists(f"{scratch}/tips_enriched")


def test_cli_filter_job_and_failure(sf001, scratch):
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    ok = subprocess.run(
        [sys.executable, "-m", "venuelens", "business-filter", f"{sf001}/businesses.parquet", scratch],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert os.path.isdir(os.path.join(scratch, "filtered_business"))
    bad = subprocess.run(
        [sys.executable, "-m", "venuelens", "business-filter", f"{scratch}/missing.parquet", scratch],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert bad.returncode != 0


def test_cli_run_all_on_json_inputs(spark, sf001, scratch):
    inputs = os.path.join(scratch, "in")
    for name in ["businesses", "checkins", "users", "tips"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.json(f"{inputs}/{name}.json")
    spark.read.parquet(f"{sf001}/polarity_words.parquet").write.parquet(f"{inputs}/polarity_words.parquet")
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    run = subprocess.run(
        [sys.executable, "-m", "venuelens", "--input-format", "json", "run-all", inputs, f"{scratch}/out"],
        env=env, capture_output=True, text=True, timeout=900,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    counts = dict(line.split("\t") for line in run.stdout.strip().splitlines() if "\t" in line)
    assert list(counts) == jobs.BATCH_OUTPUTS
    assert int(counts["tips_enriched"]) == t.tip_enrich(spark, sf001).count()
    assert int(counts["checkin_visits"]) == c.checkin_visits(spark, sf001).count()


def test_review_job_outputs(spark, sf001, scratch):
    from venuelens.plans import reviews as r
    result = jobs.review_job(spark, f"{sf001}/reviews.parquet", f"{sf001}/polarity_words.parquet", scratch)
    con = duck(sf001)
    assert_same(result.read(spark, "reviews_enriched"), con, r.REVIEW_ENRICH_SQL)
    summary_sql = f"""
        SELECT business_id, CAST(count(*) AS BIGINT) AS review_total, avg(stars) AS avg_stars
        FROM ({r.REVIEW_ENRICH_SQL}) GROUP BY business_id"""
    assert_same(result.read(spark, "review_by_business"), con, summary_sql)
