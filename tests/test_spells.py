import datetime as dt
import os

import pytest

from tests.compare import assert_same, duck, rows_of, spark_rows
from tests.test_streaming import _land, _two_runs
from venuelens.plans import spells
from venuelens.streaming import spells as streams


@pytest.mark.parametrize("query,sql", [
    (spells.sessions_of_table, spells.VISIT_SESSIONS_SQL), (streams.visit_sessions, spells.VISIT_SESSIONS_SQL),
    (streams.silent_business_alerts, spells.SILENT_BUSINESS_ALERTS_SQL), (streams.tip_review_match_stream, streams.TIP_REVIEW_MATCH_SQL)],
    ids=["sessions_of_table", "visit_sessions", "silent_business_alerts", "tip_review_match_stream"])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), duck(root), sql)


def test_late_visits_and_restart(spark, sf001, scratch):
    """Files arrive in random order over two runs; a repeated run adds nothing."""
    run = lambda folder: streams.visit_times_stream(spark, folder, f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=1)
    times = _two_runs(spark, scratch, f"{sf001}/checkins.parquet", 4, run)
    want = spark_rows(spells.sessions_of_table(spark, sf001))
    assert spark_rows(spells.sessions(times)) == want
    assert spark_rows(spells.sessions(run(f"{scratch}/landing"))) == want
    assert_same(spells.silent_businesses(times), duck(sf001), spells.SILENT_BUSINESS_ALERTS_SQL)


def _counted(spark, rows):
    start = dt.datetime(2024, 3, 30, 23, 50)
    return spark.createDataFrame([(b, start + dt.timedelta(minutes=m), n) for b, m, n in rows], "business_id string, timestamp timestamp_ntz, visits long")


def test_session_bounds(spark):
    """Made-up visits: 29 minutes apart joins across midnight, 30 minutes apart doesn't."""
    found = spells.sessions(_counted(spark, [("a", 0, 2), ("a", 29, 1), ("a", 58, 1), ("a", 88, 1), ("b", 30, 1)]))
    assert sorted((r.business_id, r.session_start.minute, r.visits) for r in found.collect()) == [("a", 18, 1), ("a", 50, 4), ("b", 20, 1)]


def test_alert_once_the_silence_has_lasted(spark):
    """Made-up visits: the other business's visit shows that 30 days have passed; a late visit withdraws the alert."""
    day = 24 * 60
    busy = [("a", 0, 3), ("a", day, 2)]
    assert spells.silent_businesses(_counted(spark, [*busy, ("b", 31 * day, 1)])).isEmpty()
    found = spells.silent_businesses(_counted(spark, [*busy, ("b", 31 * day + 1, 1)])).collect()
    assert [(r.business_id, r.last_visit.day, r.recent_visits) for r in found] == [("a", 31, 5)]
    assert spells.silent_businesses(_counted(spark, [*busy, ("b", 31 * day + 1, 1), ("a", 20 * day, 1)])).isEmpty()


def test_tips_wait_for_both_streams(spark, odd, scratch):
    files = {name: (f"{scratch}/{name}", _land(spark, f"{odd}/{name}.parquet", f"{scratch}/all-{name}", 3)) for name in ("tips", "reviews")}

    def arrive(part):
        for name, (folder, parts) in files.items():
            os.makedirs(folder, exist_ok=True)
            for f in parts[part]:
                os.link(f"{scratch}/all-{name}/{f}", f"{folder}/{f}")
        return streams.tip_review_stream(spark, files["tips"][0], files["reviews"][0], f"{scratch}/out", f"{scratch}/ckpt")

    arrive(slice(0, 1))
    found = spark_rows(arrive(slice(1, 3)))
    everything = duck(odd).execute(streams.TIP_REVIEW_MATCH_SQL).fetchall()
    last = min(duck(odd).execute(f"SELECT max(try_cast(date AS TIMESTAMP)) FROM {name}").fetchone()[0] for name in ("tips", "reviews"))
    assert found == rows_of([r for r in everything if r[4] is not None or r[3] + dt.timedelta(days=7) < last])
