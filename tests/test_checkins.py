import datetime as dt

import pytest

from tests.compare import assert_same, duck
from venuelens.plans import checkins as c

CASES = [
    (c.checkin_visits, c.CHECKIN_VISITS_SQL),
    (c.checkin_totals, c.CHECKIN_TOTALS_SQL),
    (c.checkin_monthly, c.CHECKIN_MONTHLY_SQL),
    (c.checkin_hourly, c.CHECKIN_HOURLY_SQL),
    (c.checkin_peak_hours, c.CHECKIN_PEAK_HOURS_SQL),
    (c.checkin_weekday, c.CHECKIN_WEEKDAY_SQL),
    (c.checkin_daily, c.CHECKIN_DAILY_SQL),
    (c.checkin_yearly, c.CHECKIN_YEARLY_SQL),
    (c.checkin_span, c.CHECKIN_SPAN_SQL),
    (c.checkin_log_merge, c.CHECKIN_LOG_MERGE_SQL),
    (c.approx_top_checkin_businesses, c.APPROX_TOP_CHECKIN_BUSINESSES_SQL),
    (c.business_dormancy, c.BUSINESS_DORMANCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    digits = 6 if query is c.checkin_monthly else 9
    assert_same(query(spark, root), duck(root), sql, digits)


def _logs(spark):
    rows = [
        ("c1", "2020-01-06 09:00:00, 2021-01-04 09:30:00, 2021-02-02 18:00:00, 2021-02-09 18:15:00"),
        ("c2", "2021-03-07 23:59:59, 2021-03-07 23:59:59"),
        ("c3", None),
        ("c4", ""),
        ("c5", "oops, 2021-03-14 02:30:00"),
    ]
    return spark.createDataFrame(rows, "business_id string, date string")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_logs(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        visits = c.unpack_visits(_logs(spark))
        totals = {r.business_id: r.total_check_ins for r in c.count_totals(visits).collect()}
        assert totals == {"c1": 4, "c2": 2, "c4": 1, "c5": 2}
        peaks = {(r.business_id, r.check_in_hour) for r in c.peak_hours(c.count_hourly(visits)).collect()}
        assert ("c1", 9) in peaks and ("c1", 18) in peaks and ("c2", 23) in peaks
        assert ("c5", 2) in peaks and ("c5", None) in peaks and ("c4", None) in peaks
        week = {(r.business_id, r.day_of_week): r.peak_day for r in c.count_weekday(visits).collect()}
        assert week[("c1", "Monday")] == "Monday" and week[("c1", "Tuesday")] is None
        assert week[("c2", "Sunday")] == "Sunday"
        assert week[("c5", None)] is None and week[("c5", "Sunday")] == "Sunday"
        monthly = {(r.business_id, r.check_in_month): r.monthly_percentage for r in c.count_monthly(visits).collect()}
        assert monthly[("c1", 1)] == 50.0 and monthly[("c1", 2)] == 50.0
        c5 = [r for r in visits.collect() if r.business_id == "c5" and r.timestamp is not None][0]
        assert c5.timestamp == dt.datetime(2021, 3, 14, 2, 30) and c5.check_in_hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_malformed_entries_stay_null(spark):
    rows = [("x", "2019-02-30 12:00:00, 2018-7-4 9:5:0, 2018-07-04T09:05:00, 0000-00-00 00:00:00, n/a, 2018-07-04 09:05:00")]
    visits = c.unpack_visits(spark.createDataFrame(rows, "business_id string, date string")).collect()
    assert len(visits) == 6
    assert [v.timestamp for v in visits].count(None) == 5


def test_merge_logs_matches_plain_sort(spark):
    rows = [("a", "2021-01-02 10:00:00, 2020-05-01 00:00:00, , zz"), ("a", "2021-01-02 09:00:00, 2021-01-02 10:00:00"), ("b", "")]
    got = {r.business_id: (r.date, r.entries) for r in c.merge_logs(spark.createDataFrame(rows, "business_id string, date string")).collect()}
    entries = sorted("2021-01-02 10:00:00, 2020-05-01 00:00:00, , zz".split(", ") + ["2021-01-02 09:00:00", "2021-01-02 10:00:00"])
    assert got["a"] == (", ".join(entries), 6)
    assert got["b"] == ("", 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_start_is_zone_free(spark, zone):
    from venuelens.functions import hour_start
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:59' AS t, timestamp_ntz'2021-11-07 01:45:00' AS u")
        row = df.select(hour_start("t").alias("a"), hour_start("u").alias("b")).first()
        assert row.a == dt.datetime(2021, 3, 14, 2, 0) and row.b == dt.datetime(2021, 11, 7, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
