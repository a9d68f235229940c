import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from venuelens.plans import files as fl
from venuelens.sources import read_json, read_table
from venuelens.sources.schemas import BUSINESSES, TIPS, USERS


def test_declared_json_read_round_trip(spark, sf001, odd, scratch):
    for root in (sf001, odd):
        src = spark.read.parquet(f"{root}/businesses.parquet")
        path = os.path.join(scratch, os.path.basename(root))
        src.write.json(path)  # null fields are left out of each line
        got = read_json(spark, path, BUSINESSES)
        assert got.schema == BUSINESSES
        assert spark_rows(got) == spark_rows(read_table(spark, f"{root}/businesses.parquet", BUSINESSES))


def test_inferred_columns(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/users.parquet").write.json(scratch + "/users")
    got = [(r.position, r.column_name, r.data_type) for r in fl.inferred_columns(spark, scratch + "/users").collect()]
    assert got == [
        (1, "average_stars", "double"), (2, "cool", "bigint"), (3, "elite", "string"),
        (4, "fans", "bigint"), (5, "friends", "string"), (6, "funny", "bigint"),
        (7, "member_since", "string"), (8, "name", "string"), (9, "review_count", "bigint"),
        (10, "useful", "bigint"), (11, "user_id", "string"),
    ]


def test_json_lines_to_parquet(spark, odd, scratch):
    tips = spark.read.parquet(f"{odd}/tips.parquet")
    extra = spark.createDataFrame(
        [("u", "b", "line one\nline two ✓ ", "2020-01-01", 1)], TIPS
    )
    src = tips.unionByName(extra)
    src.write.json(scratch + "/lines")
    got = fl.json_lines_to_parquet(spark, scratch + "/lines", TIPS, scratch + "/pq")
    assert spark_rows(got) == spark_rows(src)
    with pytest.raises(Exception):
        fl.json_lines_to_parquet(spark, scratch + "/lines", TIPS, scratch + "/pq")


def test_text_round_trip_keeps_long_values(spark, data_root, scratch):
    checkins = spark.read.parquet(f"{data_root}/sf0.1/checkins.parquet")
    got = fl.text_round_trip(checkins, "date", scratch + "/txt")
    want = checkins.where("date IS NOT NULL").select(F.col("date").alias("value"))
    assert spark_rows(got) == spark_rows(want)
    assert got.agg(F.max(F.length("value"))).first()[0] > 50_000


def test_merge_snapshot(spark):
    schema = "id string, v bigint, s struct<a:string>"
    stored = spark.createDataFrame([("a", 1, ("x",)), ("b", 2, None), ("c", 3, ("y",))], schema)
    snap = spark.createDataFrame([("b", 2, None), ("c", 4, ("y",)), ("d", 5, ("z",))], schema)
    got = {r.id: (r.v, r.change) for r in fl.merge_snapshot(stored, snap, ["id"]).collect()}
    assert got == {"a": (1, "kept"), "b": (2, "unchanged"), "c": (4, "updated"), "d": (5, "inserted")}


def test_a_malformed_json_line_fails(spark, scratch):
    # A made-up broken line between two good ones.
    lines = [('{"user_id": "a"}',), ('{"user_id": ',), ('{"user_id": "b"}',)]
    spark.createDataFrame(lines, "value string").write.text(f"{scratch}/users.json")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json(spark, f"{scratch}/users.json", USERS).select("user_id").collect()
