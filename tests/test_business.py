import pytest
from pyspark.sql import functions as F
from venuelens.operators.frame import rank_within, rank_within_split


def test_split_rank_equals_plain_rank(spark):
    # Many ties, NULLs, a NULL group and one hot group.
    rows = [("hot" if i % 3 else f"g{i % 7}", float(i % 17) if i % 11 else None) for i in range(3000)]
    rows += [(None, 1.0), (None, None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double").withColumn("id", F.monotonically_increasing_id())
    want = {r.id: r.r for r in rank_within(df, "g", "x", "r").collect()}
    got = {r.id: r.r for r in rank_within_split(df, "g", "x", "r").collect()}
    assert got == want
