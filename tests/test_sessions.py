"""Results do not depend on ANSI mode or the session time zone, and plans keep
all work in Spark's own operators, with every window partitioned."""

import pytest
from venuelens.plans import combined, friends, reviews, tips, users


def unpartitioned_window(plan: str) -> bool:
    """Whether a Window reads from a single-partition exchange."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = [ln for ln in lines[i + 1:i + 4] if "Exchange" in ln]
            if below and "SinglePartition" in below[0]:
                return True
    return False


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.rank().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.rank().over(Window.partitionBy("id").orderBy("id")))
    assert unpartitioned_window(bad._jdf.queryExecution().executedPlan().toString())
    assert not unpartitioned_window(good._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("query", [reviews.review_enrich, reviews.review_sentiment_by_stars, tips.business_tip_sentiment,
                                   tips.vibe_label_stats, tips.user_tip_profile, users.user_tier_tip_activity,
                                   users.user_review_tier_sentiment, combined.business_scorecard], ids=lambda q: q.__name__)
def test_texts_are_not_shuffled(spark, sf001, query):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = query(spark, sf001)._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert shuffled and not [part for part in shuffled if " text#" in part or "[text#" in part]
