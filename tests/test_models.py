import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from venuelens.plans import models as m


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_auc(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    scores = m.review_positive_model(spark, root)
    rated = m.rated_reviews(spark.read.parquet(f"{root}/reviews.parquet"))
    test_ids = rated.where(F.col("review_id").rlike(m.HELD_OUT))
    joined = scores.join(test_ids.select("review_id", "label"), "review_id")
    assert scores.count() == test_ids.count() == joined.count()
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        joined.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.80, auc


def test_transfer_to_tips(spark, sf001):
    out = m.tip_sentiment_transfer_model(spark, sf001)
    tips = spark.read.parquet(f"{sf001}/tips.parquet").where("text IS NOT NULL")
    assert out.count() == tips.count()
    good = spark.createDataFrame([("delicious food, friendly staff, amazing",), ("awful, rude and dirty",)], "text string")
    model = m.fit(m.rated_reviews(spark.read.parquet(f"{sf001}/reviews.parquet")))
    probs = [r.score for r in m.score(model, good).collect()]
    assert probs[0] > probs[1]
