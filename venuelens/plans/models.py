"""Sentiment models learned from rated reviews.

A review with 4 or 5 stars is positive.  The first model is trained on one
part of the reviews and scores held-out reviews; the second is trained on all
rated reviews and carries the learned sentiment over to tips, which have no
rating of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.model import fit, score
from venuelens.sources import load

# Held-out reviews: ids starting with a digit, "-" or "_".
HELD_OUT = r"^[0-9_-]"


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review with text, its id and a 0/1 ``label`` (stars >= 4)."""
    distinct = reviews.where(F.col("text").isNotNull()).select("review_id", "text", "stars").distinct()
    return distinct.withColumn("label", (F.col("stars") >= 4).cast("int"))


def held_out_scores(reviews: DataFrame, held_out: str = HELD_OUT) -> DataFrame:
    """Train on reviews whose id does not match ``held_out`` and score the
    others: ``review_id``, ``score`` (probability of a positive review)."""
    rated = rated_reviews(reviews)
    test = F.col("review_id").rlike(held_out)
    model = fit(rated.where(~test))
    return score(model, rated.where(test).select("review_id", "text")).select("review_id", "score")


def tip_sentiment_transfer(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Every tip with text, scored by a model trained on all rated reviews:
    ``positive_probability`` and ``predicted_positive`` (1 above one half)."""
    model = fit(rated_reviews(reviews))
    scored = score(model, tips.where(F.col("text").isNotNull()), "positive_probability")
    return scored.withColumn(
        "predicted_positive", (F.col("positive_probability") > 0.5).cast("int")
    )


def review_positive_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of held-out reviews from a model trained on the others."""
    return held_out_scores(load(spark, root, "reviews"))


def tip_sentiment_transfer_model(spark: SparkSession, root: str) -> DataFrame:
    """Tips scored by a sentiment model trained on rated reviews."""
    return tip_sentiment_transfer(load(spark, root, "reviews"), load(spark, root, "tips"))
