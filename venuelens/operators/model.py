"""Text classifier for review and tip sentiment, built with Spark ML.

Features are hashed words of the lower-cased text, weighted by inverse
document frequency; the model is an L2-regularized logistic regression.  Every step is a distributed Spark ML stage: hashing
needs no vocabulary pass, IDF is one aggregation, and the regression
optimizer aggregates gradients across tasks.  Scoring is a per-row
projection.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_classifier(
    text: str = "text", label: str = "label", num_features: int = 1 << 16,
    reg: float = 0.3, max_iter: int = 10,
) -> tuple[Pipeline, Pipeline]:
    """Unfitted pipelines: ``text`` -> word counts -> probability that ``label`` is 1."""
    tokens = RegexTokenizer(inputCol=text, outputCol="_tokens", pattern="[a-z']+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    lr = LogisticRegression(
        featuresCol="_features", labelCol=label, regParam=reg, elasticNetParam=0.0, maxIter=max_iter
    )
    return Pipeline(stages=[tokens, tf]), Pipeline(stages=[idf, lr])


def fit(train: DataFrame, text: str = "text", label: str = "label") -> PipelineModel:
    """Fit the classifier on rows with a 0/1 ``label``.

    The hashed word counts are kept (memory, spilling to disk) for the length
    of the fit, so texts are read and cut into words once."""
    words, classifier = text_classifier(text, label)
    counter = words.fit(train)
    rows = counter.transform(train.select(text, F.col(label).cast("double").alias(label))).select("_tf", label)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([*counter.stages, *classifier.fit(rows).stages])
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Add ``out``: the model's probability of label 1, in [0, 1]."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns] + [prob.alias(out)]
    return scored.select(*keep)
