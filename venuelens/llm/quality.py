"""Quality scores of documents from a regularised quadratic discriminant.

Each text is reduced to a few statistics (shares of capitals, symbols and
repeated words, word lengths and so on).  Labelled documents give a mean and a
covariance matrix of these per class; a document's score is the probability of
class 1 under the two normal densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.tables import read, written
from venuelens.llm.words import NOT_SPACE, Words, blocks, mix

THRESHOLD = 0.3

_b = np.arange(256)
_LETTER = ((_b >= 97) & (_b <= 122)) | ((_b >= 65) & (_b <= 90)) | (_b >= 128)
_UPPER = (_b >= 65) & (_b <= 90)
_DIGIT = (_b >= 48) & (_b <= 57)
_STOP = np.isin(_b, list(b".,;:?"))
_SYMBOL = (_b > 32) & (_b < 127) & ~_LETTER & ~_DIGIT & ~_STOP
N_STATISTICS = 9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give those of no words.

    Shares are smoothed log odds, so that short texts stay near the middle.
    """
    w = Words(texts, NOT_SPACE)
    rows = len(texts)
    bytes_of = np.diff(w.offsets)

    def total(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[cuts[1:]] - sums[cuts[:-1]]

    letters = total(_LETTER[w.raw], w.offsets)
    again = np.zeros(len(w.hash), bool)
    again[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    distinct = np.unique(w.hash ^ mix(w.row.astype(np.uint64)), return_index=True)[1]
    n_distinct = np.bincount(w.row[distinct], minlength=rows)
    last = w.data[w.end - 1] if len(w.end) else np.zeros(0, np.uint8)
    odds = lambda part, whole, usual: np.log((part + 4 * usual) / (whole - part + 4 * (1 - usual)))
    return np.column_stack([
        odds(total(_UPPER[w.raw], w.offsets), letters, 0.03),
        odds(total(_SYMBOL[w.raw], w.offsets), bytes_of, 0.01),
        odds(total(_DIGIT[w.raw], w.offsets), bytes_of, 0.01),
        odds(total(_STOP[w.raw], w.offsets), bytes_of, 0.02),
        odds(total(_SYMBOL[last], w.first), w.count, 0.02),
        odds(total(again, w.first), w.count, 0.02),
        np.log((n_distinct + 8) / (w.count + 8)),
        np.log((letters + 20) / (w.count + 4)),
        np.log(w.count + 8),
    ])


def _statistics_lists(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [text_statistics(x["text"]) for x in blocks([batch], "text")]
    values = np.concatenate(parts) if parts else np.zeros((0, N_STATISTICS))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * N_STATISTICS, values.ravel())


def statistics_of(text: Column) -> Column:
    """:func:`text_statistics` of a column of texts, as an array of numbers."""
    return F.arrow_udf(_statistics_lists, "array<double>")(text)


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors of the shrunk covariances and the offset of the log odds."""

    means: np.ndarray
    factors: np.ndarray
    offset: float

    def score(self, values: np.ndarray) -> np.ndarray:
        far = [((values - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
        odds = self.offset + (far[0].sum(axis=1) - far[1].sum(axis=1)) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def column(self, statistics: Column) -> Column:
        """The score as a column, from a column made by :func:`statistics_of`."""

        @F.arrow_udf("double")
        def scores(values: pa.Array) -> pa.Array:
            return pa.array(self.score(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)))

        return scores(statistics)


def fit_quality(labelled: DataFrame, pooled: float = 0.1, ridge: float = 0.01) -> QualityModel:
    """Fit the discriminant to rows with ``statistics`` and ``quality`` (0 or 1; other values are ignored).

    Spark sums the moments of each class over all rows; only these few numbers
    reach the driver.  Each covariance is shrunk towards the pooled one
    (``pooled``) and then towards a multiple of the identity (``ridge``).  With
    a class missing, every score is that of the class shares.
    """
    d = N_STATISTICS
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in pairs)]
    found = {r[0]: np.array(r[1:], float) for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(*sums).collect()}
    n = np.array([found[k][0] if k in found else 0.0 for k in (0, 1)])
    offset = float(np.log((n[1] + 1) / (n[0] + 1)))
    if not n.all():
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), offset)
    means = np.array([found[k][1 : d + 1] / n[k] for k in (0, 1)])
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), v in zip(pairs, found[k][d + 1 :]):
            spread[k, i, j] = spread[k, j, i] = v / n[k] - means[k, i] * means[k, j]
    common = np.tensordot(n / n.sum(), spread, 1)
    factors = []
    for s in spread:
        s = (1 - pooled) * s + pooled * common
        s = (1 - ridge) * s + (ridge * np.trace(s) / d + 1e-6) * np.eye(d)
        factors.append(np.linalg.inv(np.linalg.cholesky(s)))
    logdet = [np.log(np.diag(f)).sum() for f in factors]
    return QualityModel(means, np.array(factors), offset + float(logdet[1] - logdet[0]))


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept from learning; a null id counts as an empty one."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(text) % parts == part


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """The statistics of every document (``doc_id``, ``statistics``) and a model
    learned from the labelled ones outside the held-out fold."""
    found = written(documents.select("doc_id", statistics_of(F.col("text")).alias("statistics")), "quality-statistics")
    known = labels.select("doc_id", "quality").where(~held_out("doc_id", 5, 0))
    return found, fit_quality(found.join(known, "doc_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    One row per row of ``documents``; empty and null texts are scored as texts
    without words.
    """
    found, model = learn_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return found.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), model.column(F.col("statistics")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
