"""Search in reviews: a stored index of their words, and the best matches of phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.frame import numbered
from venuelens.plans.terms import WORD
from venuelens.sources import read_table, write_table
from venuelens.sources.schemas import REVIEWS
from venuelens.sources.sinks import work_dir

PHRASES = ["oil change", "CRÈME brûlée", "don't wait for a table"]
#: How soon repeats of a word stop to count, and how much long reviews are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: str) -> Column:
    """The words of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _count_words(lists: pa.Array) -> pa.Array:
    """The distinct words of each list, and how often it holds them."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    words = lists.flatten().dictionary_encode()
    found, times = np.unique(row << 32 | words.indices.to_numpy(), return_counts=True)
    terms = words.dictionary.take(pa.array(found & 0xFFFFFFFF))
    cuts = np.searchsorted(found >> 32, np.arange(len(lists) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([terms, pa.array(times.astype(np.int32))], ["term", "times"]))


def write_word_index(reviews: DataFrame, folder: str) -> None:
    """Store which words each distinct review holds, and how often.

    ``postings`` has a row per word and review, ordered by word, so that a search reads
    only the parts of files that hold its words; a frequent word spans several files.
    ``reviews`` names the id and business of each review's number.  ``totals``, one row,
    is written last.  A rerun replaces all three.
    """
    spark = reviews.sparkSession
    texts = reviews.where("text is not null")
    lengths = texts.select("review_id", "business_id", F.size(words_of("text")).cast("long").alias("words")).where("words > 0")
    named = lengths.dropDuplicates(["review_id"]).join(numbered(texts, "review_id", "review"), "review_id")
    write_table(named, f"{folder}/reviews")
    stored = spark.read.schema(named.schema).parquet(f"{folder}/reviews")
    once = texts.select("review_id", "text").repartition("review_id").dropDuplicates(["review_id"])
    # Counted beside each text: only numbers and words are shuffled.
    counted = F.arrow_udf(_count_words, "array<struct<term string, times int>>")(words_of("text"))
    terms = once.join(stored.select("review_id", "review"), "review_id").select("review", F.inline(counted))
    write_table(terms.repartitionByRange("term", "review").sortWithinPartitions("term", "review"), f"{folder}/postings")
    write_table(stored.agg(F.count("*").alias("reviews"), F.avg("words").alias("mean_words")), f"{folder}/totals")


def search(spark: SparkSession, folder: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` reviews that best match each phrase, from a stored index.

    The score (Okapi BM25) adds up the distinct words of the phrase: rare words count
    more, repeats less and less, and long reviews are held back.  It is rounded to six
    decimals; equal scores are ordered by ``review_id``.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of("phrase"))).alias("term"))
    terms = sorted({row.term for row in asked.collect()})
    totals = spark.read.parquet(f"{folder}/totals").first()
    found = spark.read.parquet(f"{folder}/postings").where(F.col("term").isin(terms))
    n = F.lit(totals.reviews)
    rarity = F.ln(1 + (n - F.count("*") + 0.5) / (F.count("*") + 0.5))
    weights = asked.join(found.groupBy("term").agg(rarity.alias("weight")), "term")
    reviews = spark.read.parquet(f"{folder}/reviews")
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / F.lit(totals.mean_words))
    part = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    scored = found.join(reviews, "review").join(weights, "term").groupBy("phrase", "review_id", "business_id").agg(F.round(F.sum(part), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "review_id"))
    best = scored.where("score > 0").withColumn("match_rank", rank).where(F.col("match_rank") <= k)
    return best.select("phrase", "match_rank", "review_id", "business_id", "score")


def run_review_search(spark: SparkSession, root: str) -> DataFrame:
    """Index all reviews of a folder of input tables and look some phrases up."""
    folder = work_dir(spark, "review-words")
    write_word_index(read_table(spark, f"{root}/reviews.parquet", REVIEWS), folder)
    return search(spark, folder, PHRASES)


REVIEW_SEARCH_SQL = r"""
WITH phrase AS (SELECT unnest(['oil change', 'CRÈME brûlée', 'don''t wait for a table']) AS phrase),
asked AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\p{L}'']*\p{L}[\p{L}'']*')) AS term FROM phrase),
r AS (SELECT DISTINCT review_id, business_id, regexp_extract_all(lower(text), '[\p{L}'']*\p{L}[\p{L}'']*') AS words FROM reviews WHERE text IS NOT NULL),
doc AS (SELECT *, len(words) AS n FROM r WHERE len(words) > 0),
total AS (SELECT count(*) AS docs, avg(n) AS mean FROM doc),
f AS (SELECT review_id, business_id, n, term, count(*) AS f FROM (SELECT review_id, business_id, n, unnest(words) AS term FROM doc)
      WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM f GROUP BY term),
scored AS (
  SELECT phrase, review_id, business_id, round(sum(ln(1 + (docs - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n / mean)), 6) AS score
  FROM asked JOIN f USING (term) JOIN d USING (term), total GROUP BY ALL)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id)::INT AS match_rank, review_id, business_id, score
FROM scored WHERE score > 0 QUALIFY match_rank <= 10
"""
