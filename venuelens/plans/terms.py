"""Words that set the reviews of a business apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.frame import numbered
from venuelens.sources import load, write_table
from venuelens.sources.sinks import work_dir

#: A run of letters and apostrophes that holds a letter.
WORD = r"[\p{L}']*\p{L}[\p{L}']*"


def key_terms(reviews: DataFrame, scratch: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each business that its reviews mention often and those of few others do.

    ``mentions`` counts the business's reviews that hold the word; ``score``
    multiplies it by the logarithm of the number of businesses over the number of
    those whose reviews hold the word.  ``term_rank`` orders a business's terms by
    score, equal ones by the word's bytes.  Words that every business shares score
    0 and are left out.  Copies of a review count once.

    Mentions are counted by business and word, so the reviews of a busy business
    are spread over tasks.  They are stored in the folder ``scratch``: texts are read
    and cut into words once.  Businesses are numbers until the end, since mentions are
    shuffled twice.
    """
    spark = reviews.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    numbers = stored(numbered(reviews, "business_id", "business"), "businesses")
    reviewed = reviews.select("review_id", "business_id").distinct().join(numbers, "business_id").select("review_id", "business")
    texts = reviews.where(F.col("text").isNotNull()).select("review_id", "text").repartition("review_id").distinct()
    # explode alone would add a check for words, which cuts the text a second time.
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    held = texts.join(reviewed, "review_id").select("business", F.explode_outer(words).alias("term")).where("term is not null")
    mentions = stored(held.groupBy("business", "term").agg(F.count("*").alias("mentions")), "mentions")
    spread = mentions.groupBy("term").agg(F.count("*").alias("spread"))
    businesses = mentions.select("business").distinct().agg(F.count("*").alias("n"))
    # A single row.
    rated = spread.crossJoin(F.broadcast(businesses)).where("spread < n").select("term", F.ln(F.col("n") / F.col("spread")).alias("weight"))
    scored = mentions.join(rated, "term").withColumn("score", F.col("mentions") * F.col("weight"))
    rank = F.row_number().over(Window.partitionBy("business").orderBy(F.desc("score"), "term"))
    best = scored.withColumn("term_rank", rank).where(F.col("term_rank") <= k).join(numbers, "business")
    return best.select("business_id", "term", "term_rank", "mentions", "score")


def business_key_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten key terms of each reviewed business."""
    return key_terms(load(spark, root, "reviews"), work_dir(spark, "mentions"))


BUSINESS_KEY_TERMS_SQL = r"""
WITH text AS (SELECT DISTINCT review_id, business_id, lower(text) AS text FROM reviews WHERE text IS NOT NULL),
word AS (SELECT DISTINCT review_id, business_id, unnest(regexp_extract_all(text, '[\p{L}'']*\p{L}[\p{L}'']*')) AS term FROM text),
mention AS (SELECT business_id, term, count(*) AS mentions FROM word GROUP BY ALL),
spread AS (SELECT term, count(*) AS spread FROM mention GROUP BY ALL),
scored AS (
  SELECT business_id, term, mentions,
         mentions * ln((SELECT count(DISTINCT business_id) FROM mention)::DOUBLE / spread) AS score
  FROM mention JOIN spread USING (term))
SELECT business_id, term, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term)::INT AS term_rank, mentions, score
FROM scored WHERE score > 0
QUALIFY term_rank <= 10
"""
