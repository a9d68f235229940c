"""Tips: cleaning, mood tags, sentiment and per-business, per-user and
per-label summaries.

A tip is kept when its author, business, text and date are present and its
date (the first ten characters, ``yyyy-MM-dd``) falls after ``after_year``.
Kept tips gain ``vibe_keywords`` (mood labels found by keyword),
``sentiment_score`` (-1, 0, 1 from the word list) and ``tip_length`` (code
points of the original text).  All of it runs as column expressions in the
tasks that read the tips; only the summaries shuffle, after map-side
pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import char_length, date_prefix, tag_vibes
from venuelens.operators.frame import require_columns
from venuelens.operators.polarity import score_polarity
from venuelens.sources import load

TIP_COLUMNS = ["user_id", "business_id", "text", "date", "compliment_count"]
REQUIRED = ["user_id", "business_id", "text", "date"]


def clean_tips(tips: DataFrame, after_year: int = 2016) -> DataFrame:
    """Keep complete tips dated after ``after_year``; ``date`` becomes a date.

    Repeated tips are kept; unparseable dates drop the row."""
    parsed = require_columns(tips, REQUIRED).withColumn("date", date_prefix("date"))
    return parsed.where(F.year("date") > after_year)


def add_vibes(cleaned: DataFrame, text: str = "text") -> DataFrame:
    """Add ``vibe_keywords`` alone, which needs no word list."""
    return tag_vibes(cleaned, text)


def enrich_tips(cleaned: DataFrame, words: DataFrame, text: str = "text") -> DataFrame:
    """Add ``vibe_keywords``, ``sentiment_score`` and ``tip_length``."""
    measured = tag_vibes(cleaned, text).withColumn("tip_length", char_length(text))
    scored = score_polarity(measured, text, words, polarity="_polarity")
    return scored.select(*cleaned.columns, "vibe_keywords", "sentiment_score", "tip_length")


def count_per_business(enriched: DataFrame) -> DataFrame:
    """Number of tips per business, in a column named ``count``."""
    return enriched.groupBy("business_id").count()


def collapse_repeats(tips: DataFrame, columns=TIP_COLUMNS) -> DataFrame:
    """One row per distinct tip (all columns equal, NULLs equal) with the
    number of ``copies``.  Copies are merged in each task before the shuffle,
    so a tip repeated many times costs one row per task."""
    return tips.groupBy(*columns).agg(F.count("*").alias("copies"))


def sentiment_per_business(enriched: DataFrame) -> DataFrame:
    """Tips per business split by sentiment label, with the mean label."""
    s = F.col("sentiment_score")
    return enriched.groupBy("business_id").agg(
        F.count("*").alias("tips"),
        F.count(F.when(s == 1, 1)).alias("positive"),
        F.count(F.when(s == 0, 1)).alias("neutral"),
        F.count(F.when(s == -1, 1)).alias("negative"),
        F.avg(s).alias("avg_sentiment"),
    )


def label_stats(enriched: DataFrame) -> DataFrame:
    """Per mood label: tips carrying it, their mean length and sentiment."""
    exploded = enriched.select(
        F.explode("vibe_keywords").alias("vibe"), "tip_length", "sentiment_score"
    )
    return exploded.groupBy("vibe").agg(
        F.count("*").alias("tips"),
        F.avg("tip_length").alias("avg_tip_length"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def user_profiles(enriched: DataFrame) -> DataFrame:
    """Per author: tips, distinct businesses, mean sentiment and length, first
    and last tip date.  Distinct businesses are counted from (user, business)
    pairs collapsed first, so no per-user set is built."""
    pairs = enriched.groupBy("user_id", "business_id").agg(
        F.count("*").alias("_n"),
        F.sum("sentiment_score").alias("_s"),
        F.sum("tip_length").alias("_l"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_n").alias("tips"),
        F.count("*").alias("businesses"),
        (F.sum("_s") / F.sum("_n")).alias("avg_sentiment"),
        (F.sum("_l") / F.sum("_n")).alias("avg_tip_length"),
        F.min("_first").alias("first_tip"),
        F.max("_last").alias("last_tip"),
    )


def length_percentiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ``tip_length``.

    Mergeable quantile summaries are built per task and merged, with rank
    error at most ``1/accuracy`` of the row count."""
    q = F.percentile_approx("tip_length", [0.5, 0.9, 0.99], accuracy)
    return enriched.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# Queries over a folder of input tables ------------------------------------


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tips(clean_tips(load(spark, root, "tips")), load(spark, root, "polarity_words"))


def tip_clean(spark: SparkSession, root: str) -> DataFrame:
    """Complete tips written after 2016 with the date parsed."""
    return clean_tips(load(spark, root, "tips")).select(*TIP_COLUMNS)


def tip_vibes(spark: SparkSession, root: str) -> DataFrame:
    """Mood labels of every tip with text."""
    tips = load(spark, root, "tips").where(F.col("text").isNotNull())
    return tag_vibes(tips.select("text"), "text")


def tip_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Polarity and sentiment label of every tip with text."""
    tips = load(spark, root, "tips").where(F.col("text").isNotNull()).select("text")
    return score_polarity(tips, "text", load(spark, root, "polarity_words"))


def tip_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tips with mood labels, sentiment label and length."""
    return _enriched(spark, root).select(
        *TIP_COLUMNS, "vibe_keywords", "sentiment_score", "tip_length"
    )


def tips_per_business(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tips per business."""
    return count_per_business(clean_tips(load(spark, root, "tips")))


def tip_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tips with their number of copies."""
    return collapse_repeats(load(spark, root, "tips"))


def business_tip_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per business: cleaned tips by sentiment label and mean sentiment."""
    return sentiment_per_business(_enriched(spark, root))


def vibe_label_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per mood label: tips, mean length and mean sentiment."""
    return label_stats(_enriched(spark, root))


def user_tip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tipping user: tips, businesses, mean sentiment and length, dates."""
    return user_profiles(_enriched(spark, root))


def approx_tip_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of cleaned tip length."""
    return length_percentiles(clean_tips(load(spark, root, "tips")).select(char_length("text").alias("tip_length")))


# Expected-result SQL (DuckDB) -----------------------------------------------

TIP_CLEAN_SQL = """
WITH t AS (
  SELECT user_id, business_id, text,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS d,
         compliment_count
  FROM tips
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL)
SELECT user_id, business_id, text, CAST(d AS DATE) AS date, compliment_count
FROM t WHERE year(d) > 2016
"""

# Mood labels as DuckDB list expression over a lower-cased text ``lt``.
VIBES_SQL_EXPR = """
CASE WHEN len(list_filter([
  CASE WHEN contains(lt, 'thrilling') OR contains(lt, 'daring') OR contains(lt, 'unpredictable')
         OR contains(lt, 'memorable') OR contains(lt, 'transformative') OR contains(lt, 'adventure')
       THEN 'adventure' END,
  CASE WHEN contains(lt, 'tranquil') OR contains(lt, 'serene') OR contains(lt, 'placid')
         OR contains(lt, 'quiet') OR contains(lt, 'calming') THEN 'peaceful' END,
  CASE WHEN contains(lt, 'attentive') OR contains(lt, 'conscious') OR contains(lt, 'present')
         OR contains(lt, 'thoughtful') OR contains(lt, 'intentional') THEN 'mindful' END,
  CASE WHEN contains(lt, 'fun') OR contains(lt, 'silly') OR contains(lt, 'goofy')
         OR contains(lt, 'cheeky') OR contains(lt, 'happy') THEN 'playful' END,
  CASE WHEN contains(lt, 'relaxed') OR contains(lt, 'easygoing') OR contains(lt, 'cool')
         OR contains(lt, 'mellow') OR contains(lt, 'chill') THEN 'chill' END,
  CASE WHEN contains(lt, 'lovely') OR contains(lt, 'sweet') OR contains(lt, 'passionate')
         OR contains(lt, 'tender') OR contains(lt, 'romantic') THEN 'romantic' END,
  CASE WHEN contains(lt, 'sentimental') OR contains(lt, 'yearning') OR contains(lt, 'old time')
         OR contains(lt, 'dreamy') OR contains(lt, 'nostalgic') THEN 'nostalgic' END
], lambda x: x IS NOT NULL)) = 0 THEN ['undefined']
ELSE list_filter([
  CASE WHEN contains(lt, 'thrilling') OR contains(lt, 'daring') OR contains(lt, 'unpredictable')
         OR contains(lt, 'memorable') OR contains(lt, 'transformative') OR contains(lt, 'adventure')
       THEN 'adventure' END,
  CASE WHEN contains(lt, 'tranquil') OR contains(lt, 'serene') OR contains(lt, 'placid')
         OR contains(lt, 'quiet') OR contains(lt, 'calming') THEN 'peaceful' END,
  CASE WHEN contains(lt, 'attentive') OR contains(lt, 'conscious') OR contains(lt, 'present')
         OR contains(lt, 'thoughtful') OR contains(lt, 'intentional') THEN 'mindful' END,
  CASE WHEN contains(lt, 'fun') OR contains(lt, 'silly') OR contains(lt, 'goofy')
         OR contains(lt, 'cheeky') OR contains(lt, 'happy') THEN 'playful' END,
  CASE WHEN contains(lt, 'relaxed') OR contains(lt, 'easygoing') OR contains(lt, 'cool')
         OR contains(lt, 'mellow') OR contains(lt, 'chill') THEN 'chill' END,
  CASE WHEN contains(lt, 'lovely') OR contains(lt, 'sweet') OR contains(lt, 'passionate')
         OR contains(lt, 'tender') OR contains(lt, 'romantic') THEN 'romantic' END,
  CASE WHEN contains(lt, 'sentimental') OR contains(lt, 'yearning') OR contains(lt, 'old time')
         OR contains(lt, 'dreamy') OR contains(lt, 'nostalgic') THEN 'nostalgic' END
], lambda x: x IS NOT NULL) END
"""

# Polarity of every distinct text of a relation ``src(text)``: words, the two
# words before each, word-list lookups, decimal sums and counts per text.
POLARITY_SQL_TEMPLATE = """
WITH src_texts AS (SELECT DISTINCT text FROM ({src}) WHERE text IS NOT NULL),
w AS (SELECT text, regexp_extract_all(lower(text), '[a-z'']+') AS ws FROM src_texts),
tok AS (SELECT text, ws, generate_subscripts(ws, 1) AS i FROM w),
tri AS (SELECT text, ws[i] AS w0,
               CASE WHEN i > 1 THEN ws[i - 1] END AS w1,
               CASE WHEN i > 2 THEN ws[i - 2] END AS w2
        FROM tok),
lex AS (SELECT word, kind, CAST(polarity AS DECIMAL(12,6)) AS pol,
               CAST(intensity AS DECIMAL(12,6)) AS inten FROM polarity_words),
m AS (SELECT tri.text, l0.pol, l1.kind AS k1, l1.inten AS i1, l2.kind AS k2
      FROM tri JOIN lex l0 ON l0.word = tri.w0 AND l0.kind = 'polar'
      LEFT JOIN lex l1 ON l1.word = tri.w1
      LEFT JOIN lex l2 ON l2.word = tri.w2),
v AS (SELECT text,
             CASE WHEN k1 = 'intensifier'
                  THEN CASE WHEN pol * i1 IS NOT NULL THEN least(greatest(pol * i1, -1), 1) END
                  ELSE pol END AS v0,
             (k1 = 'negator') OR (k1 = 'intensifier' AND k2 IS NOT DISTINCT FROM 'negator') AS neg
      FROM m),
agg AS (SELECT text, sum(CASE WHEN neg THEN v0 * -0.5 ELSE v0 END) AS s,
               count(CASE WHEN neg THEN v0 * -0.5 ELSE v0 END) AS n
        FROM v GROUP BY text)
SELECT t.text,
       CASE WHEN coalesce(agg.n, 0) = 0 THEN 0.0 ELSE CAST(agg.s AS DOUBLE) / agg.n END AS polarity,
       CAST(CASE WHEN coalesce(agg.s, 0) * 10 > coalesce(agg.n, 0) THEN 1
                 WHEN coalesce(agg.s, 0) * 10 < -coalesce(agg.n, 0) THEN -1 ELSE 0 END AS INTEGER)
           AS sentiment_score
FROM src_texts t LEFT JOIN agg ON agg.text = t.text
"""

TIP_VIBES_SQL = f"""
SELECT text, {VIBES_SQL_EXPR} AS vibe_keywords
FROM (SELECT text, lower(text) AS lt FROM tips WHERE text IS NOT NULL)
"""

TIP_POLARITY_SQL = f"""
WITH p AS ({POLARITY_SQL_TEMPLATE.format(src="SELECT text FROM tips")})
SELECT t.text, p.polarity, p.sentiment_score
FROM tips t JOIN p ON p.text = t.text
"""

TIP_ENRICH_SQL = f"""
WITH c AS ({TIP_CLEAN_SQL}),
p AS ({POLARITY_SQL_TEMPLATE.format(src=TIP_CLEAN_SQL)})
SELECT c.user_id, c.business_id, c.text, c.date, c.compliment_count,
       {VIBES_SQL_EXPR} AS vibe_keywords,
       p.sentiment_score, CAST(length(c.text) AS INTEGER) AS tip_length
FROM (SELECT *, lower(text) AS lt FROM c) c JOIN p ON p.text = c.text
"""

TIPS_PER_BUSINESS_SQL = f"""
SELECT business_id, CAST(count(*) AS BIGINT) AS count FROM ({TIP_CLEAN_SQL}) GROUP BY business_id
"""

TIP_DEDUPE_SQL = """
SELECT user_id, business_id, text, date, compliment_count, CAST(count(*) AS BIGINT) AS copies
FROM tips GROUP BY ALL
"""

BUSINESS_TIP_SENTIMENT_SQL = f"""
SELECT business_id, CAST(count(*) AS BIGINT) AS tips,
       CAST(count(*) FILTER (WHERE sentiment_score = 1) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment_score = 0) AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE sentiment_score = -1) AS BIGINT) AS negative,
       avg(sentiment_score) AS avg_sentiment
FROM ({TIP_ENRICH_SQL}) GROUP BY business_id
"""

VIBE_LABEL_STATS_SQL = f"""
SELECT vibe, CAST(count(*) AS BIGINT) AS tips, avg(tip_length) AS avg_tip_length,
       avg(sentiment_score) AS avg_sentiment
FROM (SELECT unnest(vibe_keywords) AS vibe, tip_length, sentiment_score FROM ({TIP_ENRICH_SQL}))
GROUP BY vibe
"""

USER_TIP_PROFILE_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS tips,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       avg(sentiment_score) AS avg_sentiment, avg(tip_length) AS avg_tip_length,
       min(date) AS first_tip, max(date) AS last_tip
FROM ({TIP_ENRICH_SQL}) GROUP BY user_id
"""
