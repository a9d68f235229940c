"""Lexicon-based sentiment polarity of a text column.

Words are the maximal runs of ``a-z`` and apostrophes of the lower-cased text.
Every word of kind ``polar`` in the word list is a match worth its polarity.
When the word just before a match is an ``intensifier`` the value is
multiplied by its intensity and clamped to [-1, 1]; when the word before the
match, or before that intensifier, is a ``negator`` the value is multiplied by
-0.5.  The polarity of a text is the mean of its match values (0 without
matches), and its label is 1 above 0.1, -1 below -0.1 and 0 otherwise.  A
match whose value is unknown (a NULL polarity or intensity in the list) is
left out of the mean.

Values are summed as decimals, so the label compares the exact mean with the
thresholds: a mean of exactly 0.1 is neutral.

Texts are split into words, each with the two before it, and joined to the word
list, which may be of any size.  The values are summed per text, and the sums are
joined back by a hash of the text, so that texts themselves are only shuffled if
the caller keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import lower_words

_VALUE = "decimal(12,6)"
_SUM = "decimal(38,13)"
_PART = "decimal(24,13)"


def _lexicon_entries(words: DataFrame) -> DataFrame:
    """Word list with decimals, one row per word.

    Grouping by one more column than joins use makes Spark shuffle the list anew
    for a join, and only then can it split the rows of a frequent word."""
    entry = F.struct(
        F.col("kind").alias("kind"),
        F.col("polarity").cast(_VALUE).alias("polarity"),
        F.col("intensity").cast(_VALUE).alias("intensity"),
    )
    return words.where(F.col("word").isNotNull()).groupBy("word", F.length("word")).agg(F.max(entry).alias("entry"))


def _combine(p: Column, intensified: Column, i1: Column, negated: Column) -> Column:
    """Value of a polar word worth ``p``, boosted by intensity ``i1`` when
    ``intensified`` and halved with flipped sign when ``negated``."""
    product = p * i1
    # greatest and least skip NULLs, so an unknown product must stay NULL
    # explicitly rather than be clamped to a bound.
    boosted = F.when(
        product.isNotNull(), F.least(F.greatest(product, F.lit(-1)), F.lit(1))
    ).cast(_PART)
    value = F.when(intensified, boosted).otherwise(p.cast(_PART))
    return F.when(negated, (value * F.lit(-0.5)).cast(_PART)).otherwise(value)


def _match_value(p: Column, k1: Column, i1: Column, k2: Column) -> Column:
    """Value of a polar word ``p`` given the kinds of the two words before it
    and the intensity of the word just before."""
    intensified = F.coalesce(k1 == F.lit("intensifier"), F.lit(False))
    negated = F.coalesce(k1 == F.lit("negator"), F.lit(False)) | (
        intensified & F.coalesce(k2 == F.lit("negator"), F.lit(False))
    )
    return _combine(p, intensified, i1, negated)


def _finish(total: Column, n: Column) -> tuple[Column, Column]:
    polarity = F.when(n > 0, total.cast("double") / n).otherwise(F.lit(0.0))
    label = (
        F.when(total * 10 > n, F.lit(1)).when(total * 10 < -n, F.lit(-1)).otherwise(F.lit(0))
    )
    return polarity, label.cast("int")


def _sums(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Sum and number of match values of each text in ``texts`` (``_a``, ``_b``, ``_words``).

    A text that occurs many times has both multiplied, which leaves its mean as it is."""
    entries = _lexicon_entries(words)
    before = [F.concat(F.array_repeat(F.lit(None).cast("string"), i), "_words").alias(f"w{i}") for i in (1, 2)]
    spread = texts.select("_a", "_b", F.explode(F.arrays_zip(F.col("_words").alias("w0"), *before)).alias("_t"))
    tokens = spread.select("_a", "_b", F.col("_t.w0"), F.col("_t.w1"), F.col("_t.w2"))
    polar = entries.where("entry.kind = 'polar'").select(F.col("word").alias("w0"), F.col("entry.polarity").alias("_p"))
    mods = entries.where("entry.kind IN ('intensifier', 'negator')")
    m1 = mods.select(F.col("word").alias("w1"), F.col("entry.kind").alias("_k1"), F.col("entry.intensity").alias("_i1"))
    m2 = mods.select(F.col("word").alias("w2"), F.col("entry.kind").alias("_k2"))
    matched = tokens.join(polar, "w0").join(m1, "w1", "left").join(m2, "w2", "left")
    valued = matched.withColumn("_v", _match_value(F.col("_p"), F.col("_k1"), F.col("_i1"), F.col("_k2")))
    # One column more than the join uses, as for the word list: a frequent text can be split.
    summed = valued.groupBy("_a", "_b", F.col("_a").bitwiseXOR(F.col("_b")))
    return summed.agg(F.sum("_v").cast(_SUM).alias("_sum"), F.count("_v").alias("_n")).select("_a", "_b", "_sum", "_n")


def score_polarity(
    df: DataFrame, text: str, words: DataFrame, polarity: str = "polarity", label: str = "sentiment_score"
) -> DataFrame:
    """Add ``polarity`` (double) and ``label`` (int) for the ``text`` column.

    ``words`` has columns ``word``, ``kind`` (``polar``, ``intensifier`` or
    ``negator``), ``polarity`` and ``intensity``.  NULL text gives NULL in both
    columns.
    """
    is_text = F.col(text).isNotNull()
    # Two hashes with different seeds tell texts apart.
    keyed = df.withColumn("_a", F.when(is_text, F.xxhash64(text))).withColumn("_b", F.when(is_text, F.xxhash64(F.lit(1), text)))
    sums = _sums(keyed.where(is_text).select("_a", "_b", lower_words(text).alias("_words")), words)
    joined = keyed.join(sums, ["_a", "_b"], "left")
    pol, lab = _finish(F.coalesce("_sum", F.lit(0).cast(_SUM)), F.coalesce("_n", F.lit(0)))
    # The hash tells whether there was a text; asking the text itself would carry it through the join.
    was_text = F.col("_a").isNotNull()
    scored = joined.withColumn(polarity, F.when(was_text, pol)).withColumn(label, F.when(was_text, lab))
    return scored.drop("_a", "_b", "_sum", "_n")
