"""Text expressions: word extraction and mood tagging by keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mood labels and the keywords that trigger each, in output order.  A keyword
# matches anywhere in the lower-cased text, also inside longer words.
VIBES = [
    ("adventure", ["thrilling", "daring", "unpredictable", "memorable", "transformative", "adventure"]),
    ("peaceful", ["tranquil", "serene", "placid", "quiet", "calming"]),
    ("mindful", ["attentive", "conscious", "present", "thoughtful", "intentional"]),
    ("playful", ["fun", "silly", "goofy", "cheeky", "happy"]),
    ("chill", ["relaxed", "easygoing", "cool", "mellow", "chill"]),
    ("romantic", ["lovely", "sweet", "passionate", "tender", "romantic"]),
    ("nostalgic", ["sentimental", "yearning", "old time", "dreamy", "nostalgic"]),
]
# Label given when no keyword matches.
NO_VIBE = "undefined"

# Words are maximal runs of lower-case ASCII letters and apostrophes.
WORD_PATTERN = "[a-z']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_words(c) -> Column:
    """Array of the words of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), F.lit(0))


def vibe_labels(c, vibes=VIBES, fallback: str = NO_VIBE, lowered: bool = False) -> Column:
    """Mood labels whose keywords occur in the text, in label order.

    Each label appears at most once; ``[fallback]`` when none matches and NULL
    for NULL text.  Matching is by substring of the lower-cased text.  Give an
    already lower-cased column with ``lowered=True`` where one exists (see
    :func:`tag_vibes`), so the text is lower-cased once rather than per
    keyword.
    """
    text = _col(c) if lowered else F.lower(_col(c))
    tags = []
    for label, words in vibes:
        hit = None
        for w in words:
            cond = text.contains(w)
            hit = cond if hit is None else (hit | cond)
        tags.append(F.when(hit, F.lit(label)))
    # Removing the NULL slots with array_except (labels are distinct, so the
    # set semantics change nothing) keeps the expression in generated code.
    found = F.array_except(F.array(*tags), F.array(F.lit(None).cast("string")))
    return F.when(text.isNull(), F.lit(None)).when(
        F.size(found) == 0, F.array(F.lit(fallback))
    ).otherwise(found)


def tag_vibes(
    df: DataFrame, text: str, out: str = "vibe_keywords", vibes=VIBES
) -> DataFrame:
    """Add ``out``: the mood labels of column ``text``.

    The lower-cased text is its own column, which the optimizer keeps as one value shared by all keyword tests
    instead of inlining it into each."""
    with_lower = df.withColumn("_lower_text", F.lower(F.col(text)))
    return with_lower.withColumn(out, vibe_labels("_lower_text", vibes, lowered=True)).drop(
        "_lower_text"
    )
