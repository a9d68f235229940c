"""Declared schemas of the input tables.

Readers apply these instead of inferring, so a read never needs an extra pass
over the data and every job sees the same column types.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(names, dtype=StringType()):
    return StructType([StructField(n, dtype, True) for n in names])


# Attribute and opening-hours objects of a listing, kept as raw strings.
ATTRIBUTE_FIELDS = [
    "RestaurantsPriceRange2",
    "BusinessAcceptsCreditCards",
    "OutdoorSeating",
    "WiFi",
    "NoiseLevel",
    "Ambience",
]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

BUSINESSES = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()),
        StructField("review_count", LongType()),
        StructField("is_open", LongType()),
        StructField("attributes", _struct(ATTRIBUTE_FIELDS)),
        StructField("categories", StringType()),
        StructField("hours", _struct(WEEKDAYS)),
    ]
)

CHECKINS = StructType(
    [
        StructField("business_id", StringType()),
        StructField("date", StringType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("review_count", LongType()),
        StructField("member_since", StringType()),
        StructField("friends", StringType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("fans", LongType()),
        StructField("elite", StringType()),
        StructField("average_stars", DoubleType()),
    ]
)

TIPS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
        StructField("compliment_count", LongType()),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
    ]
)

POLARITY_WORDS = StructType(
    [
        StructField("word", StringType()),
        StructField("kind", StringType()),
        StructField("polarity", DoubleType()),
        StructField("intensity", DoubleType()),
    ]
)

TABLES = {
    "businesses": BUSINESSES,
    "business_updates": BUSINESSES,
    "checkins": CHECKINS,
    "users": USERS,
    "tips": TIPS,
    "reviews": REVIEWS,
    "polarity_words": POLARITY_WORDS,
}
