"""Businesses reviewed by the same people."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.frame import numbered
from venuelens.sources import load, write_table
from venuelens.sources.sinks import work_dir


def _common_pairs(rows: DataFrame, least: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of items with at least ``least`` common users in the same ``held``, and their number.

    The busiest users of a ``held``, one fewer than ``least``, would make most pairs but can't
    make one frequent.  They are bits of a number beside each item, which are compared
    for the pairs that the others make.
    """
    place = F.row_number().over(Window.partitionBy("held").orderBy(F.desc("n"), "user"))
    counted = rows.groupBy("held", "user").agg(F.count("*").alias("n")).withColumn("place", place)
    busiest = counted.where(F.col("place") < min(least, 64)).select("held", "user", F.expr("shiftleft(1L, place - 1)").alias("bit"))
    bits = rows.join(busiest, ["held", "user"]).groupBy("held", "item").agg(F.sum("bit").alias("bits"))
    others = rows.join(busiest, ["held", "user"], "left_anti").join(bits, ["held", "item"], "left").select("held", "user", "item", F.coalesce("bits", F.lit(0)).alias("bits"))
    left = others.select("held", "user", F.col("item").alias("a"), F.col("bits").alias("a_bits"))
    right = others.select("held", "user", F.col("item").alias("b"), F.col("bits").alias("b_bits"))
    met = left.join(right, ["held", "user"]).where("a < b").select("held", "a", "b", F.expr("bit_count(a_bits & b_bits)").alias("busy"))
    return met.groupBy("held", "a", "b", "busy").agg(F.count("*").alias("n")).select("held", "a", "b", (F.col("n") + F.col("busy")).alias("users")).where(F.col("users") >= least)


def frequent_sets(rows: DataFrame, least: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """All sets of two or more items that at least ``least`` users have, as ``items`` and ``users``.

    ``rows`` holds distinct ``user`` and ``item``, both numbers; ``stored`` writes a table
    under a name and reads it back.  Sets grow by one item a round: ``held`` are the items
    that a set begins with, and its rows are the users who have them all.  Items with
    small numbers come first, so these should be the rare ones.
    """
    rows = rows.select(F.array().cast("array<long>").alias("held"), "user", "item")
    found, size = None, 2
    while True:
        pairs = stored(_common_pairs(rows, least), f"sets-{size}")
        sets = pairs.select(F.concat("held", F.array("a", "b")).alias("items"), "users")
        found = sets if found is None else found.unionByName(sets)
        # A set of one more item needs two pairs that begin alike.
        growing = pairs.groupBy("held", "a").agg(F.count("*").alias("n")).where("n > 1").select("held", "a")
        pairs = pairs.join(growing, ["held", "a"], "left_semi")
        if pairs.isEmpty():
            return found
        users = pairs.select("held", "a", "b").join(rows.withColumnRenamed("item", "a"), ["held", "a"])
        both = users.join(rows.withColumnRenamed("item", "b"), ["held", "user", "b"], "left_semi")
        rows = stored(both.select(F.concat("held", F.array("a")).alias("held"), "user", F.col("b").alias("item")), f"users-{size}")
        size += 1


def common_reviewers(reviews: DataFrame, scratch: str, min_users: int = 10) -> DataFrame:
    """Sets of businesses that at least ``min_users`` people reviewed, all of them each.

    One row per set and business in it: ``suggested`` is that business, ``given`` the
    others in order, joined by ``", "``.  ``users`` reviewed the whole set, and
    ``confidence`` is their share of those who reviewed the given ones.  Intermediate
    tables go to the folder ``scratch``.

    Businesses with too few reviewers are left out first, which shortens the lists of
    very active users without changing the result.
    """
    spark = reviews.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    pairs = reviews.where("user_id is not null and business_id is not null").select("user_id", "business_id").distinct()
    frequent = pairs.groupBy("business_id").agg(F.count("*").alias("users")).where(F.col("users") >= min_users)
    # Numbers that put rarely reviewed businesses first.
    item = F.shiftleft("users", 32) + F.col("number")
    items = stored(frequent.join(numbered(frequent, "business_id", "number"), "business_id").select("business_id", "users", item.alias("item")), "businesses")
    users = stored(numbered(pairs, "user_id", "user"), "users")
    rows = stored(pairs.join(items, "business_id").join(users, "user_id").select("user", "item"), "reviewers")
    sets = frequent_sets(rows, min_users, stored).withColumn("set", F.col("items"))
    named = sets.select("set", "users", F.explode("items").alias("item")).join(items.select("item", "business_id"), "item")
    named = stored(named.groupBy("set", "users").agg(F.array_sort(F.collect_list("business_id")).alias("items")).select("items", "users"), "sets")
    single = items.select(F.col("business_id").alias("given"), F.col("users").alias("given_users"))
    given = single.unionByName(named.select(F.array_join("items", ", ").alias("given"), F.col("users").alias("given_users")))
    rules = named.select("items", "users", F.explode("items").alias("suggested"))
    others = F.array_join(F.filter("items", lambda x: x != F.col("suggested")), ", ")
    joined = rules.withColumn("given", others).join(given, "given")
    return joined.select("given", "suggested", "users", (F.col("users") / F.col("given_users")).alias("confidence"))


def reviewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of businesses with at least ten common reviewers."""
    return common_reviewers(load(spark, root, "reviews"), work_dir(spark, "baskets"))
