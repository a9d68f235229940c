"""The friend graph: degrees, reciprocity, components and influence.

Friend lists are packed strings of user ids.  They are unpacked into a
distinct edge table once; every metric is then joins and aggregations keyed
by user, so a user listing or listed by many others is split by the adaptive
skew handling of the joins rather than held in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions import split_list
from venuelens.operators.frame import numbered
from venuelens.operators.graph import checkpointed, connected_components, pagerank
from venuelens.sources import load

# Entries of a friends list that name nobody.
NO_FRIEND = ["None", ""]
# Users listing a friend, and users whom that friend lists, that meet in one task.
CROWD = 2000
# Friends of friends that a user counts at once.
SENT = 1_000_000


def listed_friends(users: DataFrame, sep: str = ", ") -> DataFrame:
    """Distinct (``user_id``, ``friend_id``) pairs listed in the profiles."""
    pairs = users.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(split_list("friends", sep)).alias("friend_id")
    )
    return pairs.where(~F.col("friend_id").isin(*NO_FRIEND)).distinct()


def known_friends(users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Listed pairs whose friend is a user of the table."""
    ids = users.select(F.col("user_id").alias("friend_id"))
    return pairs.join(ids, "friend_id", "left_semi")


def degree_histogram(users: DataFrame, sep: str = ", ") -> DataFrame:
    """How many users list each number of distinct friends.  Computed per row
    from the packed list, so no shuffle happens before the final count."""
    entries = F.filter(split_list("friends", sep), lambda x: ~x.isin(*NO_FRIEND))
    degree = F.array_size(F.array_distinct(entries))
    return (
        users.where(F.col("friends").isNotNull())
        .groupBy(degree.alias("degree"))
        .agg(F.count("*").alias("users"))
    )


def reciprocity(users: DataFrame) -> DataFrame:
    """Per user: listed friends, those that exist as users, and those that
    list the user back."""
    pairs = listed_friends(users)
    listed = pairs.groupBy("user_id").agg(F.count("*").alias("listed"))
    known = known_friends(users, pairs).groupBy("user_id").agg(F.count("*").alias("known"))
    back = pairs.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    mutual = pairs.join(back, ["user_id", "friend_id"], "left_semi")
    reciprocated = mutual.groupBy("user_id").agg(F.count("*").alias("reciprocated"))
    out = users.select("user_id")
    for t in (listed, known, reciprocated):
        out = out.join(t, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["listed", "known", "reciprocated"]],
    )


def components(users: DataFrame) -> DataFrame:
    """Each user with the smallest id of its connected group (friendship in
    either direction, between existing users) and the group's size."""
    edges = known_friends(users, listed_friends(users)).select(
        F.col("user_id").alias("src"), F.col("friend_id").alias("dst")
    )
    labels = checkpointed(connected_components(users.select(F.col("user_id").alias("id")), edges))
    # Stored, so that Spark can split the largest group over tasks in the join.
    sizes = checkpointed(labels.groupBy("component").agg(F.count("*").alias("component_size")))
    return labels.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def numbered_friends(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small numbers for all users (``user_id``, ``user``), and the distinct pairs
    (``user``, ``friend``) of those listed in the profiles who are users themselves.

    Both are stored.  Numbers take a fraction of the room of ids wherever pairs are shuffled.
    """
    numbers = checkpointed(numbered(users, "user_id", "user"))
    lists = users.where("friends is not null").select("user_id", "friends").join(numbers, "user_id")
    listed = lists.select("user", F.explode(split_list("friends", ", ")).alias("user_id")).where(~F.col("user_id").isin(*NO_FRIEND))
    known = listed.join(numbers.withColumnRenamed("user", "friend"), "user_id").select("user", "friend").distinct()
    return numbers, checkpointed(known)


def influence(users: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank of each user over listed friendships to existing users."""
    numbers, known = numbered_friends(users)
    edges = known.select(F.col("user").alias("src"), F.col("friend").alias("dst"))
    ranks = pagerank(numbers.select(F.col("user").alias("id")), edges, damping, tol)
    return ranks.withColumnRenamed("id", "user").join(numbers, "user").select("user_id", F.col("rank").alias("influence"))


def _repeated(least: int) -> Callable[[pa.Array], pa.Array]:
    """A function that finds, in each list of numbers, those that occur ``least`` times or more, and how often."""

    def count(lists: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        found, times = np.unique(row << 32 | lists.flatten().to_numpy(), return_counts=True)
        found, times = found[times >= least], times[times >= least]
        cuts = np.searchsorted(found >> 32, np.arange(len(lists) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array((found & 0xFFFFFFFF).astype(np.int32)), pa.array(times)], ["suggested", "common_friends"])
        return pa.ListArray.from_arrays(pa.array(cuts), values)

    return count


def suggest_friends(users: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """The ``k`` users most often listed by each user's friends and not by the user.

    ``common_friends`` is how many of the user's listed friends list them, at least
    ``least``; equal counts are ordered by id.

    Each user is sent the lists of all friends, as numbers, and counts them.  A friend
    with long lists on both sides sends every user of one to every user of the other.
    Such lists are dealt into rows and columns, and each pair of these is a task's work.
    Users who are sent very much count it in several parts.
    """
    numbers, pairs = numbered_friends(users)
    listing = pairs.withColumnRenamed("friend", "via")
    listed = pairs.select(F.col("user").alias("via"), F.col("friend").alias("suggested"))
    parts = lambda name: F.ceil(F.count("*") / CROWD).alias(name)
    lengths = listed.groupBy("via").agg(parts("_columns"), F.count("*").alias("_sent"))
    crowded = listing.groupBy("via").agg(parts("_rows")).join(lengths, "via")
    crowded = checkpointed(crowded.where("_rows > 1 or _columns > 1").drop("_sent"))
    busy = listing.join(lengths, "via").groupBy("user").agg(F.ceil(F.sum("_sent") / SENT).alias("_parts"))
    busy = checkpointed(busy.where("_parts > 1"))
    one = lambda name: F.coalesce(name, F.lit(1).cast("long"))
    own = lambda column, of: F.pmod(F.xxhash64(column), one(of))
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), one(of) - 1))
    left = listing.join(crowded, "via", "left").select("user", "via", own("user", "_rows").alias("_row"), every("_columns").alias("_column"))
    left = left.join(busy, "user", "left").select("via", "_row", "_column", "user", one("_parts").alias("_parts"))
    right = listed.join(crowded, "via", "left").groupBy("via", own("suggested", "_columns").alias("_column"), "_rows").agg(F.collect_list("suggested").alias("_list"))
    right = right.select("via", "_column", "_list", every("_rows").alias("_row"))
    sent = left.join(right, ["via", "_row", "_column"]).select("user", "_parts", "_list", every("_parts").alias("_part"))
    mine = F.filter("_list", lambda x: F.pmod(x, F.col("_parts")) == F.col("_part"))
    sent = sent.select("user", "_part", F.when(F.col("_parts") == 1, F.col("_list")).otherwise(mine).alias("_list"))
    # Dealt out before they are gathered: gathering them twice would sort them twice.
    gathered = sent.repartition("user", "_part").groupBy("user", "_part").agg(F.flatten(F.collect_list("_list")).alias("_lists"))
    often = F.arrow_udf(_repeated(least), "array<struct<suggested int, common_friends long>>")("_lists")
    counted = gathered.select("user", F.inline(often)).where("user <> suggested")
    new = counted.join(pairs.withColumnRenamed("friend", "suggested"), ["user", "suggested"], "left_anti")
    named = new.join(numbers.select(F.col("user").alias("suggested"), F.col("user_id").alias("suggested_id")), "suggested")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("common_friends"), "suggested_id"))
    best = named.withColumn("suggestion_rank", rank).where(F.col("suggestion_rank") <= k)
    return best.join(numbers, "user").select("user_id", "suggested_id", "suggestion_rank", "common_friends")


# Queries over a folder of input tables ------------------------------------


def friend_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per number of distinct listed friends."""
    return degree_histogram(load(spark, root, "users"))


def friend_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Listed, existing and reciprocated friends per user."""
    return reciprocity(load(spark, root, "users"))


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of the friend graph."""
    return components(load(spark, root, "users"))


def user_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk influence of each user in the friend graph."""
    return influence(load(spark, root, "users"))


def friend_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten people each user may know."""
    return suggest_friends(load(spark, root, "users"))


# Expected-result SQL (DuckDB) -----------------------------------------------

_PAIRS_SQL = """
SELECT DISTINCT user_id, f AS friend_id
FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS f FROM users WHERE friends IS NOT NULL)
WHERE f NOT IN ('None', '')
"""

FRIEND_DEGREE_HISTOGRAM_SQL = """
SELECT CAST(d AS INTEGER) AS degree, CAST(count(*) AS BIGINT) AS users
FROM (SELECT len(list_distinct(list_filter(string_split(friends, ', '),
                                           lambda x: x NOT IN ('None', '')))) AS d
      FROM users WHERE friends IS NOT NULL)
GROUP BY d
"""

FRIEND_RECIPROCITY_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
k AS (SELECT p.* FROM p WHERE friend_id IN (SELECT user_id FROM users)),
r AS (SELECT a.* FROM p a JOIN p b ON a.user_id = b.friend_id AND a.friend_id = b.user_id)
SELECT u.user_id,
       CAST((SELECT count(*) FROM p WHERE p.user_id = u.user_id) AS BIGINT) AS listed,
       CAST((SELECT count(*) FROM k WHERE k.user_id = u.user_id) AS BIGINT) AS known,
       CAST((SELECT count(*) FROM r WHERE r.user_id = u.user_id) AS BIGINT) AS reciprocated
FROM users u
"""

FRIEND_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS ({_PAIRS_SQL}),
e AS (SELECT user_id AS a, friend_id AS b FROM p WHERE friend_id IN (SELECT user_id FROM users)
      UNION SELECT friend_id, user_id FROM p WHERE friend_id IN (SELECT user_id FROM users)),
reach(a, b) AS (SELECT user_id, user_id FROM users
                UNION SELECT reach.a, e.b FROM reach JOIN e ON e.a = reach.b),
lab AS (SELECT a AS user_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT user_id, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM lab
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
c AS (SELECT a.user_id, b.friend_id AS suggested_id, count(*) AS common_friends
      FROM p a JOIN p b ON a.friend_id = b.user_id
      WHERE a.user_id <> b.friend_id AND b.friend_id IN (SELECT user_id FROM users) GROUP BY ALL)
SELECT user_id, suggested_id,
       row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, suggested_id)::INT AS suggestion_rank, common_friends
FROM c ANTI JOIN p ON p.user_id = c.user_id AND p.friend_id = c.suggested_id
WHERE common_friends >= 2 QUALIFY suggestion_rank <= 10
"""
