"""Erasure of users who have been inactive for years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import date_prefix, split_list
from venuelens.sources import read_table, write_table
from venuelens.sources.schemas import REVIEWS, TIPS, USERS
from venuelens.sources.sinks import temporary_table, work_dir


def last_activity(users: DataFrame, *written: DataFrame) -> DataFrame:
    """``user_id`` and ``last_active`` of each profile: the latest valid date of its
    ``member_since`` and of the rows with its id in the tables ``written``."""
    days = users.select("user_id", date_prefix("member_since").alias("day"), F.lit(True).alias("profile"))
    for table in written:
        days = days.unionByName(table.select("user_id", date_prefix("date").alias("day"), F.lit(False).alias("profile")))
    latest = days.groupBy("user_id").agg(F.max("day").alias("last_active"), F.max("profile").alias("profile"))
    return latest.where("profile").select("user_id", "last_active")


def without_friends(users: DataFrame, gone: DataFrame) -> DataFrame:
    """Profiles whose ``friends`` no longer name the users in ``gone``.

    Other entries keep their order and repeats; a list that loses all of them becomes "None".
    """
    entries = users.select("user_id", F.posexplode(split_list("friends")).alias("place", "friend"))
    named = gone.select(F.col("user_id").alias("friend"))
    # Only lists that name one of them are taken apart and joined again.
    touched = entries.join(named, "friend", "left_semi").select("user_id").distinct()
    kept = entries.join(touched, "user_id", "left_semi").join(named, "friend", "left_anti")
    lists = kept.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("place", "friend"))).getField("friend").alias("_kept"))
    lists = touched.join(lists, "user_id", "left").select("user_id", F.coalesce(F.array_join("_kept", ", "), F.lit("None")).alias("_friends"))
    return users.join(lists, "user_id", "left").withColumn("friends", F.coalesce("_friends", "friends")).drop("_friends")


def erase_inactive_users(
    spark: SparkSession, users_path: str, reviews_path: str, tips_path: str, output_root: str, max_idle_days: int = 1825,
) -> DataFrame:
    """Erase users last active over ``max_idle_days`` before the latest activity of any user.

    Writes ``users`` (the remaining profiles, without erased friends), ``reviews`` and
    ``tips`` (with a NULL ``user_id`` where the author was erased) and ``last_active`` (a date
    for each remaining user) under ``output_root`` and returns ``user_id``, ``last_active`` and ``friends`` of the remaining users.  Users
    without any valid date stay.  The inputs are only read, so the outputs must lie elsewhere;
    a rerun replaces the outputs.
    """
    root = output_root.rstrip("/")
    targets = {name: f"{root}/{name}" for name in ("users", "reviews", "tips", "last_active")}
    inputs = [path.rstrip("/") for path in (users_path, reviews_path, tips_path)]
    if set(inputs) & set(targets.values()):
        raise ValueError(f"outputs under {root} would replace the input tables")

    users, reviews, tips = (read_table(spark, p, s) for p, s in zip(inputs, (USERS, REVIEWS, TIPS)))
    # This table names erased users too, so it must not outlive the job.
    with temporary_table(last_activity(users, reviews, tips), "activity") as active:
        latest = active.agg(F.max("last_active")).first()[0]
        idle = F.coalesce(F.date_diff(F.lit(latest).cast("date"), "last_active") > max_idle_days, F.lit(False))
        gone = active.where(idle).select("user_id")
        remaining = without_friends(users.join(gone, "user_id", "left_anti"), gone)
        write_table(remaining.select(*users.columns), targets["users"])
        for name, table in (("reviews", reviews), ("tips", tips)):
            marked = table.join(gone.withColumn("_gone", F.lit(True)), "user_id", "left")
            detached = marked.withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
            write_table(detached.select(*table.columns), targets[name])
        write_table(active.where(~idle), targets["last_active"])
    kept, active = (spark.read.parquet(targets[name]) for name in ("users", "last_active"))
    return kept.join(active, "user_id").select("user_id", "last_active", "friends")


def run_inactive_user_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Run the erasure job on a folder of input tables."""
    return erase_inactive_users(spark, *(f"{root}/{name}.parquet" for name in ("users", "reviews", "tips")), work_dir(spark, "erasure"))


INACTIVE_USER_ERASURE_SQL = r"""
WITH d AS (
  SELECT user_id, member_since AS date FROM users UNION ALL SELECT user_id, date FROM reviews UNION ALL SELECT user_id, date FROM tips
), a AS (
  SELECT user_id, max(CASE WHEN regexp_full_match(date[:10], '\d{4}-\d{2}-\d{2}') THEN try_cast(date[:10] AS DATE) END) AS last_active
  FROM d WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id
), gone AS (SELECT user_id FROM a WHERE last_active < (SELECT max(last_active) FROM a) - 1825),
entry AS (
  SELECT user_id, unnest(string_split(friends, ', ')) AS friend, generate_subscripts(string_split(friends, ', '), 1) AS place
  FROM users WHERE friends IS NOT NULL
), list AS (SELECT user_id, string_agg(friend, ', ' ORDER BY place) AS friends FROM entry WHERE friend NOT IN (FROM gone) GROUP BY user_id)
SELECT user_id, last_active, CASE WHEN users.friends IS NOT NULL THEN coalesce(list.friends, 'None') END AS friends
FROM users JOIN a USING (user_id) LEFT JOIN list USING (user_id) WHERE user_id NOT IN (FROM gone)
"""
