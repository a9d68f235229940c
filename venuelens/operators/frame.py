"""General DataFrame operators used by the domain plans.

Each takes column names and parameters and returns a lazy DataFrame.  None of
them moves all rows to one partition: global statistics are computed as a
one-row aggregate (partial aggregation in every task, a tiny final merge) and
joined back as a broadcast of that single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMBER_GROUPS = 1024


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (or NaN)."""
    return df.dropna(how="any", subset=list(columns))


def rank_within(
    df: DataFrame, group: str | Sequence[str], order: str, out: str, descending: bool = True
) -> DataFrame:
    """Add ``out``: rank of ``order`` within ``group``; ties share a rank and
    leave a gap (1, 1, 3); NULL values rank after all others."""
    keys = [group] if isinstance(group, str) else list(group)
    o = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn(out, F.rank().over(w))


def global_bounds(df: DataFrame, column: str, low: str = "low", high: str = "high") -> DataFrame:
    """One-row table with the minimum and maximum non-NULL ``column``."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def scale_min_max(df: DataFrame, column: str, out: str, cast: str = "float") -> DataFrame:
    """Add ``out = (x - min) / (max - min)`` with bounds over the whole table.

    NULL when ``x`` is NULL or when all values are equal.  The bounds are a
    one-row aggregate broadcast to every task, so the rows keep their
    partitioning and no task sees more than its own share.
    """
    bounds = global_bounds(df, column, "_lo", "_hi")
    x = F.col(column)
    scaled = F.try_divide(x - F.col("_lo"), F.nullif(F.col("_hi") - F.col("_lo"), F.lit(0)))
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn(out, scaled.cast(cast))
        .drop("_lo", "_hi")
    )


def share_within(
    df: DataFrame, group: str | Sequence[str], count: str, out: str, scale: float = 100.0,
    cast: str | None = None,
) -> DataFrame:
    """Add ``out``: ``count`` as a share of the group's total, times ``scale``.

    Meant for pre-aggregated input, where each group holds a bounded number of
    rows, so the window over the group stays small.
    """
    keys = [group] if isinstance(group, str) else list(group)
    total = F.sum(count).over(Window.partitionBy(*keys))
    value = F.col(count) / total * F.lit(scale)
    return df.withColumn(out, value.cast(cast) if cast else value)


def top_with_ties(
    df: DataFrame, group: str | Sequence[str], order: Column | Sequence[Column], k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep rows ranked ``<= k`` within ``group``, ties at the cut included.

    Catalyst plans the rank filter as a per-group limit inside each task before
    the window, so only candidate rows are sorted.
    """
    keys = [group] if isinstance(group, str) else list(group)
    orders = [order] if isinstance(order, Column) else list(order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*orders)))
    kept = ranked.where(F.col(name) <= k)
    return kept if rank_col else kept.drop(name)


def mark_first(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], value: Column, out: str
) -> DataFrame:
    """Set ``out`` to ``value`` on exactly one row per group, the first by
    ``order`` (which must break all ties), and NULL elsewhere."""
    keys = [group] if isinstance(group, str) else list(group)
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return df.withColumn(out, F.when(first, value))


def band(score: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label a score by thresholds: the first ``(threshold, label)`` with
    ``score > threshold`` wins; NULL and everything else get ``otherwise``."""
    expr = None
    for threshold, label in bands:
        cond = score > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def rank_within_split(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Exact descending rank of ``order`` within ``group``, split for skew.

    Same result as :func:`rank_within` (ties share a rank, NULLs last), but only
    the distinct values of a group are ranked, each by how many rows come before
    it.  Rows then look their rank up by group and value, so no task needs all rows
    of a group.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(order).alias("_value")).agg(F.count("*").alias("_n"))
    before = (
        Window.partitionBy("_group").orderBy(F.col("_value").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select("_group", "_value", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(out))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(order).eqNullSafe(F.col("_value"))
    return df.join(ranks, same, "left").drop("_group", "_value")


def numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """Distinct values of ``column`` with small unique numbers, given out in many groups at once."""
    bucket = F.pmod(F.xxhash64(column), F.lit(_NUMBER_GROUPS))
    values = df.select(column).distinct().withColumn("_bucket", bucket)
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return values.select(column, (place * _NUMBER_GROUPS + F.col("_bucket")).cast("int").alias(number))
