"""Graph algorithms over edge tables, written as iterated DataFrame jobs.

Every iteration is a handful of joins and aggregations keyed by vertex, with
map-side pre-aggregation, and its result is written as a Parquet table under
the session's shared checkpoint folder and read back.  That cuts the lineage (plans stay small however
many rounds run) and lets a lost executor be replaced without recomputing
earlier rounds.  The loop on the driver only reads one aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.sinks import work_dir

# Edges of one vertex that are stored as one list.
_LIST = 10_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back: one job, and the returned table no longer depends on its lineage."""
    path = work_dir(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Rounds:
    """Tables that an iteration writes; those of finished rounds are removed."""

    def __init__(self):
        self.folders: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        self.folders.append(work_dir(df.sparkSession, "graph-round"))
        df.write.parquet(self.folders[-1])
        return df.sparkSession.read.schema(df.schema).parquet(self.folders[-1])

    def finish(self, spark: SparkSession) -> None:
        """Remove all tables but the last."""
        for folder in self.folders[:-1]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del self.folders[:-1]


def _large_star(edges: DataFrame, rounds: _Rounds) -> DataFrame:
    """Connect every larger neighbour of a vertex to the vertex's smallest
    neighbour-or-self.

    The smallest neighbours are stored before the join: Spark splits a hub's
    edges over tasks only if neither side of the join is an aggregate."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("_m"))
    low = rounds.write(low.select("src", F.least("src", "_m").alias("_m")))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, rounds: _Rounds) -> DataFrame:
    """Connect every vertex and its smaller neighbours to the smallest of them."""
    edges = rounds.write(edges)
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = rounds.write(oriented.groupBy("u").agg(F.min("v").alias("_m")))
    leaves = oriented.join(low, "u").select(F.col("v").alias("src"), F.col("_m").alias("dst"))
    centres = low.select(F.col("u").alias("src"), F.col("_m").alias("dst"))
    return leaves.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every vertex points at one centre and no centre points on.

    Edges always run from a larger to a smaller id, so such a forest labels
    each connected component by its smallest id."""
    fan = edges.groupBy("src").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    chained = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    return fan.isEmpty() and chained.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each vertex with the smallest id of its connected component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (treated
    as undirected).  Alternates large-star and small-star rounds (Kiveris et
    al., "Connected Components in MapReduce and Beyond", SoCC 2014), which
    converge in a logarithmic number of rounds, until every component is a
    star around its smallest vertex.  Returns ``id``, ``component``.
    """
    rounds = _Rounds()
    current = rounds.write(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    for _ in range(max_rounds):
        current = rounds.write(_small_star(_large_star(current, rounds), rounds))
        rounds.finish(edges.sparkSession)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("_c"))
    return vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("_c", "id").alias("component")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank with uniform teleport; the rank of vertices without out-edges
    is spread evenly over all vertices.

    ``vertices`` has column ``id``, ``edges`` has ``src`` and ``dst`` (directed,
    duplicates ignored).  Iterates until the largest relative change of any
    rank falls below ``tol``, and fails if ``max_iter`` rounds don't suffice.  Returns ``id``, ``rank``; ranks sum to 1.
    """
    ids = vertices.select("id").distinct()
    links = checkpointed(edges.select("src", "dst").distinct())
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(None).cast("double"))
    degree = checkpointed(links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("_deg")))
    # Every round shuffles the edges: a row for each vertex, or for some thousands of its edges, is smaller than one for each edge.
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("_deg") / _LIST))
    lists = links.join(degree.withColumnRenamed("id", "src"), "src").groupBy("src", part.alias("_part")).agg(F.collect_list("dst").alias("_to"))
    lists = checkpointed(lists.select("src", "_to"))
    rounds = _Rounds()
    state = rounds.write(
        ids.join(degree, "id", "left").select(
            "id", F.coalesce("_deg", F.lit(0)).alias("_deg"), F.lit(1.0 / n).alias("rank")
        )
    )
    sink_mass = F.coalesce(F.sum(F.when(F.col("_deg") == 0, F.col("rank"))), F.lit(0.0))
    dangling = state.agg(sink_mass).first()[0]
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        share = state.where(F.col("_deg") > 0).select(
            F.col("id").alias("src"), (F.col("rank") / F.col("_deg")).alias("_w")
        )
        sent = lists.join(share, "src").select(F.explode("_to").alias("id"), "_w")
        inflow = sent.groupBy("id").agg(F.sum("_w").alias("_in"))
        new_rank = F.lit(base) + F.lit(damping) * (
            F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling / n)
        )
        nxt = rounds.write(
            state.join(inflow, "id", "left").select(
                "id", "_deg", new_rank.alias("rank"), F.col("rank").alias("_old")
            )
        )
        # One small job per round reads both the convergence measure and the
        # rank mass of vertices without out-edges for the next round.
        change, dangling = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")), sink_mass
        ).first()
        rounds.finish(ids.sparkSession)
        state = nxt.drop("_old")
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iter} rounds")
    return state.select("id", "rank")
