"""Hard negatives: for pairs of like vectors, the vectors of other labels that come close but not too close.

Anchors are clustered by direction.  For a cluster, each block of candidates is
sorted once by an upper bound of its score with any member, which follows from
the angles to the cluster's centre.  Every member walks that shared list until
the bound proves that nothing further down can enter its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import read, written
from venuelens.llm.vector_search import integer_vectors

SCALE = 256
BLOCK = 32768
#: Anchors of a cluster that walk a list together, and clusters that a task holds at once.
MEMBERS = 256
CLUSTERS_AT_ONCE = 256
#: Directions are learned from this many anchors; they decide only how early a walk ends.
SAMPLE = 16384
MOST_DIRECTIONS = 1024
_STEP = 2048
_FOUND = "anchor_id long, slot long, vec_id long, score long"


def _directions(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def _cluster_centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Directions of ``n`` clusters by a few rounds of k-means on the sphere."""
    points = _directions(sample)
    centres = points[np.linspace(0, len(points) - 1, n).astype(np.int64)]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.any(sums != 0, axis=1, keepdims=True), _directions(sums), centres)
    return centres


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of at most ``width`` components as rows, padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.asarray(pc.list_value_length(vectors), np.int64)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def score_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, the most that its score with a member can be, divided by the member's length."""
    centre = _directions(_directions(members).sum(axis=0)[None])[0]
    angle = lambda vectors: np.arccos(np.clip(_directions(vectors) @ centre, -1, 1))
    apart = np.maximum(angle(candidates) - angle(members).max(), 0)
    return np.linalg.norm(candidates, axis=1) * (np.cos(apart) + 1e-6)


def walk(members: np.ndarray, candidates: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best candidates for each member and each of its slots: arrays of member, slot, candidate's id and score.

    A slot takes scores from ``low`` to ``high``; ``allowed`` says which
    candidates a member may take.  Ties go to the smaller id.
    """
    bound = score_bounds(members, candidates)
    order = np.argsort(-bound)
    bound, candidates, ids, allowed = bound[order], candidates[order], ids[order], allowed[:, order]
    exact = np.abs(members).max(initial=0) * np.abs(candidates).sum(axis=1).max(initial=0) < 2**53
    kind = np.float64 if exact else np.int64
    members_as, candidates_as = members.astype(kind), candidates.astype(kind)
    length = np.linalg.norm(members, axis=1)
    slots = low.shape[1]
    best = [np.zeros(0, np.int64)] * 3
    needed = low.copy()
    walking = np.arange(len(members))
    for start in range(0, len(ids), _STEP):
        walking = walking[(length[walking, None] * bound[start] >= needed[walking]).any(axis=1)]
        if not len(walking):
            break
        part = slice(start, start + _STEP)
        scores = (members_as[walking] @ candidates_as[part].T).astype(np.int64)
        for slot in range(slots):
            enters = allowed[walking, part] & (scores >= needed[walking, slot, None]) & (scores <= high[walking, slot, None])
            if not enters.any():
                continue
            if scores.shape[1] > k:
                kth = np.partition(np.where(enters, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k, None]
                enters &= scores >= kth
            row, column = np.nonzero(enters)
            best = [np.append(a, b) for a, b in zip(best, (walking[row] * slots + slot, ids[part][column], scores[row, column]))]
        best = [x[np.lexsort((best[1], -best[2], best[0]))] for x in best]
        place = np.arange(len(best[0])) - np.searchsorted(best[0], best[0])
        best, place = [x[place < k] for x in best], place[place < k]
        needed.reshape(-1)[best[0][place == k - 1]] = best[2][place == k - 1]
    return [best[0] // slots, best[0] % slots, best[1], best[2]]


def _best_in_all_blocks(blocks: DataFrame, asked: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors for each slot of each anchor: ``anchor_id``, ``slot``, ``vec_id``, ``score``, ``rank``.

    ``asked`` holds each anchor's ``cluster``, ``vector``, ``label`` and arrays
    ``low`` and ``high`` with the limits of its slots.  Each block of vectors
    meets all clusters, a few hundred in a task.
    """
    sizes = asked.groupBy("cluster").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    # One row per cluster, of which there are at most MOST_DIRECTIONS.
    members = asked.join(F.broadcast(sizes), "cluster").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def pack(rows: pa.Table) -> pa.Table:
        packed = {x: pa.array([rows[x].combine_chunks().to_pylist()], kind) for x, kind in member_arrays.items()}
        return pa.table({"cluster": rows["cluster"][:1], "part": rows["part"][:1], **packed})

    member_arrays = {
        "vec_id": pa.list_(pa.int64()), "label": pa.list_(pa.int64()), "vector": pa.list_(pa.list_(pa.int64())),
        "low": pa.list_(pa.list_(pa.int64())), "high": pa.list_(pa.list_(pa.int64())),
    }
    kinds = "vec_id array<long>, label array<long>, vector array<array<long>>, low array<array<long>>, high array<array<long>>"
    groups = written(members.groupBy("cluster", "part").applyInArrow(pack, f"cluster int, part long, {kinds}"), "anchor-clusters")
    shares = max(1, -(-groups.count() // CLUSTERS_AT_ONCE))
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    groups = groups.withColumn("share", F.pmod(F.xxhash64("cluster", "part"), F.lit(shares)))
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    blocks = blocks.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))

    def search(block: pa.Table, groups: pa.Table) -> pa.Table:
        ids, labels = (block[x].to_numpy() for x in ("vec_id", "label"))
        candidates = _matrix(block["vector"], width)
        found = [[np.zeros(0, np.int64)] * 4]
        for i in range(groups.num_rows if block.num_rows else 0):
            own = {x: groups[x][i].values for x in member_arrays}
            anchors, own_labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
            low, high = (np.array(own[x].to_pylist(), np.int64) for x in ("low", "high"))
            allowed = ((own_labels[:, None] == labels) == same_label) & (anchors[:, None] != ids)
            member, *rest = walk(_matrix(own["vector"], width), candidates, ids, allowed, low, high, k)
            found.append([anchors[member], *rest])
        return pa.table(dict(zip(("anchor_id", "slot", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    found = blocks.groupBy("block", "share").cogroup(groups.groupBy("block", "share")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Both tables have ``vec_id``, an integer ``label`` and an integer ``vector``;
    scores are inner products with the anchor, ties go to the smaller id.  An
    anchor's positives are its ``positives`` best other vectors of the same label.
    Negatives are the best of other labels that score from ``low`` to ``high``
    percent of the positive.  Fewer fitting vectors give fewer rows.  Rows
    without an id or label take no part; of rows with the same id, the one with
    the smallest label and vector counts.  A shorter vector counts as padded
    with zeros.
    """
    one_each = lambda x: x.where("vec_id is not null and label is not null and vector is not null").groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v")).select("vec_id", "v.*")
    vectors, anchors = written(one_each(vectors), "vectors"), written(one_each(anchors), "anchors")
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_anchors, anchor_width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width, anchor_width)
    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // BLOCK)))).cast("int"))

    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    centres = _cluster_centres(_matrix(sample, width), min(MOST_DIRECTIONS, -(-n_anchors // MEMBERS))) if n_anchors else np.zeros((1, width))

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array((_directions(_matrix(vectors, width)) @ centres.T).argmax(axis=1), pa.int32())

    anchors = anchors.withColumn("cluster", nearest("vector"))
    limits = lambda x: F.array(F.lit(x).cast("long"))
    asked = anchors.withColumns({"low": limits(-(1 << 62)), "high": limits(1 << 62)})
    likes = _best_in_all_blocks(blocks, asked, width, True, positives)
    likes = written(likes.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("slot")), "positives")

    # Slots that an anchor lacks get limits that no score meets.
    score_of = F.expr("map_from_entries(collect_list(struct(slot, positive_score)))")
    scores = likes.groupBy(F.col("anchor_id").alias("vec_id")).agg(score_of.alias("scores"))
    limit = lambda share, missing: F.array(*[F.coalesce(share(F.try_element_at("scores", F.lit(i).cast("long"))), F.lit(missing)) for i in range(positives)])
    asked = anchors.join(scores, "vec_id").select(
        "vec_id", "label", "vector", "cluster",
        limit(lambda p: F.ceil(p * low / F.lit(100)).cast("long"), 1).alias("low"),
        limit(lambda p: F.floor(p * high / F.lit(100)).cast("long"), 0).alias("high"),
    )
    found = _best_in_all_blocks(blocks, asked, width, False, negatives)
    return found.join(likes, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """Hard negatives of every ``every``-th embedding among all; columns ``vec_id``, ``embedding`` and ``label``.

    Rows whose embedding is null or holds a null or non-finite component take no part.
    """
    rows = embeddings.select(F.struct("vec_id", "label").alias("vec_id"), "embedding")
    vectors = integer_vectors(rows, SCALE).select("vec_id.*", "vector")
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
