"""Exact nearest vectors by inner product from an impact-ordered index.

Vectors are integers.  The index of a block of vectors lists, for each
dimension, the vectors by the quantised size of their component: one segment
per level.  A query adds up segments from the greatest impact on its score
downwards.  It stops when no vector outside the few best can still reach them,
and scores exactly what remains possible.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import read, written

SCALE = 1024
BLOCK = 32768
QUERY_BLOCK = 128
LEVELS = 8
_LARGEST = 1 << 27


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = np.maximum((self.high - self.low) // LEVELS + 1, 1)
        level = ((vectors - self.low) // self.step).astype(np.int8)
        self.order = np.argsort(level, axis=0, kind="stable").T.astype(np.int32).copy()
        self.cuts = np.array([np.searchsorted(np.sort(x), np.arange(LEVELS + 1)) for x in level.T])

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows (but those with id ``skip``) and their scores, ties to the smaller id.

        Components count from the end of their dimension's range that hurts the
        score most, so that every contribution is positive: ``gain[d, l]`` is at
        least what level ``l`` adds.  A row's sum plus ``slack`` (all rounding)
        and the best unread level of each dimension bounds its score from above.
        """
        n, dims = self.vectors.shape
        weight = np.abs(query)
        levels = np.arange(LEVELS)
        floor = np.where(query[:, None] >= 0, levels * self.step[:, None], (self.high - self.low)[:, None] - (levels + 1) * self.step[:, None] + 1)
        gain = weight[:, None] * np.maximum(floor, 0)
        slack = int((weight * self.step).sum())
        sizes = np.diff(self.cuts, axis=1)
        dim, level = np.nonzero((sizes > 0) & (gain > 0))
        by_impact = np.argsort(-gain[dim, level], kind="stable")
        dim, level = dim[by_impact], level[by_impact]
        sums = np.zeros(n, np.int64)
        unread = np.where(sizes > 0, gain, 0)
        left = unread.max(axis=1, initial=0)
        possible = np.arange(n)
        for i, (d, l) in enumerate(zip(dim.tolist(), level.tolist()), 1):
            sums[self.order[d, self.cuts[d, l] : self.cuts[d, l + 1]]] += gain[d, l]
            unread[d, l] = 0
            left[d] = unread[d].max()
            if i % (4 * dims) == 0 or i == len(dim):
                # The row's own query may be among the best sums, so one more is needed for proof.
                sure = np.partition(sums, n - k - 1)[n - k - 1] if n > k else -1
                possible = np.flatnonzero(sums + int(left.sum()) + slack >= sure)
                if len(possible) <= 4 * k:
                    break
        possible = possible[ids[possible] != skip] if skip is not None else possible
        scores = self.vectors[possible] @ query
        best = np.lexsort((ids[possible], -scores))[:k]
        return possible[best], scores[best]


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component of ``embedding``.

    Leaves out rows that are null or hold a null or non-finite component.  Fails
    on a component so large (2**27 after scaling) that scores might not fit into
    64 bits.
    """
    too_large = F.raise_error(F.lit(f"embedding has a component of {_LARGEST / scale:g} or more in size: scores might not fit into 64 bits"))
    fits = lambda x: F.abs(x.cast("double")) * scale < _LARGEST
    scaled = F.transform("embedding", lambda x: F.when(fits(x), F.floor(x.cast("double") * scale)).otherwise(too_large))
    fine = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    return vectors.where(fine).select("vec_id", scaled.alias("vector"))


def _pack(vectors: DataFrame, block: int, name: str) -> DataFrame:
    """Rows of about ``block`` vectors each: their ids and components as bytes, and a number."""
    n = -(-vectors.count() // block)

    def pack(rows: pa.Table) -> pa.Table:
        size = np.diff(np.append(0, np.cumsum(pc.list_value_length(rows["vector"]).to_numpy())))
        width = int(size.max())
        out = np.zeros((len(size), width), np.int64)
        out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = (
            rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        ids = rows["vec_id"].to_numpy()
        return pa.table({name: rows[name][:1], f"{name}_ids": [ids.tobytes()], f"{name}_vectors": [out.astype(np.int32).tobytes()]})

    spread = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int"))
    return written(spread.groupBy(name).applyInArrow(pack, f"{name} int, {name}_ids binary, {name}_vectors binary"), f"vectors-{name}")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and integer ``vector``; a shorter vector counts
    as padded with zeros.  A query's own id is no candidate; ties go to the
    smaller id, and fewer candidates give fewer rows.  Repeated rows are one
    vector, and rows without an id take no part.  Blocks of queries meet blocks
    of vectors, each pair in a task of its own.
    """
    vectors, queries = (x.where("vec_id is not null").dropDuplicates(["vec_id"]) for x in (vectors, queries))
    vectors, queries = _pack(vectors, BLOCK, "block"), _pack(queries, QUERY_BLOCK, "asked")
    numbers = vectors.agg(F.max("block")).first()[0]
    pairs = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(numbers or 0)))).join(vectors, "block")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ids, asked = np.frombuffer(row["block_ids"], np.int64), np.frombuffer(row["asked_ids"], np.int64)
            known = np.frombuffer(row["block_vectors"], np.int32).reshape(len(ids), -1).astype(np.int64)
            wanted = np.frombuffer(row["asked_vectors"], np.int32).reshape(len(asked), -1).astype(np.int64)
            width = min(known.shape[1], wanted.shape[1])
            index = ImpactIndex(known[:, :width])
            found = [index.search(q, k, ids, own) for q, own in zip(wanted[:, :width], asked.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(asked, [len(a) for a, _ in found])), pa.array(ids[np.concatenate([a for a, _ in found])]),
                pa.array(np.concatenate([b for _, b in found])),
            ], ["query_id", "vec_id", "score"])

    spread = pairs.repartition(F.col("block"), F.col("asked"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = spread.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", best)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = written(integer_vectors(read(spark, root, "embeddings")), "integer-vectors")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
