"""Products with the greatest inner product for each of many users.

The search is exact.  Blocks of users meet blocks of products, longest vectors
first, and each block of users keeps its best products so far: a user leaves as
soon as no vector of the length to come could reach them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Users and products of a block, users scored at once, and the most users and products of one task.
_USERS, _PRODUCTS, _TILE = 4096, 4096, 64
_TASK_USERS, _TASK_PRODUCTS = 8000, 1 << 18
_PACKED = "ids binary, vectors binary, seen_row binary, seen binary"


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` ids and vectors each, with the products that each user has seen, if there are any."""
    for batch in batches:
        for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
            columns = [part["id"].to_numpy().astype(np.int32), part["vector"].flatten().to_numpy().astype(np.float32)]
            if "seen" in part.schema.names:
                lengths = part["seen"].value_lengths().to_numpy()
                columns += [np.repeat(np.arange(part.num_rows, dtype=np.int32), lengths), part["seen"].flatten().to_numpy().astype(np.int32)]
            else:
                columns += [np.zeros(0, np.int32)] * 2
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["ids", "vectors", "seen_row", "seen"])


class _Best:
    """The ``k`` best unseen products so far of each user in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seen_row: np.ndarray, seen: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        order = np.argsort(seen, kind="stable")
        self.seen_row, self.seen = seen_row[order], seen[order]
        self.length = np.linalg.norm(vectors, axis=1) * np.float32(1.0001)
        self.scores = np.full((len(ids), k), -np.inf, np.float32)
        self.products = np.full((len(ids), k), -1, np.int32)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Score a block of products for the users whose best ones they may join; returns how many these are."""
        longest = np.linalg.norm(vectors, axis=1).max()
        live = np.flatnonzero(self.length * longest > self.scores[:, -1])
        if not len(live):
            return 0
        # Seen products of this block, by user.
        order = np.argsort(ids)
        at = np.minimum(np.searchsorted(ids, self.seen, sorter=order), len(ids) - 1)
        known = np.flatnonzero(ids[order[at]] == self.seen)
        known = known[np.argsort(self.seen_row[known], kind="stable")]
        row, column = self.seen_row[known], order[at[known]]
        across = np.ascontiguousarray(vectors.T)
        for i in range(0, len(live), _TILE):
            users = live[i : i + _TILE]
            scores = self.vectors[users] @ across
            a, b = np.searchsorted(row, [users[0], users[-1] + 1])
            place = np.searchsorted(users, row[a:b])
            own = users[place] == row[a:b]
            scores[place[own], column[a:b][own]] = -np.inf
            least = self.scores[users, -1]
            if len(ids) > self.k and np.isneginf(least).any():
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
                hits = np.flatnonzero((scores >= least[:, None]) & (scores > -np.inf))
            else:
                hits = np.flatnonzero(scores > least[:, None])
            if len(hits):
                self._add(users, hits // len(ids), ids[hits % len(ids)], scores.ravel()[hits])
        return len(live)

    def _add(self, users: np.ndarray, row: np.ndarray, products: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, self.k), row])
        products = np.concatenate([self.products[users[changed]].ravel(), products])
        scores = np.concatenate([self.scores[users[changed]].ravel(), scores])
        order = np.lexsort((products, -scores, row))
        first = np.searchsorted(row[order], changed)
        best = order[(first[:, None] + np.arange(self.k)).ravel()]
        self.products[users[changed]] = products[best].reshape(-1, self.k)
        self.scores[users[changed]] = scores[best].reshape(-1, self.k)

    def rows(self) -> pa.RecordBatch:
        found = self.products.ravel() >= 0
        columns = np.repeat(self.ids, self.k)[found], self.products.ravel()[found], self.scores.ravel()[found]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["user", "product", "score"])


def pack_products(products: DataFrame) -> DataFrame:
    """Blocks of products (``id`` and ``vector``) for :func:`best_products`, to be stored before use."""
    n = -(-products.count() // _TASK_PRODUCTS)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    ordered = products.repartition(max(1, n), "id").sortWithinPartitions(length.desc(), "id")
    return ordered.select("id", "vector").mapInArrow(lambda batches: _pack(batches, _PRODUCTS), _PACKED)


def best_products(users: DataFrame, packed: DataFrame, k: int) -> DataFrame:
    """For each user the products with the greatest inner products: ``user``, ``product`` and ``score``.

    ``users`` has ``id``, ``vector`` and ``seen``, the products to leave out;
    ``packed`` comes from :func:`pack_products`.  A user gets the best ``k`` of each
    part of the products, among which are the best ``k`` of all.
    """
    n = -(-users.count() // _TASK_USERS)
    blocks = users.select("id", "vector", "seen").repartition(max(1, n), "id").mapInArrow(lambda batches: _pack(batches, _USERS), _PACKED)
    names = [x.split()[0] for x in _PACKED.split(", ")]
    asked = blocks.select(F.monotonically_increasing_id().alias("block"), *(F.col(c).alias(f"user_{c}") for c in names))
    # Each task reads the products again, so neither side has to fit into memory.
    pairs = asked.crossJoin(packed.select("ids", "vectors").hint("shuffle_replicate_nl"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name, kind: np.frombuffer(batch[name][i].as_buffer(), kind)
                if batch["block"][i].as_py() != block:
                    if best:
                        yield best.rows()
                    block, ids = batch["block"][i].as_py(), value("user_ids", np.int32)
                    vectors = value("user_vectors", np.float32).reshape(len(ids), -1)
                    best = _Best(ids, vectors, value("user_seen_row", np.int32), value("user_seen", np.int32), k)
                ids = value("ids", np.int32)
                best.meet(ids, value("vectors", np.float32).reshape(len(ids), -1))
        if best:
            yield best.rows()

    return pairs.mapInArrow(search, "user int, product int, score float")
