"""Parts of exact set-similarity joins: packed lists, prefixes and common members.

A set is a list of 64-bit hashes that other sets have too, rare ones first, and
its full ``size``.  Two sets whose Jaccard similarity reaches a percentage have
so many members in common that, in order of rarity, their first few must meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import mix

SIMILARITY = 75
#: Sets of one class differ in size by less than this factor; similar sets are at most four classes apart.
_CLASS = 1.1


def as_lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.view(np.int64)))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]].view(np.uint64), offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def size_class(size: Column) -> Column:
    return F.floor(F.log(_CLASS, size) + 1e-9)


def least_common(size: Column, other: Column) -> Column:
    """How many members similar sets of these sizes have in common at least."""
    return F.ceil((size + other) * (SIMILARITY / (100 + SIMILARITY)) - 1e-6)


def prefix_keys(sets: DataFrame, *kept: str) -> DataFrame:
    """A row for each member that must be looked at, for partners of each class of sizes.

    ``sets`` has ``set_id``, ``size`` and ``members``; ``kept`` names more columns
    to keep.  ``rest`` counts the member and those after it.
    """
    classed = sets.withColumn("class", size_class(F.col("size")))
    other = F.explode(F.sequence(F.col("class") - 4, F.col("class") + 4)).alias("other")
    # Partners outside these sizes can't be similar, whatever they have in common.
    low, high = F.ceil(F.col("size") * (SIMILARITY / 100) - 1e-6), F.floor(F.col("size") * (100 / SIMILARITY) + 1e-6)
    smallest = F.greatest(low, F.ceil(F.pow(F.lit(_CLASS), "other") - 1e-6))
    fits = (smallest <= high) & (F.pow(F.lit(_CLASS), F.col("other") + 1) + 1e-6 >= low)
    first = F.greatest(F.lit(0), F.size("members") - least_common(F.col("size"), smallest) + 1).cast("int")
    columns = ["set_id", "size", "class", "other", *kept]
    found = classed.select("*", other).where(fits).select(*columns, F.size("members").alias("_n"), F.posexplode(F.slice("members", F.lit(1), first)).alias("_at", "member"))
    return found.select(*columns, "member", (F.col("_n") - F.col("_at")).alias("rest"))


def meeting(a: str, b: str) -> Column:
    """Join condition of two tables of prefix keys: a common member, with enough members after it in both."""
    same = (F.col(f"{a}.member") == F.col(f"{b}.member")) & (F.col(f"{a}.class") == F.col(f"{b}.other")) & (F.col(f"{a}.other") == F.col(f"{b}.class"))
    return same & (F.least(f"{a}.rest", f"{b}.rest") >= least_common(F.col(f"{a}.size"), F.col(f"{b}.size")))


def similar(part: pa.RecordBatch) -> np.ndarray:
    """Which rows' ``a_members`` and ``b_members`` are similar, given ``a_size`` and ``b_size``."""
    keys, rows = [], []
    for x in "ab":
        hashes, cuts = flat(part[f"{x}_members"])
        rows.append(np.repeat(np.arange(part.num_rows), np.diff(cuts)))
        keys.append(hashes ^ mix(rows[-1].astype(np.uint64)))
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(keys)
    twice = order[1:][keys[order][1:] == keys[order][:-1]]
    common = np.bincount(rows[twice], minlength=part.num_rows)
    return 100 * common >= SIMILARITY * (part["a_size"].to_numpy().astype(np.int64) + part["b_size"].to_numpy() - common)


def with_members(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Add both sets' columns to pairs ``src``, ``dst``, named ``a_...`` and ``b_...``."""
    side = lambda x, of: sets.select(F.col("set_id").alias(of), *(F.col(c).alias(f"{x}_{c}") for c in ("size", "members", *columns)))
    return pairs.join(side("a", "src"), "src").join(side("b", "dst"), "dst")
