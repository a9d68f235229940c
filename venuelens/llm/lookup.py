"""Numbers kept for hashes, looked up where the rows lie instead of in a join.

The hashes are stored in sorted files that workers map into memory, so rows with long
texts are never shuffled, however many hashes there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.hash_counts import PACKED, CountReader, pack_counts, save_counts
from venuelens.llm.tables import written
from venuelens.sources.sinks import work_dir

_SHARD_KEYS = 1 << 20


def number_lookup(numbers: DataFrame, label: str) -> Callable[[str], Column]:
    """A function of a column of well-mixed 64-bit hashes that gives each one's number, 0 for others.

    ``numbers`` holds a hash (long) and a small number above 0 (int) in each row; the
    numbers of repeated hashes are added up.
    """
    numbers = written(numbers, label)
    bits = max(1, (numbers.count() // _SHARD_KEYS).bit_length())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_counts((np.repeat(x[0].to_numpy().view(np.uint64), x[1].to_numpy()) for x in batches), bits)

    files = save_counts(numbers.mapInArrow(pack, PACKED), bits, work_dir(numbers.sparkSession, f"{label}-files"), "numbers")
    opened: list[CountReader] = []

    def find(hashes: pa.Array) -> pa.Array:
        if not opened:
            opened.append(CountReader(files))
        distinct, at = np.unique(hashes.to_numpy().view(np.uint64), return_inverse=True)
        return pa.array(opened[0].find(distinct)[1][at].astype(np.int32))

    return lambda column: F.arrow_udf(find, "int")(F.col(column))
