"""A set of 64-bit values as a bit table of fixed length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


class BitFilter:
    """Tells which values may be in a set; it errs only by saying yes.

    A value sets the bit that its last bits number.  The table takes 1 MB
    however many values there are, so it can be sent to every worker.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    def has(self, values: np.ndarray) -> np.ndarray:
        place = values.view(np.uint64) & np.uint64((1 << BITS) - 1)
        return (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_filter(values: DataFrame, column: str) -> BitFilter:
    """The filter of a column of well-mixed hashes; Spark sets the bits."""
    word = F.shiftright(F.col(column).bitwiseAND(F.lit((1 << BITS) - 1)), 6)
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    found = values.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return BitFilter(table.view(np.uint64))
