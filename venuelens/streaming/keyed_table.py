"""A table of the newest row per key, fed by the batches of a stream.

Each batch writes its rows to a folder of its own,
``<path>/version=<v>/batch_id=<n>/``, and no batch touches another's folder.  A
batch that was cut short is replayed by the stream and replaces its own folder.
Rows carry absolute values (running totals, not increments), so the newest row
of a key is its state.

The first batch of a version also takes over the newest rows of the version
before it, which keeps the number of folders to read small.  Readers turn to a
version only once that batch is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from venuelens.sources.tables import read_if_exists

BATCH = "batch_id"


class KeyedTable:
    """Upsert target keyed by ``keys`` (NULL keys compare equal).

    A table belongs to the stream checkpoint that numbers its batches.  A version
    takes ``merge_every`` batches."""

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge_every = merge_every

    def _newest(self, spark: SparkSession, schema: StructType, version: int) -> DataFrame:
        stored = StructType(list(schema.fields)).add(BATCH, LongType())
        rows = read_if_exists(spark, f"{self.path}/version={version}", stored)
        row = F.max_by(F.struct(*schema.names), BATCH).alias("_row")
        return rows.groupBy(*self.keys).agg(row).select("_row.*")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table's rows; empty when nothing has been written yet."""
        complete = read_if_exists(spark, f"{self.path}/complete", StructType().add("version", LongType()))
        return self._newest(spark, schema, complete.agg(F.max("version")).first()[0] or 0)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, one per key."""
        spark = updates.sparkSession
        version, place = divmod(batch_id, self.merge_every)
        if version and not place:
            old = self._newest(spark, updates.schema, version - 1).alias("old")
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            updates = old.join(updates.alias("new"), same, "left_anti").unionByName(updates)
        updates.write.mode("overwrite").parquet(f"{self.path}/version={version}/{BATCH}={batch_id}")
        if not place:
            spark.range(version, version + 1).toDF("version").write.mode("append").parquet(f"{self.path}/complete")
