"""Reading input tables and cutting long plans with written ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.sources.sinks import released_shuffles, work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then read the rows instead of computing them again, also after
    the loss of an executor, and Spark knows the table's size when it picks joins.
    """
    path = work_dir(df.sparkSession, label)
    with released_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
