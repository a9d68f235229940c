"""Readers for the input tables.

Every reader takes a path (any Hadoop file system URI, so object stores need no
code of their own) and applies a declared schema, so no job spends a pass over
its input to infer types.  Parquet is the default storage; JSON lines and raw
text are read the same way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.sources.schemas import TABLES


def _format_of(path: str) -> str:
    lower = path.rstrip("/").lower()
    if lower.endswith(".json") or lower.endswith(".jsonl") or lower.endswith(".json.gz"):
        return "json"
    return "parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Read one table from ``path`` with a declared ``schema``.

    ``fmt`` is ``"parquet"`` or ``"json"``; by default it follows the file
    extension.  Columns absent from the files come back as NULL.
    """
    fmt = fmt or _format_of(path)
    reader = spark.read.schema(schema)
    if fmt == "json":
        # A malformed line fails the job: as a row of NULLs it would vanish in cleaning.
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named input table stored as ``<root>/<name>.parquet``."""
    return read_table(spark, f"{root.rstrip('/')}/{name}.parquet", TABLES[name], "parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder ``path``; other errors are raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows under ``path``, or none if there is no such path."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass)."""
    return read_table(spark, path, schema, "json")


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines and let Spark infer the schema.

    Inference costs one extra pass over the sampled input; prefer
    :func:`read_json` wherever the schema is known.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read files as raw lines: one row per line in a ``value`` column."""
    return spark.read.text(path)


def parse_json_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Parse a column of JSON text lines into typed columns of ``schema``."""
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    return lines.select(parsed.alias("_row")).select("_row.*")
