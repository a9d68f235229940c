"""File formats: JSON lines in and out, raw text lines, and keyed snapshots.

These are the readers and writers the jobs use, exposed as operations of
their own: read JSON with a declared or an inferred schema, write under each
save mode, convert raw JSON text lines to Parquet, write and read text lines,
and merge a newer snapshot of a keyed table into the stored one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venuelens.plans.business import BUSINESS_BY_CITY_SQL, clean_businesses, summarize_by_city
from venuelens.sources import load, parse_json_lines, read_json_inferred, read_text, write_table, write_text
from venuelens.sources.sinks import work_dir
from venuelens.sources.tables import read_if_exists


def inferred_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with the schema inferred and list the inferred columns:
    ``position`` (1-based), ``column_name`` and ``data_type``."""
    schema = read_json_inferred(spark, path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def json_lines_to_parquet(spark: SparkSession, lines_path: str, schema: StructType, out: str) -> DataFrame:
    """Parse raw JSON text lines with ``schema`` and write them as Parquet to
    ``out``, failing if it exists.  Returns the written table."""
    parsed = parse_json_lines(read_text(spark, lines_path), schema)
    write_table(parsed, out, "parquet", "errorifexists")
    return spark.read.schema(schema).parquet(out)


def text_round_trip(df: DataFrame, column: str, out: str) -> DataFrame:
    """Write each non-NULL value of ``column`` as one text line to ``out`` and
    read the folder back as raw lines (column ``value``)."""
    lines = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    write_text(lines, out)
    return read_text(df.sparkSession, out)


def save_modes_round_trip(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` as JSON under each save mode in turn and read the folder
    back: create, a second create that must fail and change nothing,
    overwrite (one copy), then append (a second copy)."""
    write_table(df, out, "json", "errorifexists")
    try:
        write_table(df, out, "json", "errorifexists")
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"creating {out} twice did not fail")
    write_table(df, out, "json", "overwrite")
    write_table(df, out, "json", "append")
    return df.sparkSession.read.schema(df.schema).json(out)


def merge_snapshot(stored: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``snapshot``, plus every snapshot
    row: changed listings are replaced and new ones added.  Adds ``change``:
    ``inserted``, ``updated``, ``unchanged`` or ``kept`` (not in the snapshot).
    """
    cols = list(stored.columns)
    side = lambda df, name: df.select(*keys, F.struct(*cols).alias(name))
    old, new = F.col("_old"), F.col("_new")
    change = F.when(new.isNull(), "kept").when(old.isNull(), "inserted").when(old.eqNullSafe(new), "unchanged").otherwise("updated")
    both = side(stored, "_old").join(side(snapshot, "_new"), list(keys), "full")
    return both.select(F.coalesce(new, old).alias("_row"), change.alias("change")).select("_row.*", "change")


_VERSIONS = "version long, folder string"


def read_version(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest complete version of a table that :func:`write_version` keeps."""
    newest = read_if_exists(spark, f"{table}/versions", StructType.fromDDL(_VERSIONS)).agg(F.max_by("folder", "version")).first()[0]
    return spark.read.schema(schema).parquet(f"{table}/{newest}") if newest else spark.createDataFrame([], schema)


def write_version(df: DataFrame, table: str) -> None:
    """Store ``df`` as the whole table's next version.

    Readers turn to it only once it is complete, so a stop midway leaves the
    version before.  Only one job at a time may write a table.
    """
    spark = df.sparkSession
    folder = f"rows-{uuid.uuid4().hex}"
    write_table(df, f"{table}/{folder}", "parquet", "errorifexists")
    last = read_if_exists(spark, f"{table}/versions", StructType.fromDDL(_VERSIONS)).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{table}/versions")


def upsert_snapshot(table: str, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``snapshot`` into a stored table of the same columns and return
    the stored rows, with what the merge did to each as ``change``."""
    spark, schema = snapshot.sparkSession, snapshot.schema
    merged = merge_snapshot(read_version(spark, table, schema), snapshot, keys)
    write_version(merged, table)
    return read_version(spark, table, merged.schema)


# Queries over a folder of input tables ------------------------------------


def business_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Listings stored as a table, with a newer export merged into it."""
    table = work_dir(spark, "businesses")
    write_version(load(spark, root, "businesses"), table)
    return upsert_snapshot(table, load(spark, root, "business_updates"), ["business_id"])


def text_lines_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Packed visit logs written as text lines and read back."""
    return text_round_trip(load(spark, root, "checkins"), "date", work_dir(spark, "text-lines"))


def json_write_modes(spark: SparkSession, root: str) -> DataFrame:
    """Per-city summary written under each save mode and read back."""
    by_city = summarize_by_city(clean_businesses(load(spark, root, "businesses")))
    return save_modes_round_trip(by_city, work_dir(spark, "json-write-modes"))


# Expected-result SQL (DuckDB) -----------------------------------------------

TEXT_LINES_ROUNDTRIP_SQL = "SELECT date AS value FROM checkins WHERE date IS NOT NULL"

JSON_WRITE_MODES_SQL = f"""
SELECT * FROM ({BUSINESS_BY_CITY_SQL}) UNION ALL SELECT * FROM ({BUSINESS_BY_CITY_SQL})
"""

BUSINESS_SNAPSHOT_UPSERT_SQL = """
SELECT n.*, CASE WHEN o.business_id IS NULL THEN 'inserted' WHEN n IS NOT DISTINCT FROM o THEN 'unchanged' ELSE 'updated' END AS change
FROM business_updates n LEFT JOIN businesses o ON o.business_id = n.business_id
UNION ALL
SELECT *, 'kept' FROM businesses WHERE business_id NOT IN (SELECT business_id FROM business_updates)
"""
