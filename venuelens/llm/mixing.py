"""Mix documents of many sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import read, written

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
_SLOTS = 64


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by weight.  What a source would get beyond ``most`` times its
    size is shared out again among the others, until no source is above.
    """
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = written(ranked.withColumn("_weight", weight.cast("double")).drop("_rank"), "mix-sources")
    cap = F.col("source_size") * float(most)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    unit, free = 0.0, None
    while total:
        full = cap <= F.col("_weight") * unit
        taken, rest, n = ranked.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.sum(F.when(~full, F.col("_weight"))), F.count_if(~full)
        ).first()
        if not n or n == free:
            break
        unit, free = (total - taken) / rest, n
    return ranked.withColumn("target", F.least(cap, F.col("_weight") * unit)).drop("_weight")


def mix_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``text``; size is the number of
    words that white space separates.  A document's expected copies are its
    source's target over the source's size.  The expected copies are summed up
    through the source, from short to long documents, and a document is taken
    once for each whole number that its part of the sum (moved by one random
    offset per source) passes.  That keeps each source's words near its target
    and a document's copies within one of what is expected.

    Returns one row per input row: ``doc_id``, ``row_hash`` (of id and text),
    ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.
    Null and empty texts have size 0; documents without a source form one source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(
        documents.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("row_hash")), "mix-sizes"
    )
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    # A source is counted in cells of like-sized documents, so that no task gets a whole source.
    cell = ["source", "_class", "_slot"]
    sized = sized.withColumns({
        "_class": F.floor(16 * F.log2(F.col("size") + 1)).cast("int"),
        "_slot": F.pmod(F.xxhash64("row_hash", F.lit(seed)), F.lit(_SLOTS)).cast("int"),
    })
    before = Window.partitionBy("source").orderBy("_class", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy(*cell).agg(F.count("*").alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    starts = starts.alias("c").join(sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select(
        *(F.col(f"c.{x}").alias(f"_of{x}") for x in cell), "_start", "source_size", "target"
    )
    ranked = sized.withColumn("_at", F.row_number().over(Window.partitionBy(*cell).orderBy("size", "row_hash")) - 1)
    placed = ranked.join(
        starts,
        F.col("source").eqNullSafe(F.col("_ofsource")) & (F.col("_class") == F.col("_of_class")) & (F.col("_slot") == F.col("_of_slot")),
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MAX_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    at = F.col("_start") + F.col("_at")
    crossed = F.floor(F.col("_rate") * (at + 1) + offset) - F.floor(F.col("_rate") * at + offset)
    copies = F.least(F.ceil("_rate"), F.greatest(F.floor("_rate"), crossed)).cast("long")
    return placed.withColumn("_rate", rate).withColumn("copies", copies).select(
        "doc_id", "row_hash", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all documents takes from each: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` and ``copies``."""
    return mix_documents(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
