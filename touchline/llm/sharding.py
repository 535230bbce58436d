"""Shards that all hold the corpus mixture, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Row r of n, counted from 0, stands at
the fraction (r + p) / n of its source, where the phase p between 0 and 1 is the source's own, so that
sources of equal size take turns. Sorting all rows by this fraction deals every source out evenly, so
any contiguous cut has each source in proportion. Shards are such cuts with row counts at most one apart.

Ranks come from counts per hash range plus a rank inside the range, so a source with a third of all
rows is ranked by as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace


def _ranked(rows: DataFrame, group: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the 0-based rank within ``group`` by (part, order), and the group's size as ``name_of``."""
    counts = rows.groupBy(*group, part).count()
    total = Window.partitionBy(*group)
    before = total.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"), F.sum("count").over(total).alias(f"{name}_of")
    )
    inner = Window.partitionBy(*group, part).orderBy(*order)
    return rows.withColumn("at", F.row_number().over(inner) - 1).join(counts, [*group, part]).withColumn(name, F.col("before") + F.col("at")).drop("before", "at")


def interleave(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, ranges: int = 4096) -> DataFrame:
    """Per row: doc_id, size in bytes (with 16 for each row), text_crc32, source, shard and slot.

    Shards are 0 to ``shards`` - 1 and slots run gapless from 0 in each. A null source is a source of
    its own, a null text counts as empty. Repeated rows are dealt out as rows of their own. An empty
    table gives an empty result; with fewer rows than shards some shards stay empty. ``ranges`` sets
    into how many parts each ranking is cut.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("draw"),
    )
    work = Workspace(docs.sparkSession, "shards")
    rows = work.store(rows.withColumn("range", F.pmod("draw", F.lit(ranges))))
    ties = ["draw", "doc_id", "text_crc32", "size"]
    rows = _ranked(rows, ["stratum"], "range", ties, "rank")
    phase = (F.pmod(F.xxhash64(F.lit(seed), F.col("stratum")), F.lit(1 << 20)) + 0.5) / (1 << 20)
    place = (F.col("rank") + phase) / F.col("rank_of")
    rows = work.store(rows.withColumn("place", place).withColumn("range", F.floor(place * ranges)).withColumn("all", F.lit(0)))
    rows = _ranked(rows, ["all"], "range", ["place", "stratum", *ties], "position")
    rows = rows.withColumn("shard", F.expr(f"position * {shards} div position_of").cast("int"))
    first = F.expr(f"(shard * position_of + {shards - 1}) div {shards}")
    return rows.select("doc_id", "size", "text_crc32", "source", "shard", (F.col("position") - first).alias("slot"))


def write_shards(docs: DataFrame, places: DataFrame, path: str, files: int) -> None:
    """Write ``docs`` by shard, in slot order; a large shard is spread over several files in order."""
    placed = docs.join(places.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards with row counts at most one apart and every source in proportion."""
    placed = interleave(spark.read.parquet(f"{data_dir}/documents.parquet"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
