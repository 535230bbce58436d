"""Removal of lines that many sites share.

Every line hash carries a HyperLogLog sketch of the sites it was seen on. Sketches merge by
aggregation, so a line on every page costs no more than a rare one. Lines whose estimate lies near the
threshold get an exact count of distinct sites before any decision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace, unused_names

SPACES = " \t\n\x0b\x0c\r"
SKETCH_BITS = 10
#: Relative distance from the threshold within which a sketch is not trusted: four standard errors.
MARGIN = 4 * 1.04 / (1 << SKETCH_BITS) ** 0.5
#: Up to this many shared lines, 8 bytes each, are sent to all tasks; more are joined.
SHIPPED_LINES = 1_000_000
#: A line is widespread from this many distinct sites on. Shorter lines than ``MIN_WORDS`` words, such as
#: ``else:`` or a single heading, stand on many sites by chance and are no boilerplate by that alone.
MIN_SITES = 5
MIN_WORDS = 5


def _trimmed(line):
    return F.btrim(line, F.lit(SPACES))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes of (line, site) rows seen on at least ``min_sites`` distinct sites; a null site counts for none."""
    known = lines.where("site is not null")
    spread = known.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")).where(F.col("n") >= min_sites)
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = spread.where(F.col("sites").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN))).select("line")
    exact = known.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    return sure.unionByName(exact)


def remove_widespread_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the lines that at least ``min_sites`` sites share taken out of the text.

    Only lines of at least ``min_words`` words count; neither number depends on the table. Lines compare without surrounding white space; blank lines stay. Shared lines go
    whatever their part of a text is. Only a text without any line of its own is itself a copy rather than
    a page with boilerplate: it stays whole, for a document-level operator to judge. Of a copy that was
    edited, the edited lines are its own, and they alone stay. Adds ``removed_lines``, the count taken out. Null and empty texts return as they are. Ids are unique;
    a row with a null id keeps its text. Rows and all other columns stay.
    """
    work = Workspace(docs.sparkSession, "line-spread")
    doc, cut = unused_names(docs, "doc", "cut")
    split = F.posexplode(F.split(text, "\n")).alias("at", "raw")
    lines = docs.where(F.col(text).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias(doc), F.col(site).cast("string").alias("site"), split)
    long_enough = F.col("raw").rlike(rf"^\s*+(?:\S++\s++){{{max(min_words, 1) - 1}}}\S")
    lines = lines.where(long_enough).select(doc, "site", "at", F.xxhash64(_trimmed("raw")).alias("line"))
    spread = work.store(widespread_lines(lines.select("line", "site"), min_sites))
    if spread.count() <= SHIPPED_LINES:
        return _removed_in_place(docs, text, doc_id, np.sort(spread.toPandas()["line"].to_numpy(np.int64)))
    marked = lines.join(spread, "line", "left_semi").groupBy(doc).agg(F.collect_set("at").alias(cut))
    joined = docs.join(work.store(marked), F.col(doc_id) == F.col(doc), "left")
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(cut, i))
    return _with_text(joined, docs.columns, text, F.col(cut).isNotNull(), kept, F.size(cut))


def _with_text(rows: DataFrame, columns: list[str], text: str, changed: Column, kept: Column, removed: Column) -> DataFrame:
    changed = changed & F.exists(kept, lambda x: _trimmed(x) != "")
    return rows.select(
        *(F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == text else F.col(f"`{c}`") for c in columns if c != "removed_lines"),
        F.when(changed, removed).otherwise(0).alias("removed_lines"),
    )


def _removed_in_place(docs: DataFrame, text: str, doc_id: str, spread: np.ndarray) -> DataFrame:
    """Look every line up in a sorted array of shared lines, without moving any text."""
    shared = docs.sparkSession.sparkContext.broadcast(spread)

    @F.arrow_udf("array<boolean>")
    def is_spread(lines: pa.Array) -> pa.Array:
        known = shared.value
        line = lines.flatten().to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(known, line), max(len(known) - 1, 0))
        hit = known[at] == line if len(known) else np.zeros(len(line), bool)
        ends = np.concatenate([[0], np.cumsum(lines.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(hit, pa.bool_()))

    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    (cut,) = unused_names(docs, "cut")
    rows = docs.withColumn(cut, is_spread(F.transform(lines, lambda x: F.xxhash64(_trimmed(x)))))
    changed = F.col(doc_id).isNotNull() & F.array_contains(cut, True)
    return _with_text(rows, docs.columns, text, changed, F.filter(lines, lambda x, i: ~F.col(cut)[i]), F.size(F.filter(cut, lambda gone: gone)))


def documents_without_widespread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines removed of five words or more that at least five sources share."""
    return remove_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "source", "removed_lines")
