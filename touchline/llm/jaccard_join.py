"""Near-duplicate groups by a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. Under any one
order of all shingles, two such sets share an element of their prefixes, the first
``n - ceil(t * n) + 1`` elements. The join

1. orders shingles from rare to frequent, so that passages common to many documents seldom lie in a prefix,
2. collapses documents with the same prefix and set size into one group and joins groups on prefix elements,
3. filters group pairs by size and expands the rest to their members, which are compared by whole sets.

A dense cluster of n near copies has about n * n links. They are not listed: every member is first
compared with one pivot of each element it shares or with the first member of its group, and only
members that are still apart after that are compared with the others. Whole sets are joined to a pair only
if it passes a bound on the sets' difference taken from small bit vectors. The bound never rejects a
true link, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from touchline.llm import words
from touchline.llm.tables import Workspace, connected_components

COUNTERS = 1 << 21
COUNTER_ROWS = 512
BITS = 8


def _slot(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (shingles >> np.uint64(64 - int(counters).bit_length() + 1)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str, width: int, counters: int) -> np.ndarray:
    """Occurrences of all shingles of the corpus in a fixed number of hashed counters.

    Tasks add up their own counters, Spark adds those of all tasks, and ``counters`` numbers reach
    the driver whatever the corpus holds. They only choose the order of shingles, which any values make valid.
    """
    span = counters // COUNTER_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for batch in batches:
            for _, _, data, offsets in words.column_blocks(batch.column(0)):
                total += np.bincount(_slot(words.shingle_hashes(data, offsets, width)[1], counters), minlength=counters)
        for k in np.flatnonzero(total.reshape(COUNTER_ROWS, span).any(1)):
            part = total[k * span : (k + 1) * span].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(part, np.int32).astype(np.int64)
        for k, part in sums.items():
            part = np.minimum(part, np.iinfo(np.int32).max).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    result = np.zeros(counters, np.int32)
    for row in summed.toLocalIterator():
        result[row.part * span : (row.part + 1) * span] = np.frombuffer(row.counts, np.int32)
    return result


def _parity_bits(shingles: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """``BITS`` longs for each of ``n`` sets, holding the parity of its elements by hash; ``rows`` tells whose each shingle is."""
    odd = np.bincount(rows * 64 * BITS + (shingles % np.uint64(64 * BITS)).astype(np.int64), minlength=n * 64 * BITS) & 1
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * BITS + 1, BITS, dtype=np.int32)), pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64)))


def _prefixes(docs: DataFrame, doc_id: str, text: str, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """doc_id, set size, a 128-bit signature and the parity bits of the set, and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for first, shingles, offsets in words.shingle_sets(batch.column(1), width):
                sizes = np.diff(offsets)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                length = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                frequency = table[_slot(shingles, len(table))].astype(np.uint64)
                rank = np.argsort(np.minimum(frequency, (1 << 31) - 1) | (rows.astype(np.uint64) << np.uint64(31)), kind="stable")
                prefix = shingles[rank][np.arange(len(rows)) - offsets[:-1][rows] < length[rows]]
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums),
                        _parity_bits(shingles, rows, len(sizes)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix.view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "s1", "s2", "bits", "prefix"],
                )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(run, "doc_id long, n_shingles long, s1 long, s2 long, bits array<long>, prefix array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """node and its whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, offsets in words.shingle_sets(batch.column(1), width):
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), sets], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def _close(x: Column, y: Column, both: Column, percent: int) -> Column:
    """False only if two sets with these bits, and ``both`` elements together, cannot be similar enough."""
    differing = sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(BITS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * both


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; only texts that are in a pair are shingled again and moved."""
    pairs = work.store(pairs)
    compared = work.store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = work.store(_sets(texts.join(compared, "node", "left_semi"), width))
    one, other = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    linked = pairs.join(one, "a").join(other, "b").where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
    return work.store(linked.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = words.SHINGLE_WORDS, percent: int = 80, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    ``percent`` is the least similarity. Equal texts link. Null, empty and blank texts have no
    shingles and link with nothing, each a component of its own. Ids are unique integers; a null id
    keeps its row with a null component. Other columns of ``docs`` are ignored; an empty table gives
    an empty result. ``counters`` (a power of two) sets only the speed.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "jaccard-join")
    counts = shingle_counts(docs, text, width, counters)
    prefixes = work.store(_prefixes(docs, doc_id, text, counts, width, percent))

    # Documents with equal sets are one node; nodes with equal size and prefix are one group.
    key = ["n_shingles", "s1", "s2"]
    filled = prefixes.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*key, F.xxhash64("prefix").alias("p")).agg(F.min("doc_id").alias("node"))
    leaders = nodes.groupBy("n_shingles", "p").agg(F.min("node").alias("leader"), F.count("*").alias("members"))
    nodes = work.store(nodes.join(leaders, ["n_shingles", "p"]))

    # Elements that the prefixes of two or more groups share.
    groups = nodes.where("node = leader").select("leader")
    elements = filled.select(F.col("doc_id").alias("leader"), "prefix").join(groups, "leader").select("leader", F.explode("prefix").alias("element"))
    bucket = Window.partitionBy("element")
    shared = elements.withColumn("last", F.max("leader").over(bucket)).withColumn("pivot", F.min("leader").over(bucket)).where("last > pivot")
    shared = work.store(shared.drop("last"))

    # First comparisons: each group with the pivot of its elements, each member with its group's leader.
    size = nodes.where("node = leader").select("leader", "n_shingles")
    starts = shared.where("leader <> pivot").select("leader", "pivot").distinct()
    starts = starts.join(size, "leader").join(size.select(F.col("leader").alias("pivot"), F.col("n_shingles").alias("n_pivot")), "pivot")
    near = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    starts = starts.where(near(F.col("n_shingles"), F.col("n_pivot"))).select(F.col("pivot").alias("a"), F.col("leader").alias("b"), (F.col("n_shingles") + F.col("n_pivot")).alias("both"))
    starts = starts.unionByName(nodes.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"), (2 * F.col("n_shingles")).alias("both")))

    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text))
    bits = filled.select(F.col("doc_id").alias("node"), "bits")
    one, other = (bits.select(F.col("node").alias(k), F.col("bits").alias(f"bits_{k}")) for k in "ab")
    starts = starts.join(one, "a").join(other, "b").where(_close(F.col("bits_a"), F.col("bits_b"), F.col("both"), percent)).select("a", "b")
    links = _links(starts, texts, width, percent, work)
    found = connected_components(links, work)

    # Second comparisons: members that lie apart from the pivot's component, with all others of their bucket.
    # The pivot is among the others for members that it was not compared with (``met``): of other groups it met only the leaders.
    together = nodes.join(found, "node", "left").select("node", "leader", "members", "n_shingles", F.coalesce("component", "node").alias("component"))
    inside = together.where("members > 1").select(F.col("leader").alias("element"), F.lit(1).alias("kind"), F.col("leader").alias("pivot"), "node", "n_shingles", "component", F.lit(True).alias("met"))
    across = shared.join(together, "leader").select("element", F.lit(0).alias("kind"), "pivot", "node", "n_shingles", "component", F.col("leader").isin(F.col("node"), F.col("pivot")).alias("met"))
    rows = inside.unionByName(across)
    middle = together.select(F.col("node").alias("pivot"), F.col("component").alias("center"))
    rows = work.store(rows.join(middle, "pivot"))
    strays = rows.where("component <> center")
    rows = rows.join(strays.select("element", "kind").distinct(), ["element", "kind"], "left_semi")
    x, y = strays.join(bits, "node").alias("x"), rows.join(bits, "node").alias("y")
    apart = (
        (F.col("x.element") == F.col("y.element"))
        & (F.col("x.kind") == F.col("y.kind"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("x.met") | (F.col("y.node") != F.col("y.pivot")))
        & ((F.col("y.component") == F.col("y.center")) | (F.col("x.node") < F.col("y.node")))
        & near(F.col("x.n_shingles"), F.col("y.n_shingles"))
        & _close(F.col("x.bits"), F.col("y.bits"), F.col("x.n_shingles") + F.col("y.n_shingles"), percent)
    )
    rest = x.join(y, apart).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = _links(rest, texts, width, percent, work)
    if more.head(1):
        found = connected_components(links.unionByName(more), work)

    component = nodes.join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return prefixes.drop("prefix", "bits").join(component, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
