"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import new_run_dir, ship_package


class Workspace:
    """Tables of one run, written into the folder that all executors share.

    A written table cuts lineage: when an executor is lost, later steps reread files instead of
    recomputing everything before them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, job), 0
        ship_package(spark)

    def store(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front until no column of ``table`` has them."""
    taken = {c.lower() for c in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is its smallest node.

    Alternates large-star and small-star steps, each one aggregation and one join on edges, until the
    edges no longer change. No node's neighbours are gathered in one place. Self-loops and repeated
    edges are harmless; an edge with a null end is ignored.
    """

    def star(directed: DataFrame) -> DataFrame:
        lowest = directed.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        return directed.join(lowest, "u")

    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b").distinct()
    edges, seen = work.store(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        edges = work.store(
            small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).where("u <> v").distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of every non-null label, the same ones on every run and layout.

    A row is taken when the hash of its key falls under its label's share, so nothing is ranked or
    gathered; only the label counts reach the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < share[F.col(label)] * (1 << 30))
