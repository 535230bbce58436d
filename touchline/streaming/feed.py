"""Structured Streaming over the live incident feed.

One micro-batch loop serves every live view:

* the batch's deciding message per incident is appended to a change log partitioned by hashed
  game id (merge on read: the current table is the highest ``feed_seq`` per incident across
  the log, so a replayed batch after a restart changes nothing and any batching gives the same
  table; a batch re-reads only the log buckets of the games it touched);
* per-game message statistics are appended with the batch id (a replay writes identical rows,
  which the reader de-duplicates);
* every registered per-game view is recomputed for the games the batch touched only, from
  those games' current incidents, and stored as one row per game; the reader keeps each game's
  latest row.  A late or amended message thus re-emits exactly the minutes of its game.

Offsets and batch ids come from the query's checkpoint, so a stopped job resumes after the last
committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import feed as fd
from touchline.schemas import INCIDENT_FEED

View = Callable[[DataFrame], DataFrame]


def feed_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with its declared schema; ``path`` is a folder of Parquet files or one file."""
    reader = spark.readStream.schema(INCIDENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


LOG_BUCKETS = 64  # change-log partitions by hashed game id, so a batch re-reads only its games' buckets


def game_bucket(col: str = "game_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LOG_BUCKETS)).cast("int")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def changes_path(work_dir: str) -> str:
    return f"{work_dir}/changes"


def read_latest(spark: SparkSession, work_dir: str) -> DataFrame:
    """Deciding message per incident over the whole change log (voids included)."""
    log = spark.read.parquet(changes_path(work_dir))
    return fd.latest_per_incident(log)


def read_current(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current incident table: one row per incident whose deciding message is not a void."""
    return fd.current_incidents(read_latest(spark, work_dir))


def read_stats(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per game: all messages received and the latest arrival time."""
    stats = spark.read.parquet(f"{work_dir}/stats").dropDuplicates(["batch_id", "game_id"])
    return stats.groupBy("game_id").agg(
        F.sum("messages").cast("long").alias("messages"), F.max("last_received").alias("last_received")
    )


def read_view(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """A per-game view: each game's row from the latest batch that touched it, exploded."""
    rows = spark.read.parquet(f"{work_dir}/views/{name}")
    w = Window.partitionBy("game_id")
    latest = rows.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last"))
    latest = latest.dropDuplicates(["game_id"])
    return latest.select("game_id", F.inline("rows"))


def _process(work_dir: str, views: dict[str, View]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        winners = fd.latest_per_incident(batch).withColumn("batch_id", F.lit(batch_id)).withColumn("bucket", game_bucket())
        # One file per bucket and batch: the log stays a few files per bucket, not tasks x buckets.
        winners.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(changes_path(work_dir))
        stats = batch.groupBy("game_id").agg(F.count(F.lit(1)).alias("messages"), F.max("received_at").alias("last_received"))
        _write(stats.withColumn("batch_id", F.lit(batch_id)), f"{work_dir}/stats")
        if views:
            touched = batch.select("game_id").distinct().persist()
            buckets = [r[0] for r in touched.select(game_bucket().alias("b")).distinct().collect()]
            log = (
                spark.read.parquet(changes_path(work_dir))
                .filter(F.col("bucket").isin(buckets))
                .join(touched, "game_id", "left_semi")
            )
            current = fd.current_incidents(fd.latest_per_incident(log)).persist()
            for name, view in views.items():
                per_game = view(current)
                value_cols = [c for c in per_game.columns if c != "game_id"]
                packed = per_game.groupBy("game_id").agg(F.collect_list(F.struct(*value_cols)).alias("rows"))
                empty = F.array().cast(packed.schema["rows"].dataType)
                rows = touched.join(packed, "game_id", "left").select(
                    "game_id", F.coalesce("rows", empty).alias("rows"), F.lit(batch_id).alias("batch_id")
                )
                _write(rows, f"{work_dir}/views/{name}")
            current.unpersist()
            touched.unpersist()
        batch.unpersist()

    return handle


def run_feed(spark: SparkSession, feed_path: str, work_dir: str, views: dict[str, View] | None = None,
             max_files_per_trigger: int | None = None) -> None:
    """Process every available feed file (``availableNow``) and stop; rerun to resume from the checkpoint."""
    query = (
        feed_source(spark, feed_path, max_files_per_trigger)
        .writeStream.foreachBatch(_process(work_dir, views or {}))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
