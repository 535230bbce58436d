"""Declared-schema readers of the source tables.

Every reader passes its schema, so no file is sampled for inference, and returns a lazy
DataFrame: filters and projections applied afterwards reach the Parquet scan as pushed filters
and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import SOURCE_SCHEMAS

DEFAULT_LEAGUE = 1729
SHEETS_A_TASK = 2000
#: How much more than a core's share of all rows the fullest part of a file scan may hold.
UNEVEN = 1.25


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def first_deliveries(rows: DataFrame, key: str = "id") -> DataFrame:
    """The rows of a file scan without repeated deliveries: one row per ``key``.

    Repeats are found in a pass over the key and each row's place in its file, so wide columns are never
    shuffled or compared; the few rows to drop are then taken out by their place.
    """
    place = rows.select(key, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place"))
    repeated = place.groupBy(key).agg(F.min("_place").alias("_first"), F.count("*").alias("n")).where("n > 1").select(key, "_first")
    extra = place.join(repeated, key).where(F.col("_place") != F.col("_first")).select(F.col("_place").alias("_extra"))
    placed = rows.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place"))
    return placed.join(extra, F.col("_place") == F.col("_extra"), "left_anti").drop("_place")


def deal_out(sheets: DataFrame, scan: DataFrame, key: str = "id") -> DataFrame:
    """The sheets of a file ``scan``, moved to other tasks only where the files would leave cores without work.

    Parsing the XML of sheets is what takes the time, and Parquet files are cut at row groups alone: of the many parts
    of a scan, one may hold all rows. A small table of few parts goes to all cores, a larger one whose fullest part
    exceeds a core's share goes to tasks of about ``SHEETS_A_TASK``, and an evenly filled one is parsed where it is read.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return sheets.repartition(cores)
    parts = [r["count"] for r in scan.groupBy(F.spark_partition_id()).count().collect()]
    if max(parts, default=0) * cores <= UNEVEN * sum(parts):
        return sheets
    return sheets.repartition(max(cores, sum(parts) // SHEETS_A_TASK), key)


def read_matches(spark: SparkSession, data_dir: str, league: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Distinct match sheets, optionally of one league (``country_id``) and a column subset.

    Filter and projection reach the scan, and the sheets are spread over the cluster by :func:`deal_out`.
    """
    df = read_table(spark, data_dir, "match_records")
    if league is not None:
        df = df.filter(F.col("country_id") == F.lit(league))
    kept = first_deliveries(df)
    if columns is not None:
        kept = kept.select("id", *(c for c in columns if c != "id"))
    return deal_out(kept, df)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_ratings")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_feed")
