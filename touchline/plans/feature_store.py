"""A stored feature table that is refreshed by copy on write.

Rows are dealt into buckets by game id. A refresh rewrites only the buckets of games that are new or whose
sheet has changed, and then adds one small manifest that says where each of these buckets now lies. Files of
other buckets are never touched, readers see the old table until the manifest is there, and a refresh that
stops half-way leaves no trace in it.

Each row keeps a digest of its match sheet, by which a corrected sheet is told from an old one without parsing
either. Sheets without countable events are kept too, with null counts, so that they are not parsed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import incidents as inc
from touchline.operators import shred
from touchline.operators import timeline as tl
from touchline.operators.cleaning import exact_median
from touchline.plans.features import features_of, league_inputs, pad_counts
from touchline.session import new_run_dir
from touchline.sources.tables import DEFAULT_LEAGUE

BUCKETS = 64
MANIFEST = "revision int, bucket int, folder string, types array<string>"


def sheet_digest(matches: DataFrame) -> Column:
    """One hash over all columns of a match sheet."""
    return F.xxhash64(*sorted(matches.columns))


class FeatureStore:
    """The table below ``path``, which lies in storage that all executors share."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("game_id"), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where the rows of each bucket lie now."""
        return {r.bucket: r.folder for r in self._current()}

    def types(self) -> list[str]:
        """Event types of all refreshes."""
        return sorted({t for r in self._current() for t in r.types})

    def _current(self) -> list:
        manifest = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        every = F.array_distinct(F.flatten(F.collect_list("types"))).alias("types")
        return manifest.groupBy("bucket").agg(F.max_by("folder", "revision").alias("folder"), F.max("revision").alias("revision"), every).collect()

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """Stored rows with their digests, of all buckets or of some."""
        folders = [f for b, f in self.folders().items() if buckets is None or b in buckets]
        schema = "game_id long, sheet long, counts map<string,bigint>, home_team_strength double, away_team_strength double, intercept long, Outcome int"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The feature matrix; a type that came later has counts of 0 in older games."""
        return pad_counts(self.rows().where("counts is not null").drop("sheet"), self.types())

    def create(self, matches: DataFrame, ratings: DataFrame) -> None:
        """Write the first revision from these match sheets."""
        self._write(self._computed(matches, ratings), 0, list(range(self.buckets)))

    def refresh(self, matches: DataFrame, ratings: DataFrame) -> int:
        """Take over the sheets that are new or changed; returns how many buckets were rewritten.

        Only these sheets are parsed. Stored games that are not among ``matches`` stay.
        """
        known = self.rows().select(F.col("game_id").alias("id"), "sheet")
        sheets = matches.select("id", sheet_digest(matches).alias("sheet"))
        path = f"{self.path}/changes/{uuid.uuid4().hex}"
        sheets.join(known, ["id", "sheet"], "left_anti").select(F.col("id").alias("game_id")).write.parquet(path)
        changed = self.spark.read.schema("game_id long").parquet(path)
        buckets = [r[0] for r in changed.select(self._bucket()).distinct().collect()]
        if buckets:
            fresh = self._computed(matches.join(changed.withColumnRenamed("game_id", "id"), "id", "left_semi"), ratings)
            kept = self.rows(buckets).join(changed, "game_id", "left_anti")
            revision = 1 + max(r.revision for r in self._current())
            self._write((kept.unionByName(fresh[0]), fresh[1]), revision, buckets)
        return len(buckets)

    def _computed(self, matches: DataFrame, ratings: DataFrame) -> tuple[DataFrame, list[str]]:
        tagged = inc.tagged_incidents(shred.explode_incidents(shred.shred_matches(matches)), matches)
        path = f"{self.path}/incidents/{uuid.uuid4().hex}"
        tl.sparse_minute_counts(tagged).write.parquet(path)
        counts = self.spark.read.schema("game_id long, type string, Team_HA string, elapsed int, n long").parquet(path)
        types = tl.observed_types(counts)
        features = features_of(matches, ratings, types=types, sparse=counts)[0]
        sheets = matches.select(F.col("id").alias("game_id"), sheet_digest(matches).alias("sheet"))
        return sheets.join(features, "game_id", "left"), types

    def _write(self, computed: tuple[DataFrame, list[str]], revision: int, buckets: list[int]) -> None:
        rows, types = computed
        folder = f"{self.path}/data/{revision}-{uuid.uuid4().hex[:12]}"
        rows = rows.withColumn("bucket", self._bucket()).repartition(len(buckets), "bucket")
        rows.write.partitionBy("bucket").parquet(folder)
        written = {r[0] for r in self.spark.read.parquet(folder).select("bucket").distinct().collect()} if rows.take(1) else set()
        entries = [(revision, b, f"{folder}/bucket={b}", types) for b in buckets if b in written]
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")


def incremental_feature_refresh(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Store features of the older half of the league's matches, then take over the rest."""
    matches, ratings = league_inputs(spark, data_dir, league)
    store = FeatureStore(spark, new_run_dir(spark, "feature_store"))
    store.create(matches.filter(F.col("id") <= F.lit(exact_median(matches, "id"))), ratings)
    store.refresh(matches, ratings)
    return store.read()
