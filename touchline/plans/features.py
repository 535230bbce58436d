"""Feature jobs: the per-match feature table, its cleaning, scaling, typing and incremental refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import cleaning as cl
from touchline.operators import features as ft
from touchline.operators import incidents as inc
from touchline.operators import shred
from touchline.operators import strength as st
from touchline.operators import timeline as tl
from touchline.operators.splits import holdout_role
from touchline.plans.extraction import extract_incidents_to, read_extracted
from touchline.plans.strength import RATING_COLUMNS
from touchline.schemas import EVENT_KEYS, MINUTES
from touchline.session import new_run_dir, stored_rows
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches, read_ratings

log = logging.getLogger(__name__)


def features_of(matches: DataFrame, ratings: DataFrame, incidents: DataFrame | None = None, types: list[str] | None = None, keys: list[str] = EVENT_KEYS,
                sparse: DataFrame | None = None):
    """Feature matrix of the given distinct match rows; returns ``(features, types)``.

    ``types`` fixes the grid's event types (used when new rows must line up with stored ones);
    by default they are the types observed among the tagged incidents. ``sparse`` gives their counts by minute
    where these are stored already.
    """
    if sparse is None:
        if incidents is None:
            incidents = shred.explode_incidents(shred.shred_matches(matches, keys), keys)
        sparse = stored_rows(tl.sparse_minute_counts(inc.tagged_incidents(incidents, matches)), "minute_counts")
    if types is None:
        types = tl.observed_types(sparse)
    strength = st.team_strength(st.asof_latest_rating(matches, ratings))
    return ft.assemble_from_entries(tl.per_game_entries(sparse), types, strength, matches), types


def league_inputs(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE):
    return read_matches(spark, data_dir, league=league), read_ratings(spark, data_dir).select(*RATING_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Running counts, side strengths, intercept and outcome label per league match with a tagged incident."""
    matches, ratings = league_inputs(spark, data_dir, league)
    return features_of(matches, ratings)[0]


def handle_missing(spark: SparkSession, data_dir: str, strategy: str = "mean", league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Feature matrix with null counts zero-filled and null strengths imputed (mean, median or zero)."""
    return cl.handle_missing(feature_matrix(spark, data_dir, league), strategy=strategy)


def scale_features(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Mean-imputed feature rows with standardised strengths; the fitted scaler is logged."""
    scaled, scaler = cl.scale_features(cl.handle_missing(feature_matrix(spark, data_dir, league)))
    if scaler is not None:
        for r in scaler.collect():
            log.info("scaler %s: mean %.6f scale %.6f", r["column_name"], r["mean"], r["scale"])
    return scaled


def model_input(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, incidents: DataFrame | None = None):
    """Imputed, scaled and typed feature rows and the fitted scaler (lazy apart from the fitted statistics)."""
    matches, ratings = league_inputs(spark, data_dir, league)
    scaled, scaler = cl.scale_features(cl.handle_missing(features_of(matches, ratings, incidents)[0]))
    return cl.enforce_types(scaled), scaler


def wide_layout(features: DataFrame, names: list[str]) -> DataFrame:
    """The exported wide layout: game_id, one column per count name, strengths, intercept, Outcome.

    Every row's map holds the same names, so values sorted by key text are read by position.
    """
    position = {n: i for i, n in enumerate(sorted(names))}
    vals = ft.lexical_values(F.col("counts"))
    return features.withColumn("_vals", vals).select(
        "game_id", *[F.col("_vals")[position[n]].alias(n) for n in names],
        "home_team_strength", "away_team_strength", "intercept", F.col("Outcome").cast("int"),
    )


def _csv_text(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def write_wide_csv(features: DataFrame, names: list[str], path: str) -> None:
    """Write the wide layout as one header CSV file.

    Each row becomes one text line built natively from its entries sorted by minute and name
    (every row holds the same names, matching the header), so 1,445 columns cost one sort.  The file is the hand-off for
    analysts: one row per match of one league, a bounded table, so a single part file is
    written; the Parquet table is the scalable copy.  Values are integers and doubles, which
    need no quoting.
    """
    spark = features.sparkSession
    counts = F.array_join(F.transform(ft.ordered_entries(F.col("counts")), lambda e: e["v"].cast("string")), ",", "")
    line = F.concat_ws(
        ",", _csv_text(F.col("game_id")), counts,
        *[_csv_text(F.col(c)) for c in ("home_team_strength", "away_team_strength", "intercept", "Outcome")],
    )
    header = ",".join(["game_id", *names, "home_team_strength", "away_team_strength", "intercept", "Outcome"])
    head = spark.createDataFrame([(0, header)], "part int, value string")
    body = features.select(F.lit(1).alias("part"), "game_id", line.alias("value"))
    lines = head.select("part", F.lit(None).cast("long").alias("game_id"), "value").unionByName(body)
    lines.repartition(1).sortWithinPartitions("part", "game_id").select("value").write.text(path)


def model_input_table_to(spark: SparkSession, data_dir: str, out_dir: str, league: int = DEFAULT_LEAGUE) -> dict:
    """End-to-end feature build; writes incidents, the feature table, its wide CSV and the scaler."""
    extract_incidents_to(spark, data_dir, f"{out_dir}/incidents", league)
    incidents = read_extracted(spark, f"{out_dir}/incidents")
    table, scaler = model_input(spark, data_dir, league, incidents)
    table.write.parquet(f"{out_dir}/features")
    stored = spark.read.parquet(f"{out_dir}/features")
    names = tl.count_names(_stored_types(stored))
    write_wide_csv(stored, names, f"{out_dir}/features_csv")
    if scaler is not None:
        scaler.write.parquet(f"{out_dir}/scaler")
    return {"features": f"{out_dir}/features", "csv": f"{out_dir}/features_csv", "scaler": f"{out_dir}/scaler"}


def _stored_types(stored: DataFrame) -> list[str]:
    """Event types of a stored feature table, from its count names (one tiny aggregate)."""
    names = stored.select(F.explode(F.map_keys("counts")).alias("k")).select(
        F.regexp_extract("k", r"^[^_]+_(.*)_cum_\d+$", 1).alias("t")
    ).distinct()
    return sorted(r[0] for r in names.collect())


def model_input_table(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """The imputed, scaled and typed per-match table that models read (written, then read back)."""
    out_dir = new_run_dir(spark, "model_input")
    paths = model_input_table_to(spark, data_dir, out_dir, league)
    return spark.read.parquet(paths["features"])


def features_at_minute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Design vector of every game at every minute k, using no count after minute k."""
    return ft.features_at_minute(model_input(spark, data_dir, league)[0])


def approx_median_impute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Null strengths replaced by an approximate column median (one sketch pass)."""
    matrix = feature_matrix(spark, data_dir, league)
    values = cl.approx_median_values(matrix, cl.STRENGTH_COLUMNS)
    return cl.impute(matrix, values).select("game_id", *cl.STRENGTH_COLUMNS)


def _train_scaler(spark, data_dir, league, train_filter):
    filled = cl.handle_missing(feature_matrix(spark, data_dir, league))
    train = filled.filter(train_filter).dropna(subset=cl.STRENGTH_COLUMNS)
    return filled, cl.fit_scaler(train)


def fit_scaler(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Strength scaler fitted on the hold-out training games only, stored as a small table."""
    _, scaler = _train_scaler(spark, data_dir, league, holdout_role(F.col("game_id")) == "train")
    out_dir = new_run_dir(spark, "scaler")
    scaler.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def apply_scaler(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Strengths scaled with a stored scaler fitted on other games (here: even game ids)."""
    filled, scaler = _train_scaler(spark, data_dir, league, F.col("game_id") % 2 == 0)
    out_dir = new_run_dir(spark, "scaler")
    scaler.write.parquet(out_dir)
    return cl.apply_scaler(filled, spark.read.parquet(out_dir)).select("game_id", *cl.STRENGTH_COLUMNS)


def pad_counts(features: DataFrame, types: list[str]) -> DataFrame:
    """Add zero entries for names of ``types`` a row's counts lack (a type first seen later)."""
    zeros = F.map_from_arrays(F.array(*[F.lit(n) for n in tl.count_names(types)]), F.array_repeat(F.lit(0).cast("long"), len(types) * 2 * MINUTES))
    return features.withColumn("counts", F.map_zip_with(zeros, "counts", lambda k, z, v: F.coalesce(v, z)))


def covariate_summary(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Per type and side: mean, sample deviation and share of zero per-match totals; plus side strengths."""
    matches, ratings = league_inputs(spark, data_dir, league)
    tagged = inc.tagged_incidents(shred.explode_incidents(shred.shred_matches(matches)), matches).persist()
    grids = tl.game_grids(tagged, tl.observed_types(tagged))
    totals = tl.long_counts(grids, minute=MINUTES)
    events = totals.groupBy("type", "Team_HA").agg(
        F.count(F.lit(1)).alias("games"), F.avg("cumulative_count").alias("mean"),
        F.stddev_samp("cumulative_count").alias("sd"),
        (F.lit(100.0) * F.avg((F.col("cumulative_count") == 0).cast("double"))).alias("pct_zero"),
    )
    strength = st.team_strength(st.asof_latest_rating(matches, ratings))
    sides = strength.select(F.inline(F.array(
        F.struct(F.lit("Home").alias("Team_HA"), F.col("home_team_strength").alias("s")),
        F.struct(F.lit("Away").alias("Team_HA"), F.col("away_team_strength").alias("s")),
    ))).filter(F.col("s").isNotNull())
    strengths = sides.groupBy("Team_HA").agg(
        F.count(F.lit(1)).alias("games"), F.avg("s").alias("mean"), F.stddev_samp("s").alias("sd"),
    ).select(F.lit("strength").alias("type"), "Team_HA", "games", "mean", "sd", F.lit(None).cast("double").alias("pct_zero"))
    return events.unionByName(strengths).withColumn("games", F.col("games").cast("long"))

