"""Splits, scoring with a stand-in model, forecast metrics and persisted result layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import incidents as inc
from touchline.operators import scoring as sc
from touchline.operators import splits as sp
from touchline.plans.extraction import league_incidents
from touchline.plans.features import model_input
from touchline.schemas import FEATURES, METRICS, PREDICTIONS
from touchline.session import new_run_dir
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches

REPORT_MINUTES = [15, 30, 45, 60, 75]


def modelled_games(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, columns: list[str] | None = None) -> DataFrame:
    """Games of the model input table, with optional match columns."""
    table = model_input(spark, data_dir, league)[0].select("game_id")
    if not columns:
        return table
    matches = read_matches(spark, data_dir, league=league, columns=columns)
    return table.join(matches.withColumnRenamed("id", "game_id"), "game_id")


def holdout_split(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Train or test (about one game in ten) per modelled game, decided by the game id alone."""
    return sp.holdout_split(modelled_games(spark, data_dir, league))


def leave_one_team_out_folds(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """One fold per team: its games test, every other game train."""
    return sp.leave_one_team_out_folds(modelled_games(spark, data_dir, league, ["home_team_api_id", "away_team_api_id"]))


def temporal_split(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """One fold per season after the first: earlier seasons train, the season tests."""
    return sp.temporal_split(modelled_games(spark, data_dir, league, ["season"]))


def predict_outcomes(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Stand-in ordered-probit forecasts for every modelled game and minute."""
    return sc.stand_in_predictions(model_input(spark, data_dir, league)[0])


def confusion_rates(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    return sc.confusion_rates(predict_outcomes(spark, data_dir, league))


def f1_by_minute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    return sc.f1_scores(confusion_rates(spark, data_dir, league))


def brier_by_minute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    return sc.brier(predict_outcomes(spark, data_dir, league), ["minute"]).select("minute", "games", "brier")


def calibration_by_minute(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Reliability of the stand-in forecasts: observed frequency against predicted probability, in ten bands."""
    return sc.calibration(predict_outcomes(spark, data_dir, league))


def write_predictions(preds: DataFrame, path: str) -> DataFrame:
    """Store predictions partitioned by minute, one task (and file) per minute: minutes are
    equally large, so this writes 90 files rather than tasks x 90."""
    preds.repartition("minute").write.partitionBy("minute").parquet(path)
    return read_predictions(preds.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).parquet(path).select(*[f.name for f in PREDICTIONS.fields])


def metrics_document(metrics: DataFrame) -> DataFrame:
    """One JSON text: an object keyed by minute holding that minute's class rows (90 x 3 rows, bounded)."""
    rows = metrics.groupBy("minute").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in METRICS.fieldNames() if c != "minute"]))).alias("rows")
    )
    doc = rows.agg(F.map_from_entries(F.collect_list(F.struct(F.col("minute").cast("string"), "rows"))).alias("m"))
    return doc.select(F.to_json("m").alias("value"))


def evaluate_stored(spark: SparkSession, predictions_dir: str, out_dir: str) -> DataFrame:
    """Metrics from stored predictions; writes the metrics table and the JSON document."""
    metrics = sc.evaluate(read_predictions(spark, predictions_dir))
    metrics.write.parquet(f"{out_dir}/metrics")
    stored = spark.read.schema(METRICS).parquet(f"{out_dir}/metrics")
    metrics_document(stored).coalesce(1).write.text(f"{out_dir}/metrics_json")
    return stored


def evaluate_forecasts(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Evaluation run over stored stand-in predictions."""
    run = new_run_dir(spark, "evaluate")
    write_predictions(predict_outcomes(spark, data_dir, league), f"{run}/predictions")
    return evaluate_stored(spark, f"{run}/predictions", run)


def _comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted entry arrays so that set operations can compare rows."""
    return df.select(*[
        F.sort_array(F.map_entries(c)).alias(c) if t.startswith("map") else F.col(c) for c, t in df.dtypes
    ])


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    a, b = _comparable(a), _comparable(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def persist_results(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Write features, predictions (partitioned and as CSV) and metrics, read each back and compare."""
    run = new_run_dir(spark, "persist")
    features = model_input(spark, data_dir, league)[0].persist()
    preds = sc.stand_in_predictions(features).persist()
    metrics = sc.evaluate(preds).persist()
    out = []

    features.write.parquet(f"{run}/features")
    back = spark.read.schema(FEATURES).parquet(f"{run}/features")
    out.append(("features", features, back))

    preds.repartition("minute").write.partitionBy("minute").parquet(f"{run}/predictions")
    out.append(("predictions", preds, read_predictions(spark, f"{run}/predictions")))

    preds.write.option("header", True).csv(f"{run}/predictions_csv")
    csv_back = spark.read.schema(PREDICTIONS).option("header", True).option("enforceSchema", False).csv(f"{run}/predictions_csv")
    out.append(("predictions_csv", preds, csv_back))

    metrics.write.json(f"{run}/metrics_json")
    json_back = spark.read.schema(METRICS).json(f"{run}/metrics_json")
    out.append(("metrics", metrics, json_back))

    rows = []
    for name, written, reloaded in out:
        n, m = written.count(), reloaded.count()
        if not _same_rows(written.select(*written.columns), reloaded.select(*written.columns)):
            raise AssertionError(f"{name}: reloaded values differ from those written")
        rows.append((name, n, m))
    return spark.createDataFrame(rows, "artefact string, rows long, rows_reloaded long")


def brier_by_goal_difference(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Brier score at minutes 15..75 by the home-minus-away goal difference then, clamped to -3..3."""
    features = model_input(spark, data_dir, league)[0]
    preds = sc.stand_in_predictions(features).filter(F.col("minute").isin(REPORT_MINUTES))
    k = F.col("minute").cast("string")
    goals = features.select("game_id", sc.goal_counts(F.col("counts")).alias("counts")).join(preds, "game_id")
    diff = F.coalesce(F.col("counts")[F.concat(F.lit("Home_goal_cum_"), k)], F.lit(0)) - F.coalesce(
        F.col("counts")[F.concat(F.lit("Away_goal_cum_"), k)], F.lit(0)
    )
    banded = goals.withColumn("goal_diff_band", F.least(F.greatest(diff, F.lit(-3)), F.lit(3)).cast("int"))
    return sc.brier(banded, ["minute", "goal_diff_band"]).select("minute", "goal_diff_band", "games", "brier")


def big_clubs(matches: DataFrame, n: int = 6) -> list[int]:
    """The ``n`` teams with the most home wins (ties to the lower id); a top-n report, collected."""
    wins = matches.filter(F.col("home_team_goal") > F.col("away_team_goal")).groupBy("home_team_api_id").count()
    return [r[0] for r in wins.orderBy(F.desc("count"), "home_team_api_id").limit(n).collect()]


def _club_class(col: str, big: list[int]):
    return F.when(F.col(col).isin(big), F.lit("big")).otherwise(F.lit("other"))


def brier_by_cohort(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Brier score per minute by pairing of big clubs (most home wins) and the others."""
    matches = read_matches(spark, data_dir, league=league, columns=["home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"])
    big = big_clubs(matches)
    pairing = matches.select(
        F.col("id").alias("game_id"),
        F.concat(_club_class("home_team_api_id", big), F.lit("-"), _club_class("away_team_api_id", big)).alias("pairing"),
    )
    preds = predict_outcomes(spark, data_dir, league).join(pairing, "game_id")
    return sc.brier(preds, ["minute", "pairing"]).select("minute", "pairing", "games", "brier")


def event_contributions(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Mean change of the home win probability at the minute of each tagged event, by type and side."""
    incidents = league_incidents(spark, data_dir, league).persist()
    matches = read_matches(spark, data_dir, league=league)
    tagged = inc.tagged_incidents(incidents, matches)
    preds = sc.stand_in_predictions(model_input(spark, data_dir, league, incidents)[0])
    w = Window.partitionBy("game_id").orderBy("minute")
    deltas = preds.select(
        "game_id", F.col("minute").alias("elapsed"), (F.col("prob_win") - F.lag("prob_win").over(w)).alias("delta")
    )
    joined = tagged.join(deltas, ["game_id", "elapsed"], "left")
    return joined.groupBy("type", "Team_HA").agg(
        F.count(F.lit(1)).alias("events"), F.count("delta").alias("with_delta"), F.avg("delta").alias("mean_delta_win")
    )
