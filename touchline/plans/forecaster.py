"""A stored forecaster: trained once on scored matches, then applied to new match sheets without refitting.

The store holds all that a forecast needs: the event types whose counts the models read, the mean strengths
that stand in for missing ones, the strength scaler, and for every minute its coefficients, cut-offs and the
factor of their posterior covariance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import cleaning as cl
from touchline.operators import incidents as inc
from touchline.operators import probit as pb
from touchline.operators import shred
from touchline.operators import timeline as tl
from touchline.plans.features import features_of, league_inputs
from touchline.plans.models import MODEL_SCHEMA, design_rows, stored_models
from touchline.schemas import SIDES
from touchline.session import new_run_dir, ship_package
from touchline.sources.tables import DEFAULT_LEAGUE

INPUTS = "types array<string>, column_name string, fill double, mean double, scale double"
FORECASTS = "game_id long, minute int, true_outcome int, predicted_outcome int, prob_loss double, prob_draw double, prob_win double"
_GAMES_AT_ONCE = 1000


def scaled_strengths(features: DataFrame, inputs: list) -> DataFrame:
    """Missing strengths filled in and all of them scaled, with the stored statistics alone."""
    return features.withColumns({
        r.column_name: (F.coalesce(cl.as_number(r.column_name), F.lit(r.fill)) - F.lit(r.mean)) / F.lit(r.scale) for r in inputs
    })


def train(spark: SparkSession, features: DataFrame, types: list[str], store: str) -> None:
    """Fit the minute models on all rows of a feature matrix and store them with their inputs' statistics.

    A training run that was stopped goes on with the minutes that ``store`` lacks.
    """
    fills = {c: v or 0.0 for c, v in cl.impute_values(features, cl.STRENGTH_COLUMNS).items()}
    scaler = cl.fit_scaler(cl.impute(features, fills)).collect()
    inputs = spark.createDataFrame([(types, r.column_name, float(fills[r.column_name]), r.mean, r.scale) for r in scaler], INPUTS)
    inputs.coalesce(1).write.mode("overwrite").parquet(f"{store}/inputs")
    rows = design_rows(scaled_strengths(features, inputs.collect())).withColumn("role", F.lit("train"))
    stored_models(spark, rows, len(types) * len(SIDES), store, with_draws=False, with_factor=True)


def score(spark: SparkSession, matches: DataFrame, ratings: DataFrame, store: str) -> DataFrame:
    """Forecasts of every minute for all match sheets with a countable event, from the store alone.

    Unknown event types are ignored and missing ones count 0. ``true_outcome`` is null without a final score.
    A game's score is uncertain by the models' posterior too, so that its deviation is ``sqrt(1 + x'Sx)``. The
    models' size does not depend on the data (about 130 MB for eight event types), so every task gets them.
    """
    ship_package(spark)
    inputs = spark.read.schema(INPUTS).parquet(f"{store}/inputs").collect()
    types = list(inputs[0].types)
    series = len(types) * len(SIDES)
    models = spark.read.schema(MODEL_SCHEMA).parquet(f"{store}/models").select("minute", "beta", "delta1", "delta2", "factor").collect()
    sent = spark.sparkContext.broadcast([(r.minute, np.array(r.beta), r.delta1, r.delta2, bytes(r.factor)) for r in sorted(models)])
    scored = matches.select(F.col("id").alias("game_id"), (F.col("home_team_goal") + F.col("away_team_goal")).isNotNull().alias("scored"))
    features = features_of(matches, ratings, types=types)[0]
    rows = design_rows(scaled_strengths(features, inputs)).join(scored, "game_id").select("game_id", F.when(F.col("scored"), F.col("y")).alias("y"), "x")

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), _GAMES_AT_ONCE):
                part = pdf[at : at + _GAMES_AT_ONCE]
                x, y = np.stack(part["x"]), part["y"].astype("Int32").to_numpy(dtype=object)
                for k, beta, d1, d2, factor in sent.value:
                    own = np.concatenate([x[:, : series * k], x[:, -3:]], axis=1)
                    m, s = own @ beta, pb.predictive_deviation(own, factor)
                    loss, upto_draw = pb.norm_cdf((d1 - m) / s), pb.norm_cdf((d2 - m) / s)
                    yield pd.DataFrame({
                        "game_id": part["game_id"].to_numpy(), "minute": k, "true_outcome": pd.array(y, "Int32"), "predicted_outcome": np.where(m < d1, -1, np.where(m > d2, 1, 0)),
                        "prob_loss": loss, "prob_draw": upto_draw - loss, "prob_win": 1.0 - upto_draw,
                    })

    return rows.mapInPandas(run, FORECASTS)


def score_new_matches(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, store: str | None = None) -> DataFrame:
    """Train on the scored matches of earlier seasons, then forecast those of the latest season from the store.

    With the ``store`` of an earlier training run nothing is fitted.
    """
    run = new_run_dir(spark, "forecaster")
    matches, ratings = league_inputs(spark, data_dir, league)
    tagged = inc.tagged_incidents(shred.explode_incidents(shred.shred_matches(matches)), matches)
    tl.sparse_minute_counts(tagged).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    with_events = matches.join(counts.select(F.col("game_id").alias("id")).distinct(), "id", "left_semi")
    latest = with_events.agg(F.max("season")).first()[0]
    earlier = matches.where((F.col("season") < F.lit(latest)) & F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())
    old_counts = counts.join(earlier.select(F.col("id").alias("game_id")), "game_id", "left_semi")
    if old_counts.isEmpty():
        return spark.createDataFrame([], FORECASTS)
    if store is None:
        store = f"{run}/store"
        features, types = features_of(earlier, ratings, sparse=old_counts)
        features.write.parquet(f"{run}/features")
        train(spark, spark.read.parquet(f"{run}/features"), types, store)
    score(spark, matches.where(F.col("season") == F.lit(latest)), ratings, store).write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")
