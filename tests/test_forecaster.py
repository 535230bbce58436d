"""Scoring new sheets from a stored forecaster."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.plans import forecaster, models
from touchline.plans.features import league_inputs


def test_new_matches_from_the_store(spark, data_root, tmp_path, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    matches, ratings = league_inputs(spark, data_dir)
    matches = matches.persist()
    first = forecaster.score_new_matches(spark, data_dir, store=None).toPandas()
    latest = matches.agg(F.max("season")).first()[0]
    assert set(first.game_id) <= {r.id for r in matches.where(F.col("season") == latest).collect()}
    assert (first.groupby("game_id").minute.agg(["min", "max", "size"]) == [1, 90, 90]).all(axis=None)
    probabilities = first[["prob_loss", "prob_draw", "prob_win"]]
    assert probabilities.ge(0).all(axis=None) and probabilities.sum(axis=1).to_numpy() == pytest.approx(1)

    def refuse(*args, **kwargs):
        raise AssertionError("a scoring run must not fit anything")

    earlier = matches.where(F.col("season") < latest).where("home_team_goal is not null and away_team_goal is not null")
    features, types = forecaster.features_of(earlier, ratings)
    forecaster.train(spark, features.persist(), types, str(tmp_path / "store"))
    monkeypatch.setattr(models, "fit_ordered_probit", refuse)
    # One new game alone, its final score taken away: the same forecasts, without a true outcome.
    game = int(first.game_id.min())
    sheet = matches.where(F.col("id") == game).withColumn("away_team_goal", F.lit(None).cast("long"))
    alone = forecaster.score(spark, sheet, ratings, str(tmp_path / "store")).toPandas().sort_values("minute")
    before = first[first.game_id == game].sort_values("minute")
    assert alone.true_outcome.isna().all() and len(alone) == 90
    assert alone[["prob_loss", "prob_win"]].to_numpy() == pytest.approx(before[["prob_loss", "prob_win"]].to_numpy(), abs=1e-3)
