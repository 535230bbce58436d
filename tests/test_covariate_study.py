"""Model variants that share their passes over the games, against fits of one variant at a time."""

import numpy as np
import pytest

from touchline.operators import timeline as tl
from touchline.plans import covariate_study as cs
from touchline.plans import models as M

MINUTES = 3


def _standard_order(theta, statics=3):
    return np.roll(theta, -statics - 2, axis=1)


def test_variants_equal_their_own_fits(spark):
    rng = np.random.default_rng(5)
    types, n = ["card", "goal"], 80
    names = tl.count_names(types, MINUTES) + M.STATICS
    x = np.concatenate([rng.poisson(0.4, (n, len(names) - 3)), rng.normal(size=(n, 2)), np.ones((n, 1))], axis=1)
    y = np.where((score := x[:, -3] - x[:, -2] + rng.normal(size=n)) < -0.4, -1, np.where(score > 0.4, 1, 0))
    form = rng.normal(size=(n, 2))
    wide = np.concatenate([x, form, np.tile(x[:, -3:-1], (1, MINUTES))], axis=1)  # adjusted strengths that never change

    frame = lambda m: spark.createDataFrame([(r.tolist(), int(v), [1.0]) for r, v in zip(m, y)], "x array<double>, y int, w array<double>").repartition(3)
    variants = cs.variants_of(names, types, MINUTES)
    assert set(variants) == {"base", "no_strength", "with_form", "card_adjusted", "no_card", "no_goal"}
    found = cs.fit_variants(frame(wide), variants, MINUTES, tol=1e-12)
    alone = M.fit_ordered_probit(frame(x), 1, 4, [1, 2, 3], MINUTES, tol=1e-12)[0]
    assert _standard_order(found["base"]) == pytest.approx(alone, abs=1e-4)
    assert found["card_adjusted"] == pytest.approx(found["base"], abs=1e-4)
    goals = [i for i, name in enumerate(names) if "_card_" not in name]
    assert _standard_order(found["no_card"]) == pytest.approx(M.fit_ordered_probit(frame(x[:, goals]), 1, 2, [1, 2, 3], MINUTES, tol=1e-12)[0], abs=1e-4)
    assert found["no_strength"].shape == (MINUTES, 15) and found["with_form"].shape == (MINUTES, 19)

    rows = cs.forecast_variants(frame(wide), variants, found).toPandas()
    assert len(rows) == n * MINUTES * len(variants)
    assert rows[["prob_loss", "prob_draw", "prob_win"]].sum(axis=1).to_numpy() == pytest.approx(1)
    assert (rows[["prob_loss", "prob_draw", "prob_win"]] >= 0).all(axis=None)


def test_further_covariates_use_training_statistics(spark):
    games = spark.createDataFrame([(1, "train"), (2, "train"), (3, "test"), (4, "train")], "game_id long, role string")
    form = spark.createDataFrame([(1, 2, None), (2, 4, None), (3, 9, 7)], "game_id long, home_form long, away_form long")
    strength = spark.createDataFrame([(1, 2, 50.0, 40.0), (1, 1, 60.0, 40.0), (2, 1, 80.0, 40.0), (2, 2, 70.0, None), (3, 1, 90.0, 41.0), (3, 2, 60.0, 40.0)],
                                     "game_id long, minute int, home_team_strength double, away_team_strength double")
    found = {r.game_id: r.more for r in cs.further_covariates(games, form, strength, minutes=2).collect()}
    assert found == {
        1: [-1.0, 0.0, -1.0, 0.0, -1.0, 0.0], 2: [1.0, 0.0, 1.0, 0.0, 1.0, 0.0],
        3: [6.0, 7.0, 2.0, 1.0, 0.0, 0.0],  # a column without training values, or without spread, is only shifted
        4: [0.0] * 6,
    }
