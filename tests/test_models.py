"""The ordered-probit numerics: derivatives against finite differences, recovery of known coefficients."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from touchline.operators import splits as sp
from touchline.plans import models as M
from touchline.session import new_run_dir


def _data(n=400, series=2, minutes=3, seed=1):
    rng = np.random.default_rng(seed)
    p = series * minutes + 3
    x = rng.normal(size=(n, p))
    x[:, -1] = 1.0
    return x, p


def _probit_rows(spark, n, minutes):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(n, minutes)), rng.normal(size=(n, 2)), np.ones(n)])
    latent = x @ np.array([*[0.0] * (minutes - 1), 1.2, 0.8, -0.5, 0.0]) + rng.normal(size=n)
    y = np.where(latent < -0.4, -1, np.where(latent > 0.6, 1, 0))
    rows = [(i, "train", int(y[i]), x[i].tolist(), [1.0]) for i in range(n)]
    return spark.createDataFrame(rows, "game_id long, role string, y int, x array<double>, w array<double>").repartition(3)


def test_fit_recovers_known_coefficients(spark):
    design = _probit_rows(spark, 3000, 2)
    fit = M.fit_ordered_probit(design, 1, 1, [1, 2], minutes=2, prior_var=100.0, cutoff_sd=100.0)
    assert fit[0, 0, 1] == 0
    assert fit[0, 1, 1:4] == pytest.approx([1.2, 0.8, -0.5], abs=0.12)
    # Intercept and cut-offs are only told apart by the prior; their differences are not.
    assert fit[0, 1, 5:] - fit[0, 1, 4] == pytest.approx([-0.4, 0.6], abs=0.12)
    models = M.posterior(design, fit[0], [1, 2], 1, prior_var=100.0, cutoff_sd=100.0, draws=4000).orderBy("minute").collect()
    assert [len(m.beta) for m in models] == [4, 5]
    draws = np.array(models[1].draws)
    assert draws.std(0) == pytest.approx([*models[1].sd, models[1].sd_delta1, models[1].sd_delta2], rel=0.1)
    # The free shift of intercept and cut-offs shows in their deviations, not in those of their differences.
    assert models[1].sd_delta1 > 1 and (draws[:, -1] - draws[:, -2]).std() < 0.1


def test_stopped_fit_goes_on_with_missing_minutes(spark, monkeypatch):
    rows = _probit_rows(spark, 60, 4)
    work = new_run_dir(spark, "test-models")
    monkeypatch.setattr(M, "MINUTES", 2)
    fit, asked = M.fit_ordered_probit, []
    monkeypatch.setattr(M, "fit_ordered_probit", lambda design, folds, series, ks: asked.append(ks) or fit(design, folds, series, ks, minutes=4))
    first = {r.minute: r.beta for r in M.stored_models(spark, rows, 1, work, group=1).collect()}
    monkeypatch.setattr(M, "MINUTES", 4)
    models = M.stored_models(spark, rows, 1, work, group=2).collect()
    assert asked == [[1], [2], [3, 4]]
    assert sorted(m.minute for m in models) == [1, 2, 3, 4]
    assert all(m.beta == first[m.minute] for m in models if m.minute in first)


def test_holdout_role_depends_on_id_only(spark):
    a = spark.range(0, 20000).withColumnRenamed("id", "game_id")
    roles = sp.holdout_split(a)
    share = roles.filter(F.col("role") == "test").count() / 20000
    assert 0.08 < share < 0.12
    again = sp.holdout_split(a.repartition(7).union(spark.range(50000, 50010).withColumnRenamed("id", "game_id")))
    assert roles.exceptAll(again.filter(F.col("game_id") < 20000)).isEmpty()


def test_curvature_holds_a_bounded_number_of_games():
    """Five batches of 3 games, one of them empty: no block grows past the batch that fills it, and no game is lost."""
    batches = [pd.DataFrame({"x": [np.full(2, float(b))] * n, "y": [0] * n, "w": [np.ones(1)] * n}) for b, n in enumerate([3, 3, 0, 3, 3])]
    blocks = [[len(x) for x, _, _ in block] for block in M._blocks(iter(batches), 5)]
    assert blocks == [[3, 3], [3, 3]]


def test_a_game_is_stored_once_for_all_folds_it_trains(spark, monkeypatch):
    stored = []

    def fit(design, folds, series, ks, tol):
        stored.extend(tuple(r.w) for r in design.collect())
        return np.zeros((folds, len(ks), series * M.MINUTES + 5))

    monkeypatch.setattr(M, "fit_ordered_probit", fit)
    rows = spark.createDataFrame([(["a"], 0, [1.0]), (["b"], 1, [1.0]), ([], -1, [1.0]), (["a", "b"], 1, [1.0])], "tests array<string>, y int, x array<double>")
    M._fold_fit(spark, rows, lambda fold: ~F.array_contains("tests", fold), ["a", "b"], 1, new_run_dir(spark, "test-folds"))
    assert sorted(stored) == [(0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
