"""Hand-derived cases for imputation, scaling, typing, the normal distribution function and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from touchline.functions.probability import normal_cdf, normal_cdf_py
from touchline.operators import cleaning as cl
from touchline.operators import scoring as sc


@pytest.mark.parametrize("strategy,expected", [("mean", 4.0), ("median", 2.5), ("zero", 0.0), ("other", 0.0)])
def test_impute(spark, strategy, expected):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 10.0, None]], "game_id long, home_team_strength double")
    out = cl.impute(df, cl.impute_values(df, ["home_team_strength", "absent"], strategy))
    assert out.filter(F.col("home_team_strength").isNull()).count() == 0
    filled = [r[0] for r in out.select("home_team_strength").collect()]
    assert filled[-1] == pytest.approx(expected)


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "game_id long, home_team_strength double")
    for strategy in ("mean", "median"):
        out = cl.impute(df, cl.impute_values(df, ["home_team_strength"], strategy))
        assert out.filter(F.col("home_team_strength").isNull()).count() == 2


def test_exact_median_on_many_values(spark):
    values = [float((i * 7919) % 1000) for i in range(2001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = sorted(values)
    assert cl.exact_median(df, "x", accuracy=100) == (s[1000] + s[1000]) / 2
    df2 = spark.createDataFrame([(v,) for v in values[:2000]], "x double")
    s2 = sorted(values[:2000])
    assert cl.exact_median(df2, "x", accuracy=100) == (s2[999] + s2[1000]) / 2


def test_scale_drops_non_numbers_and_uses_population_deviation(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["1", "2", "3", "4", "x", None])], "game_id long, home_team_strength string")
    scaled, scaler = cl.scale_features(df, ["home_team_strength", "absent"])
    got = sorted(r[0] for r in scaled.select("home_team_strength").collect())
    assert got == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert [r["column_name"] for r in scaler.collect()] == ["home_team_strength"]


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "game_id long, home_team_strength double")
    scaled, scaler = cl.scale_features(df, ["home_team_strength"])
    assert [r[0] for r in scaled.select("home_team_strength").collect()] == [0.0, 0.0]
    assert scaler.first()["scale"] == 1.0


def test_no_row_left_gives_no_scaler(spark):
    df = spark.createDataFrame([(1, None)], "game_id long, home_team_strength double")
    scaled, scaler = cl.scale_features(df, ["home_team_strength"])
    assert scaler is None and scaled.count() == 0


def test_normal_cdf_matches_erfc(spark):
    xs = [x / 4.0 for x in range(-160, 161)] + [-37.5, 37.5, 7.0710678, -7.0710679]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf(F.col("x"))).collect()]
    for x, p in zip(xs, got):
        exact = 0.5 * math.erfc(-x / math.sqrt(2.0))
        assert abs(p - exact) < 1e-14
        assert abs(normal_cdf_py(x) - exact) < 1e-14


def _preds(spark, rows):
    return spark.createDataFrame(rows, "game_id long, minute int, true_outcome int, predicted_outcome int, prob_loss double, prob_draw double, prob_win double")


def test_probabilities_and_brier(spark):
    df = spark.createDataFrame([(0.0,)], "m double")
    p = df.select(*sc.class_probabilities(F.col("m"), F.lit(-1.0), F.lit(1.0))).first()
    assert (p.prob_loss, p.prob_draw, p.prob_win) == pytest.approx((0.158655, 0.682689, 0.158655), abs=1e-6)
    preds = _preds(spark, [(1, 1, 0, 0, p.prob_loss, p.prob_draw, p.prob_win)])
    assert sc.brier(preds, ["minute"]).first()["brier"] == pytest.approx(0.151029, abs=1e-6)


def test_upper_cut_off_is_a_draw(spark):
    df = spark.createDataFrame([(0.35,), (0.36,), (-0.36,)], "m double")
    got = [r[0] for r in df.select(sc.predicted_class(F.col("m"), F.lit(-0.35), F.lit(0.35))).collect()]
    assert got == [0, 1, -1]


def test_confusion_and_f1(spark):
    rows = [(1, 1, 1, 1, 0.1, 0.1, 0.8), (2, 1, 1, 0, 0.1, 0.8, 0.1), (3, 1, 0, 0, 0.1, 0.8, 0.1), (4, 1, -1, 1, 0.1, 0.1, 0.8)]
    rates = {r.outcome: r for r in sc.confusion_rates(_preds(spark, rows)).collect()}
    win = rates[1]
    assert (win.tp, win.fp, win.fn, win.tn) == (1, 1, 1, 1)
    assert all(r.tp + r.fp + r.fn + r.tn == 4 for r in rates.values())
    assert rates[-1].sensitivity == 0.0 and rates[0].sensitivity == 1.0
    f1 = {r.outcome: r for r in sc.f1_scores(sc.confusion_rates(_preds(spark, rows))).collect()}
    assert f1[1].f1_paper == pytest.approx(0.5) and f1[1].f1_usual == pytest.approx(0.5)
    rates_df = spark.createDataFrame([(1, 1, 0, 0, 0, 0, 0.781, 0.918)], "minute int, outcome int, tp long, fp long, fn long, tn long, sensitivity double, specificity double")
    paper = sc.f1_scores(rates_df).first()
    assert paper.f1_paper == pytest.approx(0.843976, abs=1e-6) and paper.f1_usual is None


def test_enforce_types_marks_outcome_nominal(spark):
    df = spark.createDataFrame([(1, {"Home_goal_cum_1": 1}, 0.5, -0.5, 1, 1)], "game_id long, counts map<string,bigint>, home_team_strength double, away_team_strength double, intercept long, Outcome int")
    out = cl.enforce_types(df)
    assert out.schema["Outcome"].metadata["ml_attr"]["vals"] == ["-1", "0", "1"]
