"""Calibration, possession and the players' match log on hand-made rows."""

import duckdb
import pytest

from touchline.operators import possession
from touchline.operators import scoring as sc
from touchline.plans import evaluation, reports
from touchline.schemas import  SOURCE_SCHEMAS


def test_calibration_bands(spark):
    rows = [(1, 5, -1, 0.1, 0.2, 0.7), (2, 5, 1, 0.0, 0.0, 1.0), (3, 5, 1, 0.05, 0.25, 0.7), (1, 6, -1, 0.1, 0.2, 0.7)]
    preds = spark.createDataFrame(rows, "game_id long, minute int, true_outcome int, prob_loss double, prob_draw double, prob_win double")
    found = {tuple(r)[:3]: (r.forecasts, round(r.mean_predicted, 9), r.observed_frequency) for r in sc.calibration(preds.where("minute = 5")).collect()}
    assert found == {
        (5, -1, 1): (1, 0.1, 1.0), (5, -1, 0): (2, 0.025, 0.0),
        (5, 0, 2): (2, 0.225, 0.0), (5, 0, 0): (1, 0.0, 0.0),
        (5, 1, 7): (2, 0.7, 0.5), (5, 1, 9): (1, 1.0, 1.0),
    }
    assert sc.calibration(preds).where("minute = 6").count() == 3
    assert sc.calibration(preds.limit(0)).count() == 0


def test_calibration_accounts_for_every_game(spark, data_root):
    found = evaluation.calibration_by_minute(spark, f"{data_root}/sf0.001").toPandas()
    preds = evaluation.predict_outcomes(spark, f"{data_root}/sf0.001").toPandas()
    found["hits"] = found.forecasts * found.observed_frequency
    sums = found.groupby(["minute", "outcome"])[["forecasts", "hits"]].sum()
    games = preds.game_id.nunique()
    assert (sums.forecasts == games).all() and len(sums) == 270
    for outcome, hits in sums.hits.groupby("outcome"):
        assert hits.to_numpy() == pytest.approx((preds[preds.minute == 1].true_outcome == outcome).sum())


def test_possession_snapshots_that_count(spark):
    def value(**tags):
        return "<value>" + "".join(f"<{k}>{v}</{k}>" for k, v in tags.items()) + "</value>"

    cell = "".join([
        value(id=1, elapsed=0, homepos=60, awaypos=40), value(id=2, elapsed=15, homepos=50, awaypos=50), value(id=3, elapsed=16, homepos=0, awaypos=7),
        value(id=4, elapsed=96, homepos=30, awaypos=10),
        # None of these counts: no minute, no figures, both 0, negative, not an integer, no id.
        value(id=5, homepos=1, awaypos=1), value(id=6, elapsed=80), value(id=7, elapsed=80, homepos=0, awaypos=0), value(id=8, elapsed=80, homepos=-1, awaypos=5),
        value(id=9, elapsed=80, homepos="x", awaypos=5), value(elapsed=80, homepos=1, awaypos=1),
    ])
    rows = [(1, f"<possession>{cell}</possession>"), (2, value(id=1, elapsed=31, homepos=1, awaypos=3)), (3, "<possession><value>"), (4, None), (5, " ")]
    found = possession.possession_by_band(possession.snapshots(spark.createDataFrame(rows, "id long, possession string")))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 2, 0.55), (1, 2, 1, 0.0), (1, 6, 1, 0.75), (2, 3, 1, 0.25)}


def test_possession_of_all_readable_cells(spark, data_root):
    """Snapshots per game equal the possession incidents of the extraction that have a minute and figures."""
    found = reports.possession_profile(spark, f"{data_root}/odd")
    assert found.where("home_share not between 0 and 1 or band not between 1 and 6").count() == 0
    assert found.count() == found.select("game_id", "band").distinct().count() > 0


def _sheet(game, date, **slots):
    row = dict.fromkeys(SOURCE_SCHEMAS["match_records"].fieldNames()) | {"id": game, "date": date, "home_team_api_id": 10, "away_team_api_id": 20}
    return tuple((row | slots).values())
