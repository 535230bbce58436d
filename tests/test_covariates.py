"""Form and card-adjusted strength on hand-made matches."""

import pytest

from touchline.operators import covariates as cv
from touchline.plans import covariates
from touchline.plans.strength import team_strength

MATCH = "id long, date string, home_team_api_id long, away_team_api_id long, home_team_goal long, away_team_goal long"


def test_form_counts_the_latest_earlier_matches(spark):
    day = "2010-01-{:02d} 00:00:00".format
    rows = [
        (1, day(1), 10, 20, 1, 0), (2, day(2), 20, 10, 2, 2), (3, day(3), 10, 30, 0, 1),
        (4, day(4), 10, 20, None, 1), (5, day(4), 10, 10, 3, 3), (6, "01/02/2010", 10, 20, 5, 0),  # none of these counts
        (7, day(5), 10, 30, 4, 0), (8, day(5), 30, 10, 0, 2),  # the same date: neither counts for the other
        (9, day(6), 20, 10, 0, 1), (10, day(7), 10, 40, None, None),
    ]
    found = {r.game_id: (r.home_form, r.away_form) for r in cv.team_form(spark.createDataFrame(rows, MATCH)).collect()}
    assert found == {
        1: (None, None), 2: (0, 3), 3: (4, None), 4: (4, 1), 5: (4, 4), 7: (4, 3), 8: (3, 4), 9: (1, 10),
        10: (10, None),  # matches 2, 3, 7, 8 and 9; match 1 is the sixth
    }
    assert {r.game_id: r.home_form for r in cv.team_form(spark.createDataFrame(rows, MATCH), latest=1).collect()}[9] == 1


def test_dismissed_players_count_no_longer(spark):
    matches = spark.createDataFrame([(1, 10, 20), (2, 10, 20)], "id long, home_team_api_id long, away_team_api_id long")
    slots = [(1, "home_player_1", 101, 60.0), (1, "home_player_2", 102, 80.0), (1, "away_player_1", 201, 70.0), (2, "home_player_1", 101, 60.0)]
    cards = [
        (1, 1, "card", "r", 102, 10, 30), (1, 2, "card", "y2", 102, 10, 50), (1, 3, "card", "y", 101, 10, 5),  # off from minute 30; a yellow card
        (1, 4, "card", "r", 101, 20, 5), (1, 5, "card", "r", None, 10, 5), (1, 6, "card", None, 101, 10, 5), (1, 7, "card", "r", 201, 20, 95),
        (1, 8, "card", "r", 999, 10, 2), (2, 9, "card", "r", 101, 99, 2),  # players and teams that are not in the match
    ]
    incidents = spark.createDataFrame(cards, "game_id long, id long, type string, subtype1 string, player1 long, team long, elapsed long")
    ratings = spark.createDataFrame(slots, "game_id long, player_slot string, player_api_id long, overall_rating double")
    found = {(r.game_id, r.minute): (r.home_team_strength, r.away_team_strength) for r in cv.adjusted_strength(ratings, cv.dismissals(incidents, matches)).collect()}
    assert len(found) == 180
    assert [found[1, k] for k in (1, 29, 30, 89, 90)] == [(70.0, 70.0), (70.0, 70.0), (30.0, 70.0), (30.0, 70.0), (30.0, 0.0)]
    assert found[2, 1] == found[2, 90] == (60.0, None)


def test_adjusted_strength_starts_at_team_strength_and_never_rises(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = covariates.card_adjusted_strength(spark, data_dir).toPandas().sort_values(["game_id", "minute"])
    static = team_strength(spark, data_dir).toPandas().set_index("game_id")
    assert len(found) == 90 * len(static)
    for side in ("home_team_strength", "away_team_strength"):
        by_game = found.groupby("game_id")[side]
        assert (by_game.diff().fillna(0) <= 1e-9).all()
        assert by_game.max().fillna(-1).to_numpy() == pytest.approx(static[side].sort_index().fillna(-1).to_numpy(), rel=0.2)
        assert (by_game.max().fillna(-1) <= static[side].sort_index().fillna(-1) + 1e-9).all()
