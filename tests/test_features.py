"""Hand-derived cases for cleaning, running counts, point-in-time strength and feature assembly."""

import pytest
from pyspark.sql import functions as F

from touchline.operators import features as ft
from touchline.operators import incidents as inc
from touchline.operators import scoring as sc
from touchline.operators import strength as st
from touchline.operators import timeline as tl
from touchline.plans import features as feature_plans
from touchline.schemas import EVENT_KEYS, PLAYER_SLOTS

INCIDENT_COLUMNS = "game_id long, id long, type string, subtype1 string, team long, elapsed long"
# (game, type, subtype1, team, elapsed) as in the worked example; ids are row numbers.
EVENTS = [
    (1, "goal", "n", 10, 0), (1, "goal", "o", 20, 45), (1, "goal", None, 20, 93), (1, "goal", "x", 10, 50),
    (1, "card", "y", 20, 30), (1, "card", "r", 10, 60), (1, "card", None, 10, 61), (1, "special", None, 10, 5),
    (1, "corner", None, 99, 10), (9, "goal", "n", 10, 10), (3, "shoton", None, 30, 15),
]


def _matches(spark):
    slots = {c: None for c in PLAYER_SLOTS}
    rows = []
    for mid, date, home, away, hg, ag, filled in [
        (1, "2010-01-10 00:00:00", 10, 20, 2, 1, {"home_player_1": 100, "home_player_2": 101, "home_player_3": 102, "away_player_1": 200}),
        (2, "2010-01-17 00:00:00", 20, 10, 0, 0, {"home_player_1": 200, "away_player_1": 102}),
        (3, "bad", 10, 30, None, None, {"home_player_1": 100}),
    ]:
        s = dict(slots, **filled)
        rows.append((mid, date, home, away, hg, ag, *[s[c] for c in PLAYER_SLOTS]))
    schema = "id long, date string, home_team_api_id long, away_team_api_id long, home_team_goal long, away_team_goal long, " + ", ".join(f"{c} long" for c in PLAYER_SLOTS)
    return spark.createDataFrame(rows, schema)


def _incidents(spark):
    return spark.createDataFrame([(g, i, t, s, tm, e) for i, (g, t, s, tm, e) in enumerate(EVENTS)], INCIDENT_COLUMNS)


def _ratings(spark):
    rows = [(100, "2009-01-01 00:00:00", 70.0), (100, "2009-12-01 00:00:00", 80.0), (100, "2010-01-10 00:00:00", 99.0),
            (101, "2009-06-01 00:00:00", 60.0), (101, "2009-12-31 00:00:00", None), (102, "2011-01-01 00:00:00", 90.0),
            (200, "2009-01-01 00:00:00", 75.0), (200, "bad", 10.0)]
    return spark.createDataFrame(rows, "player_api_id long, date string, overall_rating double")


def test_clean_incidents_rules(spark):
    got = sorted(tuple(r) for r in inc.clean_incidents(_incidents(spark), _matches(spark)).collect())
    assert got == sorted([
        (1, "goal", 10, 1), (1, "goal", 10, 45), (1, "goal", 20, 90), (1, "card_y", 20, 30), (1, "card", 10, 60),
        (1, "corner", 99, 10), (9, "goal", 10, 10), (3, "shoton", 30, 15),
    ])


def test_missing_columns_are_refused(spark):
    with pytest.raises(ValueError):
        inc.clean_incidents(_incidents(spark).drop("subtype1"), _matches(spark))
    with pytest.raises(ValueError):
        st.lineup_slots(_matches(spark).drop("date"))


def test_null_minute_is_left_out(spark):
    rows = spark.createDataFrame([(1, 1, "goal", "n", 10, None)], INCIDENT_COLUMNS)
    assert inc.clean_incidents(rows, _matches(spark)).count() == 0
    assert inc.null_minute_rows(rows).count() == 1


def _tagged(spark):
    return inc.tagged_incidents(_incidents(spark), _matches(spark))


def test_running_counts_grid(spark):
    tagged = _tagged(spark)
    types = tl.observed_types(tagged)
    assert types == ["card", "card_y", "goal", "shoton"]
    long = tl.running_counts(tagged, types)
    assert long.count() == 2 * 4 * 2 * 90
    c = {(r.game_id, r.type, r.Team_HA, r.elapsed): r.cumulative_count for r in long.collect()}
    assert c[(1, "goal", "Home", 44)] == 1 and c[(1, "goal", "Home", 45)] == 2
    assert c[(1, "goal", "Away", 89)] == 0 and c[(1, "goal", "Away", 90)] == 1
    assert c[(3, "shoton", "Away", 15)] == 1 and c[(3, "shoton", "Away", 14)] == 0
    assert sum(v for (g, *_), v in c.items() if g == 1) == 229
    assert sum(v for (g, *_), v in c.items() if g == 3) == 76


def test_running_counts_laws(spark, data_root):
    from touchline.plans.timeline import league_tagged

    tagged = league_tagged(spark, f"{data_root}/odd")
    long = tl.running_counts(tagged)
    totals = {(r.game_id, r.type, r.Team_HA): r["count"] for r in tagged.groupBy("game_id", "type", "Team_HA").count().collect()}
    rows = long.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.game_id, r.type, r.Team_HA), []).append((r.elapsed, r.cumulative_count))
    for key, series in by_key.items():
        series.sort()
        assert [m for m, _ in series] == list(range(1, 91))
        values = [v for _, v in series]
        assert values == sorted(values)
        assert values[-1] == totals.get(key, 0)


def test_strength_and_assembly(spark):
    matches, ratings = _matches(spark), _ratings(spark)
    slots = st.asof_latest_rating(matches, ratings)
    brute = st.asof_latest_rating_by_join(matches, ratings)
    assert sorted(map(tuple, slots.collect())) == sorted(map(tuple, brute.collect()))
    strength = sorted(tuple(r) for r in st.team_strength(slots).collect())
    assert strength == [(1, 70.0, 75.0), (2, 75.0, None)]
    tagged = _tagged(spark)
    wide = tl.wide_counts(tl.game_grids(tagged, tl.observed_types(tagged)))
    fm = {r.game_id: r for r in ft.assemble(wide, st.team_strength(slots), matches).collect()}
    assert sorted(fm) == [1, 3]
    assert len(fm[1].counts) == 720 and fm[1].counts["Home_goal_cum_45"] == 2
    assert (fm[1].Outcome, fm[3].Outcome, fm[1].intercept) == (1, -1, 1)
    assert fm[3].home_team_strength is None
    names = tl.count_names(["card", "card_y", "goal", "shoton"])
    assert names[:5] == ["Away_card_cum_1", "Away_card_y_cum_1", "Away_goal_cum_1", "Away_shoton_cum_1", "Home_card_cum_1"]


def test_rating_ties_pick_the_highest(spark):
    matches = _matches(spark).filter(F.col("id") == 1)
    ratings = spark.createDataFrame([(200, "2009-01-01 00:00:00", 75.0), (200, "2009-01-01 00:00:00", 77.0)], "player_api_id long, date string, overall_rating double")
    got = st.asof_latest_rating(matches, ratings).collect()
    assert [r.overall_rating for r in got] == [77.0]


def test_features_at_minute_prefix(spark):
    tagged = _tagged(spark)
    wide = tl.wide_counts(tl.game_grids(tagged, tl.observed_types(tagged)))
    fm = ft.assemble(wide, st.team_strength(st.asof_latest_rating(_matches(spark), _ratings(spark))), _matches(spark))
    rows = {(r.game_id, r.minute): r.features for r in ft.features_at_minute(fm).collect()}
    assert len(rows[(1, 1)]) == 8 + 3 and len(rows[(1, 90)]) == 720 + 3
    assert rows[(1, 90)][:8 * 45] == rows[(1, 45)][:8 * 45]
    assert rows[(1, 90)][-3:] == [70.0, 75.0, 1.0]


def test_running_totals_of_sparse_minutes(spark):
    """Entries at the first, a middle and the last minute; the pair without entries stays at 0."""
    sparse = spark.createDataFrame([(7, "goal", "Home", 90, 1), (7, "goal", "Home", 1, 2), (7, "goal", "Home", 45, 1), (7, "card", "Away", 3, 5)],
                                   "game_id long, type string, Team_HA string, elapsed int, n long")
    row = tl.grids_from_sparse(sparse, ["card", "goal"]).first()
    assert row.totals == [0] * 90 + [0] * 2 + [5] * 88 + [2] * 44 + [3] * 45 + [4] + [0] * 90


def test_features_at_minute_with_missing_minutes(spark):
    counts = {"Home_goal_cum_1": 1, "Home_goal_cum_3": 2, "Away_goal_cum_3": 4}
    table = spark.createDataFrame([(7, counts, 0.5, -0.5, 1, 0)], "game_id long, counts map<string,long>, home_team_strength double, away_team_strength double, intercept long, Outcome int")
    rows = {r.minute: r.features for r in ft.features_at_minute(table, 4).collect()}
    assert rows == {1: [1, 0.5, -0.5, 1], 2: [1, 0.5, -0.5, 1], 3: [1, 4, 2, 0.5, -0.5, 1], 4: [1, 4, 2, 0.5, -0.5, 1]}


def test_joined_rows_are_kept_without_maps(spark):
    """Statistics and the table read the same stored rows, which hold sparse counts and no map of 1,440 names."""
    table = feature_plans.features_of(_matches(spark), _ratings(spark), _incidents(spark))[0]
    kept = table._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation [")[1].split("]")[0]
    assert "entries" in kept and "counts" not in kept


def test_cells_are_not_parsed_again_by_readers_of_the_features(spark):
    """A join of the feature table with itself reads stored counts on both sides."""
    cell = "<goal><value><id>1</id><subtype>n</subtype><team>10</team><elapsed>5</elapsed></value></goal>"
    sheets = _matches(spark).select("*", *[F.lit(cell if k == "goal" else None).alias(k) for k in EVENT_KEYS])
    table = feature_plans.features_of(sheets, _ratings(spark), types=["goal"])[0]
    both = table.join(table.select("game_id", F.col("counts").alias("again")), "game_id")
    assert "from_xml" not in both._jdf.queryExecution().withCachedData().toString()


def test_forecasts_read_goal_counts_only(spark):
    kept = spark.range(1).select(sc.goal_counts(F.create_map(F.lit("Home_goal_cum_1"), F.lit(1), F.lit("Home_card_cum_1"), F.lit(2))).alias("c")).first().c
    assert kept == {"Home_goal_cum_1": 1}


def test_running_totals_are_computed_once(spark):
    tagged = spark.createDataFrame([(1, "goal", 10, "Home"), (2, "foul", 95, "Away")], "game_id long, type string, elapsed int, Team_HA string")
    plan = tl.long_counts(tl.game_grids(tagged, ["foul", "goal"]))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("aggregate(" in line for line in plan.splitlines()) == 1


def test_one_minute_of_the_grid(spark):
    rows = [(1, "goal", 10, "Home"), (1, "goal", 90, "Home"), (1, "foul", 89, "Away"), (2, "foul", 1, "Away")]
    grids = tl.game_grids(spark.createDataFrame(rows, "game_id long, type string, elapsed int, Team_HA string"), ["foul", "goal"])
    for minute in (1, 89, 90):
        found = tl.long_counts(grids, minute=minute)
        every = tl.long_counts(grids).filter(F.col("elapsed") == minute)
        assert found.dtypes == every.dtypes and sorted(found.collect()) == sorted(every.collect()) and found.count() == 8
