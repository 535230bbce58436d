"""Refreshing a stored feature table equals rebuilding it at once, and rewrites no more than it must."""

import os

from pyspark.sql import functions as F

from touchline.plans import features as pf
from touchline.plans.feature_store import FeatureStore, incremental_feature_refresh


def _comparable(df):
    return df.select("game_id", F.array_sort(F.map_entries("counts")).alias("c"), "home_team_strength", "away_team_strength", "intercept", "Outcome")


def _same(a, b):
    a, b = _comparable(a), _comparable(b)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_incremental_refresh_equals_full_build(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert _same(incremental_feature_refresh(spark, data_dir), pf.feature_matrix(spark, data_dir))


def test_corrected_sheets_replace_rows_and_spare_other_buckets(spark, data_root, tmp_path):
    matches, ratings = pf.league_inputs(spark, f"{data_root}/sf0.001")
    matches = matches.persist()
    store = FeatureStore(spark, str(tmp_path / "store"), buckets=8)
    store.create(matches, ratings)
    before = store.folders()
    files = {f: os.listdir(f) for f in before.values()}
    assert store.refresh(matches, ratings) == 0 and store.folders() == before
    # One sheet is corrected (a made-up score), and one loses its only event cells.
    a, b = [r.game_id for r in store.read().orderBy("game_id").limit(2).collect()]
    corrected = matches.withColumn("home_team_goal", F.when(F.col("id") == a, 99).otherwise(F.col("home_team_goal")))
    corrected = corrected.withColumn("away_team_goal", F.when(F.col("id") == a, 0).otherwise(F.col("away_team_goal")))
    for cell in ("goal", "shoton", "shotoff", "foulcommit", "card", "cross", "corner", "possession"):
        corrected = corrected.withColumn(cell, F.when(F.col("id") != b, F.col(cell)))
    assert store.refresh(corrected, ratings) in (1, 2)
    after = store.folders()
    assert sum(after[k] != before[k] for k in before) in (1, 2) and after.keys() == before.keys()
    assert {f: os.listdir(f) for f in before.values()} == files
    rows = {r.game_id: r.Outcome for r in store.read().collect()}
    assert rows[a] == 1 and b not in rows
    assert _same(store.read(), pf.features_of(corrected, ratings)[0])


def test_pad_counts_adds_new_type_with_zeros(spark):
    df = spark.createDataFrame([(1, {f"{s}_goal_cum_{m}": 1 for s in ("Home", "Away") for m in range(1, 91)})], "game_id long, counts map<string,bigint>")
    padded = pf.pad_counts(df, ["card", "goal"]).first().counts
    assert len(padded) == 360 and padded["Home_card_cum_5"] == 0 and padded["Away_goal_cum_90"] == 1
