"""Which covariates earn their place in the minute models.

All variants of the models read one wide design row per game: the running counts, the static covariates, and every
added or replaced covariate with a column of its own for each minute where it changes. A variant is a choice of these
columns, so one pass over the games moves the models of all variants.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import probit as pb
from touchline.operators import scoring as sc
from touchline.plans import covariates
from touchline.plans import models as M
from touchline.schemas import MINUTES, SIDES
from touchline.session import ship_package
from touchline.sources.tables import DEFAULT_LEAGUE

BASE = "base"
FORM = ["home_form", "away_form"]
FORECASTS = "variant string, minute int, true_outcome int, prob_loss double, prob_draw double, prob_win double"


def further_covariates(games: DataFrame, form: DataFrame, strength: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """``games`` with ``more``: form of both sides, then both adjusted strengths minute by minute.

    ``games`` has ``game_id`` and ``role``. Missing values take the mean, and all are scaled to deviation 1, with the
    statistics of the training games; a covariate without any training value is 0.
    """
    by_minute = F.array_sort(F.collect_list(F.struct("minute", "home_team_strength", "away_team_strength")))
    adjusted = strength.groupBy("game_id").agg(F.flatten(F.transform(by_minute, lambda r: F.array(r["home_team_strength"], r["away_team_strength"]))).alias("adjusted"))
    unknown = F.array_repeat(F.lit(None).cast("double"), 2 * minutes)
    raw = games.join(form, "game_id", "left").join(adjusted, "game_id", "left").withColumn(
        "more", F.concat(F.array(*(F.col(c).cast("double") for c in FORM)), F.coalesce("adjusted", unknown))
    ).drop("adjusted", *FORM).persist()
    stats = raw.where("role = 'train'").select(F.posexplode("more").alias("at", "v")).groupBy("at").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd")).orderBy("at").collect()
    if not stats:
        return raw.limit(0)
    mean, scale = F.lit([r["mean"] or 0.0 for r in stats]), F.lit([r["sd"] or 1.0 for r in stats])
    return raw.withColumn("more", F.transform("more", lambda v, i: F.coalesce((v - F.get(mean, i)) / F.get(scale, i), F.lit(0.0))))


def variants_of(names: list[str], types: list[str], minutes: int = MINUTES) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per variant the columns of its running counts, and those of its other covariates at every minute.

    ``names`` are those of the design vector: counts by minute, both strengths and the intercept. The columns of
    :func:`further_covariates` follow it.
    """
    counts, end = np.arange(len(names) - 3), len(names)
    home, away, intercept = end - 3, end - 2, end - 1
    fixed = lambda *columns: np.tile(columns, (minutes, 1))
    adjusted = end + len(FORM) + np.arange(2 * minutes).reshape(minutes, 2)
    found = {
        BASE: (counts, fixed(home, away, intercept)),
        "no_strength": (counts, fixed(intercept)),
        "with_form": (counts, fixed(home, away, intercept, end, end + 1)),
        "card_adjusted": (counts, np.concatenate([adjusted, fixed(intercept)], axis=1)),
    }
    for t in types:
        dropped = tuple(f"{side}_{t}_cum_" for side in SIDES)
        found[f"no_{t}"] = (np.array([i for i in counts if not names[i].startswith(dropped)], dtype=int), fixed(home, away, intercept))
    return found


def fit_variants(design: DataFrame, variants: dict[str, tuple[np.ndarray, np.ndarray]], minutes: int = MINUTES, tol: float = 1e-6) -> dict[str, np.ndarray]:
    """Posterior modes of every variant's minute models over ``design`` (x, y, w), in the layout of :func:`pb.variant_scores`."""
    chosen, ks = list(variants.values()), list(range(1, minutes + 1))
    shapes = [(len(counts) // minutes, statics.shape[1]) for counts, statics in chosen]
    # Strengths that change by minute start from the curvature of those at kick-off, so one matrix serves all variants.
    columns = sorted({int(c) for counts, statics in chosen for c in (*counts, *statics[0])})
    place = {c: i for i, c in enumerate(columns)}
    start = np.array([0.0] * len(columns) + [-0.5, 0.5])
    whole = M._summed(design, lambda x, y, w, t, c: pb.curvature(x[:, c], y, w[:, 0], t), start, columns)
    problems = []
    for (counts, statics), (series, s) in zip(chosen, shapes):
        own = [*(place[int(c)] for c in statics[0]), len(columns), len(columns) + 1, *(place[int(c)] for c in counts)]
        prior = pb.prior_precision(series, minutes, M.PRIOR_VAR, M.CUTOFF_SD, statics=s)
        first = np.zeros((minutes, len(own)))
        first[:, s : s + 2] = -0.5, 0.5
        used = np.arange(len(own)) < s + 2 + series * np.array(ks)[:, None]
        problems.append((first, used.astype(float), whole[np.ix_(own, own)] + np.roll(prior, s + 2, axis=(0, 1))))

    def evaluate(points):
        sums = M._summed(design, pb.variant_terms, chosen, points).reshape(len(chosen), minutes, -1)
        for theta, found, (series, s) in zip(points, sums, shapes):
            prior = np.roll(pb.prior_gradient(np.roll(theta, -s - 2, axis=1), ks, series, M.PRIOR_VAR, M.CUTOFF_SD, statics=s), s + 2, axis=1)
            values = 0.5 * (theta * prior).sum(1) - found[:, 0]
            yield np.where(theta[:, s] < theta[:, s + 1], values, np.inf), prior - found[:, 1 : theta.shape[1] + 1]

    return dict(zip(variants, pb.minimise_together(evaluate, problems, tol)))


def forecast_variants(games: DataFrame, variants: dict[str, tuple[np.ndarray, np.ndarray]], modes: dict[str, np.ndarray]) -> DataFrame:
    """Forecasts of all variants for ``games`` (x, y) at every minute, in one pass; only coefficients are sent to tasks."""
    ship_package(games.sparkSession)
    sent = games.sparkSession.sparkContext.broadcast((variants, modes))

    def run(batches):
        chosen, fitted = sent.value
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                x, y = np.stack(pdf["x"][at : at + 1000]), pdf["y"][at : at + 1000].to_numpy()
                for name, theta in fitted.items():
                    s = chosen[name][1].shape[1]
                    m = pb.variant_scores(x, *chosen[name], theta)[0]
                    loss, rest = pb.norm_cdf(theta[:, s] - m), pb.norm_cdf(theta[:, s + 1] - m)
                    minute = np.tile(np.arange(1, m.shape[1] + 1), len(x))
                    yield pd.DataFrame({"variant": name, "minute": minute, "true_outcome": np.repeat(y, m.shape[1]),
                                        "prob_loss": loss.ravel(), "prob_draw": (rest - loss).ravel(), "prob_win": 1.0 - rest.ravel()})

    return games.select("x", "y").mapInPandas(run, FORECASTS)


def covariate_study(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Brier score per minute of the minute models with covariates left out, added or replaced, and its change against all as they are.

    Every variant learns from the training games of the hold-out split and forecasts its test games; without games of
    both kinds the result is empty.
    """
    rows, names, series = M.league_design(spark, data_dir, league)
    types = sorted({n.split("_", 1)[1].rsplit("_cum_", 1)[0] for n in names[:series]} if series else ())
    more = further_covariates(rows.select("game_id", "role"), covariates.team_form_by_minute(spark, data_dir), covariates.card_adjusted_strength(spark, data_dir, league))
    wide = M._stored_design(rows.join(more.select("game_id", "more"), "game_id").select("role", F.concat("x", "more").alias("x"), "y", F.array(F.lit(1.0)).alias("w")))
    if wide.select("role").distinct().count() < 2:
        return spark.createDataFrame([], "variant string, minute int, games long, brier double, brier_change double")
    variants = variants_of(names, types)
    modes = fit_variants(wide.where("role = 'train'"), variants)
    scores = sc.brier(forecast_variants(wide.where("role = 'test'"), variants, modes), ["variant", "minute"])
    base = F.max(F.when(F.col("variant") == BASE, F.col("brier"))).over(Window.partitionBy("minute"))
    return scores.select("variant", "minute", "games", "brier", (F.col("brier") - base).alias("brier_change"))
