"""Ordered-probit scoring and the per-minute forecast metrics.

Scores are column expressions (no UDF): a linear score m and a deviation s give
P(loss) = Phi((d1 - m) / s), P(win) = 1 - Phi((d2 - m) / s) and P(draw) the rest; the class is m
against the cut-offs, a score equal to the upper cut-off being a draw.  Metrics are one
aggregation per minute over the prediction rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.probability import normal_cdf

CLASSES = [-1, 0, 1]  # loss, draw, win of the home side


def class_probabilities(m: Column, d1: Column, d2: Column, s: Column | None = None) -> list[Column]:
    s = F.lit(1.0) if s is None else s
    loss = normal_cdf((d1 - m) / s)
    win = F.lit(1.0) - normal_cdf((d2 - m) / s)
    draw = F.lit(1.0) - loss - win
    return [loss.alias("prob_loss"), draw.alias("prob_draw"), win.alias("prob_win")]


def predicted_class(m: Column, d1: Column, d2: Column) -> Column:
    return F.when(m < d1, F.lit(-1)).when(m > d2, F.lit(1)).otherwise(F.lit(0)).cast("int")


def goal_counts(counts: Column) -> Column:
    """The entries of a count map that hold goals: one in eight, so that rows per minute stay small."""
    return F.map_filter(counts, lambda name, _: name.contains("_goal_cum_"))


def stand_in_predictions(features: DataFrame, minutes: int = 90, goal_weight: float = 0.5, strength_weight: float = 0.3,
                         d1: float = -0.35, d2: float = 0.35) -> DataFrame:
    """Fixed stand-in model on per-match feature rows: goal difference so far and strength difference."""
    per_minute = features.withColumn("counts", goal_counts(F.col("counts"))).select(
        "game_id", "Outcome", "counts", "home_team_strength", "away_team_strength",
        F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("minute"),
    )
    k = F.col("minute").cast("string")
    home = F.coalesce(F.col("counts")[F.concat(F.lit("Home_goal_cum_"), k)], F.lit(0))
    away = F.coalesce(F.col("counts")[F.concat(F.lit("Away_goal_cum_"), k)], F.lit(0))
    m = F.lit(goal_weight) * (home - away) + F.lit(strength_weight) * (F.col("home_team_strength") - F.col("away_team_strength"))
    scored = per_minute.select("game_id", F.col("minute").cast("int"), F.col("Outcome").alias("true_outcome"), m.alias("m"))
    return scored.select(
        "game_id", "minute", F.col("true_outcome").cast("int"),
        predicted_class(F.col("m"), F.lit(d1), F.lit(d2)).alias("predicted_outcome"),
        *class_probabilities(F.col("m"), F.lit(d1), F.lit(d2)),
    )


def confusion_rates(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per minute (and ``keys``) and class, one against the rest: tp, fp, fn, tn, sensitivity, specificity."""
    keys = (keys or []) + ["minute"]
    p, t = F.col("predicted_outcome"), F.col("true_outcome")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(CLASSES):
        aggs += [F.count_if((p == c) & (t == c)).alias(f"tp{i}"), F.count_if(p == c).alias(f"pp{i}"), F.count_if(t == c).alias(f"tt{i}")]
    per_minute = preds.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("outcome"), F.col(f"tp{i}").alias("tp"), (F.col(f"pp{i}") - F.col(f"tp{i}")).alias("fp"),
            (F.col(f"tt{i}") - F.col(f"tp{i}")).alias("fn"),
            (F.col("n") - F.col(f"pp{i}") - F.col(f"tt{i}") + F.col(f"tp{i}")).alias("tn"),
        )
        for i, c in enumerate(CLASSES)
    ])
    out = per_minute.select(*keys, F.inline(rows))
    return out.select(
        *keys, F.col("outcome").cast("int"), *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        F.try_divide(F.col("tn").cast("double"), F.col("fp") + F.col("tn")).alias("specificity"),
    )


def f1_scores(rates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The paper's F1 (harmonic mean of sensitivity and specificity) and the precision-recall F1."""
    keys = (keys or []) + ["minute", "outcome"]
    se, sp = F.col("sensitivity"), F.col("specificity")
    paper = F.try_divide(F.lit(2.0) * se * sp, se + sp)
    usual = F.try_divide(F.lit(2.0) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn"))
    return rates.select(*keys, F.when(se.isNotNull() & sp.isNotNull(), paper).alias("f1_paper"), usual.cast("double").alias("f1_usual"))


def _class_error(prob: str, cls: int) -> Column:
    hit = F.when(F.col("true_outcome") == cls, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.pow(F.col(prob) - hit, 2)


def squared_error() -> Column:
    return _class_error("prob_loss", -1) + _class_error("prob_draw", 0) + _class_error("prob_win", 1)


def brier(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Mean over rows of the squared error summed over the three classes (0..2), per ``keys``."""
    return preds.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.avg(squared_error()).alias("brier"))


def calibration(preds: DataFrame, bands: int = 10) -> DataFrame:
    """Per minute, class and probability band: forecasts, their mean probability and how often the class came true.

    Every prediction row holds one forecast per class. Bands are equally wide; a probability of 1 is in the last.
    """
    forecasts = F.array(*[
        F.struct(F.lit(c).alias("outcome"), F.col(p).alias("p"), (F.col("true_outcome") == c).alias("hit"))
        for c, p in zip(CLASSES, ("prob_loss", "prob_draw", "prob_win"))
    ])
    band = F.least(F.greatest(F.floor(F.col("p") * bands), F.lit(0)), F.lit(bands - 1)).cast("int")
    return preds.select("minute", F.inline(forecasts)).groupBy("minute", "outcome", band.alias("band")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("p").alias("mean_predicted"), (F.count_if("hit") / F.count(F.lit(1))).alias("observed_frequency")
    )


def evaluate(preds: DataFrame) -> DataFrame:
    """Per minute and class: sensitivity, specificity, both F1 scores and the minute's Brier score."""
    rates = confusion_rates(preds)
    f1 = f1_scores(rates)
    b = brier(preds, ["minute"]).select("minute", "brier")
    return (
        rates.select("minute", "outcome", "sensitivity", "specificity")
        .join(f1, ["minute", "outcome"])
        .join(b, "minute")
        .select("minute", "outcome", "sensitivity", "specificity", "f1_paper", "f1_usual", "brier")
    )
