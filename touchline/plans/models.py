"""Per-minute forecast models: fitting, stored models, forecasts, baselines and evaluations.

Models are fitted to their posterior mode: every pass over the design rows returns the gradients of
all minute models (and, for cross-validation, all folds), added up by Spark, and each model takes its
own quasi-Newton step on the driver until it has converged. The curvature at the mode, summed and
inverted inside tasks, gives posterior deviations and draws (a Laplace approximation). Only
parameters, whose size is fixed by the model and not by the data, reach the driver.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import cleaning as cl
from touchline.operators import features as ft
from touchline.operators import probit as pb
from touchline.operators import scoring as sc
from touchline.operators import splits as sp
from touchline.plans.evaluation import REPORT_MINUTES, write_predictions
from touchline.plans.features import _stored_types, league_inputs, features_of, model_input
from touchline.operators import timeline as tl
from touchline.schemas import MINUTES, SIDES
from touchline.session import new_run_dir, ship_package
from touchline.sources.tables import DEFAULT_LEAGUE, read_matches

log = logging.getLogger(__name__)

STATICS = ["home_team_strength", "away_team_strength", "intercept"]
# Prior scale on the unit-deviation probit scale: coefficient variance and cut-off deviation.
PRIOR_VAR = 0.1
CUTOFF_SD = 10.0
# Games in one part of the table that forests are grown on.
FOREST_GAMES = 5000
# Games whose design rows a task holds at once while it sums curvatures (about 12 kB each).
CURVATURE_GAMES = 10000


# ---------------------------------------------------------------- design rows

def design_rows(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(game_id, y, x)``: the full design vector (counts by minute then name, statics) per game."""
    counts = F.transform(ft.ordered_entries(F.col("counts")), lambda e: e["v"].cast("double"))
    statics = F.array(*[F.col(c).cast("double") for c in STATICS])
    return features.select(*(keep or []), "game_id", F.col("Outcome").cast("int").alias("y"), F.concat(counts, statics).alias("x"))


def design_names(types: list[str], minutes: int = MINUTES) -> list[str]:
    return tl.count_names(types, minutes) + STATICS


def minute_names(names: list[str], series: int, k: int) -> list[str]:
    return names[: series * k] + STATICS + ["delta1", "delta2"]


# ---------------------------------------------------------------- distributed fit

def _matrix(column: pa.ListArray) -> np.ndarray:
    """Equally long arrays of numbers as the rows of one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(design: DataFrame, terms, *state) -> np.ndarray:
    """The matrix ``terms(x, y, w, *state)`` summed over all design rows; Spark adds up row by row."""
    spark = design.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(state)

    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = terms(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False), _matrix(batch.column(2)), *sent.value)
                total = part if total is None else total + part
        if total is not None:
            ends = pa.array(np.arange(len(total) + 1) * total.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.ListArray.from_arrays(ends, total.ravel())], ["row", "v"])

    parts = design.select("x", "y", "w").mapInArrow(run, "row int, v array<double>")
    rows = parts.groupBy("row").agg(Summarizer.sum(array_to_vector("v")).alias("v")).collect()
    sent.destroy()
    if not rows:
        raise ValueError("no game to learn from")
    return np.stack([r["v"].toArray() for r in sorted(rows, key=lambda r: r["row"])])


def _statics_first(p: int) -> np.ndarray:
    """Order of the parameters in which every minute's own ones come first: statics, cut-offs, counts by minute."""
    return np.concatenate([np.arange(p - 3, p + 2), np.arange(p - 3)])


def fit_ordered_probit(design: DataFrame, folds: int, series: int, ks: list[int], minutes: int = MINUTES, prior_var: float = PRIOR_VAR,
                       cutoff_sd: float = CUTOFF_SD, rho: float = pb.RHO, tol: float = 1e-6) -> np.ndarray:
    """Posterior modes of the ordered-probit models of the minutes ``ks``, shaped (folds, minutes, P + 2).

    ``design`` has ``x`` (design vector), ``y`` (-1, 0, 1) and ``w`` (training weight per fold). The last
    two parameters are the cut-offs. A model that does not converge to ``tol`` raises an error.
    """
    p = series * minutes + 3
    mask = pb.minute_masks(series, minutes)[np.array(ks) - 1]
    order = _statics_first(p)
    back = np.argsort(order)
    every = ks * folds

    def evaluate(points):
        theta = points[:, back]
        sums = _summed(design, pb.gradient_terms, theta, mask)
        prior = pb.prior_gradient(theta, every, series, prior_var, cutoff_sd, rho)
        values = 0.5 * (theta * prior).sum(1) - sums[:, 0]
        return np.where(theta[:, -2] < theta[:, -1], values, np.inf), (prior - sums[:, 1:])[:, order]

    start = np.zeros((len(every), p + 2))
    start[:, -2:] = -0.5, 0.5
    metric = _summed(design, lambda x, y, w, t: pb.curvature(x, y, w.max(axis=1), t), start[0])
    metric += pb.prior_precision(series, minutes, prior_var, cutoff_sd, rho)
    used = np.concatenate([mask, np.ones((len(ks), 2))], axis=1)
    found = pb.minimise(evaluate, start[:, order], np.tile(used, (folds, 1))[:, order], metric[np.ix_(order, order)], tol)
    return found[:, back].reshape(folds, len(ks), p + 2)


def fit_linear_svm(design: DataFrame, series: int, ks: list[int], minutes: int = MINUTES, l2: float = 1.0) -> np.ndarray:
    """Three one-against-rest squared-hinge linear classifiers for each of the minutes ``ks``, shaped (minutes, 3, P)."""
    p = series * minutes + 3
    mask = pb.minute_masks(series, minutes)[np.array(ks) - 1]
    order = _statics_first(p)[[0, 1, 2, *range(5, p + 2)]]
    back = np.argsort(order)

    def evaluate(points):
        theta = points[:, back]
        sums = _summed(design, pb.svm_terms, theta, mask)
        return sums[:, 0] + 0.5 * l2 * (theta ** 2).sum(1), (sums[:, 1:] + l2 * theta)[:, order]

    metric = 2.0 * _summed(design, lambda x, y, w: x.T @ (w * x)) + l2 * np.eye(p)
    found = pb.minimise(evaluate, np.zeros((len(ks) * 3, p)), np.repeat(mask, 3, axis=0)[:, order], metric[np.ix_(order, order)])
    return found[:, back].reshape(len(ks), 3, p)


def _blocks(batches, games: int = CURVATURE_GAMES):
    """The batches of one task as lists of ``(x, y, w)``, each list closed once it holds ``games`` games."""
    kept, held = [], 0
    for pdf in batches:
        if len(pdf):
            kept.append((np.stack(pdf["x"]), pdf["y"].to_numpy(), np.stack(pdf["w"])[:, 0]))
            held += len(pdf)
        if held >= games:
            yield kept
            kept, held = [], 0
    if kept:
        yield kept


def posterior(design: DataFrame, modes: np.ndarray, ks: list[int], series: int, prior_var: float = PRIOR_VAR, cutoff_sd: float = CUTOFF_SD,
              rho: float = pb.RHO, draws: int = 200, seed: int = 7, factor: bool = False) -> DataFrame:
    """Model rows with posterior deviations, draws and on demand the covariance factor, from the curvature at the modes of one fold.

    Each task sums the curvature of its games, block by block, so its memory does not follow the number of games;
    the sums meet by minute, matrix row by matrix row, and are inverted there.
    """
    ship_package(design.sparkSession)
    own = {k: np.concatenate([np.arange(series * k), np.arange(modes.shape[1] - 5, modes.shape[1])]) for k in ks}
    sent = design.sparkSession.sparkContext.broadcast({k: t[own[k]] for k, t in zip(ks, modes)})

    def part(batches):
        for kept in _blocks(batches):
            for k, theta in sent.value.items():
                total = sum(pb.curvature(x[:, own[k][:-2]], y, w, theta) for x, y, w in kept)
                yield pd.DataFrame({"minute": k, "row": np.arange(len(total)), "v": [r[: i + 1].tobytes() for i, r in enumerate(total)]})

    def whole(batches):
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for k, i, v in zip(pdf["minute"], pdf["row"], pdf["v"]):
                if k not in sums:
                    sums[k] = np.zeros((len(sent.value[k]),) * 2)
                sums[k][i, : i + 1] += np.frombuffer(v)
        for k, total in sums.items():
            # The factorisation reads the lower triangle alone.
            root = np.linalg.inv(np.linalg.cholesky(total + pb.prior_precision(series, k, prior_var, cutoff_sd, rho)))
            theta, sd = sent.value[k], np.sqrt((root ** 2).sum(0))
            values = theta + np.random.default_rng([seed, int(k)]).standard_normal((draws, len(theta))) @ root
            yield pd.DataFrame({"fold": ["all"], "minute": [k], "beta": [theta[:-2]], "sd": [sd[:-2]], "delta1": [theta[-2]], "delta2": [theta[-1]],
                                "sd_delta1": [sd[-2]], "sd_delta2": [sd[-1]], "draws": [list(values)], "factor": [pb.packed_factor(root) if factor else None]})

    parts = design.select("x", "y", "w").mapInPandas(part, "minute int, row int, v binary")
    return parts.repartition(len(ks), "minute").mapInPandas(whole, MODEL_SCHEMA)


def _dot(a, b):
    """Dot product of two array columns as a native expression."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------- model tables

MODEL_SCHEMA = T.StructType([
    T.StructField("fold", T.StringType()), T.StructField("minute", T.IntegerType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("sd", T.ArrayType(T.DoubleType())),
    T.StructField("delta1", T.DoubleType()), T.StructField("delta2", T.DoubleType()),
    T.StructField("sd_delta1", T.DoubleType()), T.StructField("sd_delta2", T.DoubleType()),
    T.StructField("draws", T.ArrayType(T.ArrayType(T.DoubleType()))), T.StructField("factor", T.BinaryType()),
])


def model_rows(fold_names: list[str], modes: np.ndarray, ks: list[int], series: int) -> list[tuple]:
    """One row per fold and minute: the minute's coefficients and cut-offs, without deviations or draws."""
    return [
        (fold, k, [*t[: series * k].tolist(), *t[-5:-2].tolist()], None, float(t[-2]), float(t[-1]), None, None, None, None)
        for fold, rows in zip(fold_names, modes) for k, t in zip(ks, rows)
    ]


def parameter_rows(models: DataFrame, names: list[str], series: int) -> DataFrame:
    """``(minute, parameter, mean, sd)`` rows of a stored model table (one fold)."""
    spark = models.sparkSession
    name_rows = [(k, minute_names(names, series, k)) for k in range(1, MINUTES + 1)]
    names_df = spark.createDataFrame(name_rows, "minute int, names array<string>")
    j = models.join(F.broadcast(names_df), "minute")
    values = F.arrays_zip(
        F.col("names"),
        F.concat("beta", F.array("delta1", "delta2")).alias("m"),
        F.concat("sd", F.array("sd_delta1", "sd_delta2")).alias("s"),
    )
    return j.select("minute", F.inline(values)).select(
        "minute", F.col("names").alias("parameter"), F.col("m").alias("mean"), F.col("s").alias("sd")
    )


def forecast(design: DataFrame, models: DataFrame, series: int) -> DataFrame:
    """Forecasts of design rows ``(fold, game_id, y, x)`` by the models of their fold at every minute.

    The coefficients of all models, about 1 MB a fold, are sent to all tasks. A task scores its games at all minutes
    with one product of matrices, so a design vector is neither copied for every minute nor moved to its model.
    """
    ship_package(design.sparkSession)
    found: dict[str, list] = {}
    for r in models.select("fold", "minute", "beta", "delta1", "delta2").collect():
        beta = np.zeros(series * MINUTES + 3)
        beta[: series * r["minute"]], beta[-3:] = r["beta"][:-3], r["beta"][-3:]
        found.setdefault(r["fold"], []).append((r["minute"], r["delta1"], r["delta2"], beta))
    sent = design.sparkSession.sparkContext.broadcast({fold: [np.array(c) for c in zip(*rows)] for fold, rows in found.items()})

    def run(batches):
        for batch in batches:
            folds = np.array(batch.column(0).to_pylist(), dtype=object)
            for fold in set(folds) & set(sent.value):
                minute, delta1, delta2, beta = sent.value[fold]
                own = batch.take(pa.array(np.flatnonzero(folds == fold)))
                m = _matrix(own.column(3)) @ beta.T
                games = own.select([0, 1, 2]).take(pa.array(np.repeat(np.arange(len(own)), len(minute))))
                scores = (pa.array(np.tile(minute, len(own)), pa.int32()), *map(pa.array, (m.ravel(), np.tile(delta1, len(own)), np.tile(delta2, len(own)))))
                yield pa.RecordBatch.from_arrays([*games.columns, *scores], ["fold", "game_id", "y", "minute", "m", "delta1", "delta2"])

    rows = design.select("fold", "game_id", F.col("y").cast("int"), "x")
    scored = rows.mapInArrow(run, "fold string, game_id long, y int, minute int, m double, delta1 double, delta2 double")
    return scored.select(
        "fold", "game_id", F.col("minute").cast("int"), F.col("y").cast("int").alias("true_outcome"),
        sc.predicted_class(F.col("m"), F.col("delta1"), F.col("delta2")).alias("predicted_outcome"),
        *sc.class_probabilities(F.col("m"), F.col("delta1"), F.col("delta2")),
    )


# ---------------------------------------------------------------- shared inputs

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def league_design(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE):
    """The model input table's design rows with the hold-out role; returns ``(rows, names, series)``."""
    table = model_input(spark, data_dir, league)[0].persist()
    types = _stored_types(table)
    rows = design_rows(table).withColumn("role", sp.holdout_role(F.col("game_id")))
    return rows.persist(), design_names(types), len(types) * len(SIDES)


def _stored_design(design: DataFrame) -> DataFrame:
    """Training rows written once, in parts whose number follows their size, and kept in memory.

    A fit passes over them dozens of times; without their lineage each pass is planned and run at once.
    """
    path = new_run_dir(design.sparkSession, "design")
    design.hint("rebalance").write.parquet(path)
    return design.sparkSession.read.schema(design.schema).parquet(path).persist()


def _training(rows: DataFrame) -> DataFrame:
    return _stored_design(rows.filter(F.col("role") == "train").select("x", "y", F.array(F.lit(1.0)).alias("w")))


def stored_models(spark: SparkSession, rows: DataFrame, series: int, work_dir: str, group: int = 45, with_draws: bool = True, with_factor: bool = False,
                  minutes: list[int] | None = None) -> DataFrame:
    """The hold-out models of the given minutes (default: all) in ``work_dir``; those not stored yet are fitted and stored ``group`` at a time."""
    path = f"{work_dir}/models"
    todo = [k for k in minutes or range(1, MINUTES + 1) if not _exists(spark, f"{path}/minute={k}")]
    train = _training(rows) if todo else None
    for at in range(0, len(todo), group):
        ks = todo[at : at + group]
        modes = fit_ordered_probit(train, 1, series, ks)
        known = with_draws or with_factor
        fitted = posterior(train, modes[0], ks, series, draws=200 if with_draws else 0, factor=with_factor) if known else spark.createDataFrame(model_rows(["all"], modes, ks, series), MODEL_SCHEMA)
        fitted.write.mode("append").partitionBy("minute").parquet(path)
    if train:
        train.unpersist()
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def _fitted(spark: SparkSession, data_dir: str, league: int, model_dir: str | None, job: str):
    rows, names, series = league_design(spark, data_dir, league)
    return rows, names, series, stored_models(spark, rows, series, model_dir or new_run_dir(spark, job))


def fit_minute_models(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, model_dir: str | None = None) -> DataFrame:
    """Training run: 90 ordered-probit models on hold-out training games; posterior summaries.

    With a ``model_dir`` that an earlier, stopped run wrote to, only the minutes missing there are fitted.
    """
    _, names, series, models = _fitted(spark, data_dir, league, model_dir, "minute_models")
    return parameter_rows(models, names, series)


def forecast_matches(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, design=None, model_dir: str | None = None,
                     minutes: list[int] | None = None) -> DataFrame:
    """Prediction run: stored minute models forecast every test game and minute, or only the given minutes.

    ``model_dir`` names the folder of a training run; without it, models are fitted first.
    """
    work = new_run_dir(spark, "forecast")
    rows, _, series = design or league_design(spark, data_dir, league)
    models = stored_models(spark, rows, series, model_dir or work, MINUTES, with_draws=False, minutes=minutes)
    test = rows.filter(F.col("role") == "test").withColumn("fold", F.lit("all"))
    return write_predictions(forecast(test, models, series).drop("fold"), f"{work}/predictions")


# ---------------------------------------------------------------- baselines

def _minute_models_from_svm(weights: np.ndarray, ks: list[int], series: int) -> list[tuple]:
    return [(k, *([*w[: series * k].tolist(), *w[-3:].tolist()] for w in rows)) for k, rows in zip(ks, weights)]


def probit_glm_baseline(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, design=None, minutes: list[int] | None = None) -> DataFrame:
    """Per-minute ordered probit GLM (ridge-stabilised, no minute correlation), train -> test."""
    rows, names, series = design or league_design(spark, data_dir, league)
    ks = minutes or list(range(1, MINUTES + 1))
    modes = fit_ordered_probit(_training(rows), 1, series, ks, prior_var=10.0, rho=0.0)
    models = spark.createDataFrame(model_rows(["all"], modes, ks, series), MODEL_SCHEMA)
    test = rows.filter(F.col("role") == "test").withColumn("fold", F.lit("all"))
    return forecast(test, models, series).drop("fold")


def linear_svm_baseline(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, design=None, minutes: list[int] | None = None) -> DataFrame:
    """Per-minute one-against-rest linear SVMs (squared hinge); the largest margin decides."""
    rows, names, series = design or league_design(spark, data_dir, league)
    ks = minutes or list(range(1, MINUTES + 1))
    weights = fit_linear_svm(_training(rows), series, ks)
    models = spark.createDataFrame(_minute_models_from_svm(weights, ks, series), "minute int, w_loss array<double>, w_draw array<double>, w_win array<double>")
    test = rows.filter(F.col("role") == "test").select("game_id", "y", "x", F.explode(F.sequence(F.lit(1), F.lit(MINUTES))).alias("minute"))
    j = test.join(F.broadcast(models), "minute")
    xk = F.concat(F.slice("x", 1, F.col("minute") * F.lit(series)), F.slice("x", -3, 3))
    margins = F.array(_dot(xk, F.col("w_loss")), _dot(xk, F.col("w_draw")), _dot(xk, F.col("w_win")))
    best = F.array_position(margins, F.array_max(margins)) - 2
    return j.select("game_id", F.col("minute").cast("int"), F.col("y").cast("int").alias("true_outcome"), best.cast("int").alias("predicted_outcome"))


def random_forest_baseline(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, seed: int = 11,
                           parallelism: int = 8, design=None, minutes: list[int] | None = None) -> DataFrame:
    """Random forests of the given minutes (default: all), tuned on a grid by a validation split inside the training games.

    Splits and forests depend on how rows are dealt out and sorted, so the games are stored in a fixed order first.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    rows, names, series = design or league_design(spark, data_dir, league)
    run = new_run_dir(spark, "random_forest")
    columns = ["game_id", "role", "y", "x", (F.col("y") + 1).cast("double").alias("label")]
    parts = max(1, -(-rows.count() // FOREST_GAMES))
    rows.select(*columns).repartition(parts, "game_id").sortWithinPartitions("game_id").write.parquet(f"{run}/games")
    base = spark.read.parquet(f"{run}/games").repartition(parts, "game_id").sortWithinPartitions("game_id").persist()

    def one_minute(k: int) -> DataFrame:
        xk = F.concat(F.slice("x", 1, k * series), F.slice("x", -3, 3))
        df = base.select("game_id", "role", "y", "label", array_to_vector(xk).alias("features"))
        train, test = df.filter(F.col("role") == "train"), df.filter(F.col("role") == "test")
        # Split statistics of each fit are capped so that concurrent fits fit in a small heap.
        rf = RandomForestClassifier(seed=seed, numTrees=30, maxMemoryInMB=32)
        grid = ParamGridBuilder().addGrid(rf.maxDepth, [3, 6]).build()
        tvs = TrainValidationSplit(estimator=rf, estimatorParamMaps=grid, trainRatio=0.8, seed=seed, parallelism=2,
                                   evaluator=MulticlassClassificationEvaluator(metricName="logLoss"))
        model = tvs.fit(train).bestModel
        out = model.transform(test)
        p = vector_to_array(F.col("probability"))
        return out.select(
            "game_id", F.lit(k).alias("minute"), F.col("y").alias("true_outcome"),
            (F.col("prediction") - 1).cast("int").alias("predicted_outcome"),
            *[F.coalesce(F.get(p, i), F.lit(0.0)).alias(n) for i, n in enumerate(["prob_loss", "prob_draw", "prob_win"])],
        )

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda k: one_minute(k).write.parquet(f"{run}/forecasts/minute={k}"), minutes or range(1, MINUTES + 1)))
    return spark.read.parquet(f"{run}/forecasts").select("game_id", F.col("minute").cast("int"), F.col("true_outcome").cast("int"),
                                          "predicted_outcome", "prob_loss", "prob_draw", "prob_win")


def baseline_comparison(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE) -> DataFrame:
    """Sensitivity, specificity and the paper's F1 of the minute models and the three baselines."""
    design = league_design(spark, data_dir, league)
    sets = {
        "bayes": forecast_matches(spark, data_dir, league, design=design, minutes=REPORT_MINUTES),
        "probit_glm": probit_glm_baseline(spark, data_dir, league, design=design, minutes=REPORT_MINUTES),
        "linear_svm": linear_svm_baseline(spark, data_dir, league, design=design, minutes=REPORT_MINUTES),
        "random_forest": random_forest_baseline(spark, data_dir, league, design=design, minutes=REPORT_MINUTES),
    }
    union = None
    for name, df in sets.items():
        part = df.filter(F.col("minute").isin(REPORT_MINUTES)).select(F.lit(name).alias("model"), "game_id", "minute", "true_outcome", "predicted_outcome")
        union = part if union is None else union.unionByName(part)
    rates = sc.confusion_rates(union, ["model"])
    f1 = sc.f1_scores(rates, ["model"])
    return rates.join(f1, ["model", "minute", "outcome"]).select("model", "minute", "outcome", "sensitivity", "specificity", "f1_paper")


# ---------------------------------------------------------------- cross-validation

def _fold_fit(spark, design: DataFrame, trains, folds: list[str], series: int, work_dir: str, chunk: int = 8) -> DataFrame:
    """Fit every fold's minute models, ``chunk`` folds at a time, skipping folds already stored in ``work_dir``.

    ``trains(fold)`` is the condition under which a row of ``design`` trains the fold. A row may train many.
    """
    path = f"{work_dir}/models"
    stored = spark.read.schema(MODEL_SCHEMA).parquet(path) if _exists(spark, path) else None
    done = {r[0] for r in stored.select("fold").distinct().collect()} if stored else set()
    todo = [f for f in folds if f not in done]
    ks = list(range(1, MINUTES + 1))
    for start in range(0, len(todo), chunk):
        names = todo[start : start + chunk]
        weights = F.array(*[trains(f).cast("double") for f in names])
        part = _stored_design(design.select("x", "y", weights.alias("w")).filter(F.array_max("w") > 0))
        # A mode within a small part of its posterior deviation serves point forecasts.
        modes = fit_ordered_probit(part, len(names), series, ks, tol=1e-4)
        spark.createDataFrame(model_rows(names, modes, ks, series), MODEL_SCHEMA).write.mode("append").parquet(path)
        part.unpersist()
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def _fold_brier(preds: DataFrame, fold_type: str) -> DataFrame:
    out = sc.brier(preds, ["fold", "minute"]).select(F.col("fold").cast(fold_type).alias("fold"), "minute", "games", "brier")
    return out


def leave_one_team_out_evaluation(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, work_dir: str | None = None) -> DataFrame:
    """Per team: minute models refitted without its games forecast its games; Brier per minute.

    With the ``work_dir`` of a stopped run, only folds missing there are fitted.
    """
    work = work_dir or new_run_dir(spark, "leave_one_team_out")
    rows, names, series = league_design(spark, data_dir, league)
    teams = read_matches(spark, data_dir, league=league, columns=["home_team_api_id", "away_team_api_id"])
    games = rows.select("game_id").join(teams.withColumnRenamed("id", "game_id"), "game_id")
    folds = sp.leave_one_team_out_folds(games).withColumn("fold", F.col("fold").cast("string"))
    fold_names = sorted(r[0] for r in folds.select("fold").distinct().collect())
    # One row per game serves all folds: it trains every fold but those that it tests.
    tests = folds.groupBy("game_id").agg(F.collect_set(F.when(F.col("role") == "test", F.col("fold"))).alias("tests"))
    design = rows.drop("role").join(tests, "game_id").persist()
    models = _fold_fit(spark, design, lambda fold: ~F.array_contains("tests", fold), fold_names, series, work)
    preds = forecast(design.withColumn("fold", F.explode("tests")), models, series)
    return _fold_brier(preds, "long")


def temporal_backtest(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, work_dir: str | None = None) -> DataFrame:
    """Train on earlier seasons, forecast the next; imputation and scaling fitted on training games.

    With the ``work_dir`` of a stopped run, only folds missing there are fitted.
    """
    work = work_dir or new_run_dir(spark, "temporal_backtest")
    matches, ratings = league_inputs(spark, data_dir, league)
    raw = features_of(matches, ratings)[0].persist()
    seasons = matches.select(F.col("id").alias("game_id"), "season")
    folds = sp.temporal_split(raw.select("game_id").join(seasons, "game_id"))
    per_fold = folds.join(raw, "game_id")
    train = per_fold.filter(F.col("role") == "train")
    stats = train.groupBy("fold").agg(*[F.avg(c).alias(f"mean_{c}") for c in cl.STRENGTH_COLUMNS])
    filled = per_fold.join(stats, "fold")
    for c in cl.STRENGTH_COLUMNS:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"mean_{c}")))
    scale = filled.filter(F.col("role") == "train").groupBy("fold").agg(
        *[F.avg(c).alias(f"m_{c}") for c in cl.STRENGTH_COLUMNS], *[F.stddev_pop(c).alias(f"s_{c}") for c in cl.STRENGTH_COLUMNS]
    )
    scaled = filled.join(scale, "fold").dropna(subset=cl.STRENGTH_COLUMNS)
    for c in cl.STRENGTH_COLUMNS:
        sd = F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0))
        scaled = scaled.withColumn(c, (F.col(c) - F.col(f"m_{c}")) / sd)
    design = design_rows(scaled, keep=["fold", "role"]).persist()
    types = _stored_types(raw)
    series = len(types) * len(SIDES)
    fold_names = sorted(r[0] for r in design.select("fold").distinct().collect())
    trains = lambda fold: (F.col("fold") == fold) & (F.col("role") == "train")
    models = _fold_fit(spark, design, trains, fold_names, series, work)
    preds = forecast(design.filter(F.col("role") == "test"), models, series)
    return _fold_brier(preds, "string")


# ---------------------------------------------------------------- posterior summaries

def _draw_values(models: DataFrame, names: list[str], series: int) -> DataFrame:
    """``(minute, draw, parameter, value)`` from the draws of stored models."""
    name_rows = [(k, minute_names(names, series, k)) for k in range(1, MINUTES + 1)]
    names_df = models.sparkSession.createDataFrame(name_rows, "minute int, names array<string>")
    j = models.select("minute", F.posexplode("draws").alias("draw", "values")).join(F.broadcast(names_df), "minute")
    return j.select("minute", (F.col("draw") + 1).cast("long").alias("draw"), F.inline(F.arrays_zip(F.col("names").alias("parameter"), F.col("values").alias("value"))))


def summarize(values: DataFrame, burn_in: int = 0, thin: int = 1) -> DataFrame:
    """Mean, exact 95% interval and mean / sd per minute and parameter over thinned draws after burn-in."""
    kept = values.filter((F.col("draw") > burn_in) & (((F.col("draw") - burn_in - 1) % thin) == 0))
    q = F.percentile("value", F.array(F.lit(0.025), F.lit(0.975)))
    agg = kept.groupBy("minute", "parameter").agg(
        F.count(F.lit(1)).alias("draws"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), q.alias("q")
    )
    return agg.select(
        "minute", "parameter", "draws", "mean", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"),
        F.try_divide(F.col("mean"), F.col("sd")).alias("mean_over_sd"),
    )


def geweke(values: DataFrame, first: float = 0.1, last: float = 0.5) -> DataFrame:
    """Geweke z per chain (minute, parameter): early against late means, standard errors from the draws."""
    n = values.groupBy("minute").agg(F.max("draw").alias("n"))
    v = values.join(F.broadcast(n), "minute")
    early = F.col("draw") <= F.col("n") * first
    late = F.col("draw") > F.col("n") * (1 - last)
    agg = v.groupBy("minute", "parameter").agg(
        F.avg(F.when(early, F.col("value"))).alias("m1"), F.var_samp(F.when(early, F.col("value"))).alias("v1"), F.count_if(early).alias("n1"),
        F.avg(F.when(late, F.col("value"))).alias("m2"), F.var_samp(F.when(late, F.col("value"))).alias("v2"), F.count_if(late).alias("n2"),
    )
    z = F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2")))
    return agg.select("minute", "parameter", z.alias("z"), (F.abs(z) < 1.96).alias("converged"))


def summarize_draws(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, burn_in: int = 0, thin: int = 1, model_dir: str | None = None) -> DataFrame:
    """Posterior summaries per minute and parameter from the stored draws of a training run.

    Stored draws are independent, so all are used unless the caller asks otherwise.
    """
    _, names, series, models = _fitted(spark, data_dir, league, model_dir, "minute_models")
    return summarize(_draw_values(models, names, series), burn_in, thin)


def geweke_diagnostic(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, model_dir: str | None = None) -> DataFrame:
    """Geweke convergence statistic per minute and parameter of the stored draws."""
    _, names, series, models = _fitted(spark, data_dir, league, model_dir, "minute_models")
    return geweke(_draw_values(models, names, series))


def forecast_intervals(spark: SparkSession, data_dir: str, league: int = DEFAULT_LEAGUE, model_dir: str | None = None) -> DataFrame:
    """Equal-tailed 95% interval of each class probability per test game and minute over the posterior draws.

    The draws of all minute models, whose size the model fixes, are sent to all tasks.
    """
    rows, _, series, models = _fitted(spark, data_dir, league, model_dir, "forecast_intervals")
    stored = models.select("minute", "draws").toArrow()
    draws = {k.as_py(): d.values.flatten().to_numpy().reshape(len(d), -1) for k, d in zip(stored["minute"], stored["draws"])}
    sent = spark.sparkContext.broadcast(draws)
    columns = [f"prob_{c}_{end}" for c in ("loss", "draw", "win") for end in ("lower", "upper")]

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                x, ids = np.stack(pdf["x"][at : at + 1000]), pdf["game_id"][at : at + 1000].to_numpy()
                for k, theta in sent.value.items():
                    m = np.concatenate([x[:, : series * k], x[:, -3:]], axis=1) @ theta[:, :-2].T
                    below = [pb.norm_cdf(np.sort(theta[:, -2:], axis=1)[:, c] - m) for c in (0, 1)]
                    bounds = [np.quantile(v, (0.025, 0.975), axis=1) for v in (below[0], below[1] - below[0], 1.0 - below[1])]
                    yield pd.DataFrame({"game_id": ids, "minute": k, **dict(zip(columns, np.concatenate(bounds)))})

    test = rows.filter(F.col("role") == "test").select("game_id", "x")
    return test.mapInPandas(run, "game_id long, minute int, " + ", ".join(f"{c} double" for c in columns))
