"""Imputation, standardisation and typing of the feature table.

Each step is at most one global aggregate, whose few statistics are collected to the driver,
followed by one projection that applies them as literals; no row ever leaves the executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STRENGTH_COLUMNS = ["home_team_strength", "away_team_strength"]
OUTCOME_LEVELS = [-1, 0, 1]


def as_number(col: str) -> Column:
    """Numeric value of a column, with text that is not a number and NaN turned into null."""
    x = F.col(col).try_cast("double")
    return F.when(~F.isnan(x), x)


def fill_count_nulls(df: DataFrame, counts_col: str = "counts") -> DataFrame:
    """Null running counts become 0; names are unchanged."""
    return df.withColumn(counts_col, F.transform_values(counts_col, lambda k, v: F.coalesce(v, F.lit(0).cast("long"))))


def fill_pattern_nulls(df: DataFrame, pattern: str = "_cum_") -> DataFrame:
    """Wide layout: zero-fill every column whose name contains ``pattern``."""
    cols = [c for c in df.columns if pattern in c]
    return df.fillna(0, subset=cols) if cols else df


def exact_median(df: DataFrame, col: str, accuracy: int = 10000) -> float | None:
    """Exact median (mean of the two middle values) without sending a column to one task.

    An approximate quantile sketch brackets the middle ranks; the rows below the bracket are
    counted and only the rows inside it (about 4/accuracy of the column) are collected and
    sorted.  If the bracket misses the middle ranks it is widened.
    """
    x = df.select(as_number(col).alias("x")).filter(F.col("x").isNotNull())
    n = x.count()
    if n == 0:
        return None
    k1, k2 = (n - 1) // 2, n // 2
    eps = 2.0 / accuracy
    while True:
        lo_q, hi_q = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
        lo, hi = x.agg(F.percentile_approx("x", [lo_q, hi_q], accuracy)).first()[0]
        below = x.filter(F.col("x") < lo).count()
        inside = sorted(r[0] for r in x.filter((F.col("x") >= lo) & (F.col("x") <= hi)).collect())
        if below <= k1 and k2 < below + len(inside):
            return (inside[k1 - below] + inside[k2 - below]) / 2.0
        if lo_q == 0.0 and hi_q == 1.0:
            raise RuntimeError("median bracket did not converge")
        eps *= 4


def impute_values(df: DataFrame, cols: list[str], strategy: str = "mean") -> dict:
    """The fill value per column: mean, exact median or zero (any other word means zero)."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return {}
    if strategy == "mean":
        row = df.agg(*[F.avg(as_number(c)).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if strategy == "median":
        return {c: exact_median(df, c) for c in cols}
    return {c: 0.0 for c in cols}


def impute(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls by the given values; a column whose value is None stays null."""
    out = df
    for c, v in values.items():
        filled = F.coalesce(as_number(c), F.lit(v).cast("double")) if v is not None else as_number(c)
        out = out.withColumn(c, filled)
    return out


def approx_median_values(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict:
    """Per column a value within 1/accuracy of the median rank (one sketch pass for all columns)."""
    row = df.agg(*[F.percentile_approx(as_number(c), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, nulls)`` for the given columns that hold any null; one aggregate pass."""
    cols = cols or [c for c, t in df.dtypes if not t.startswith(("map", "array", "struct"))]
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "nulls").filter(F.col("nulls") > 0).select(
        "column_name", F.col("nulls").cast("long")
    )


def handle_missing(df: DataFrame, strength_cols: list[str] = STRENGTH_COLUMNS, strategy: str = "mean") -> DataFrame:
    """Zero-fill counts, impute strengths, and log every column still holding nulls."""
    out = fill_count_nulls(df) if "counts" in df.columns else fill_pattern_nulls(df)
    out = impute(out, impute_values(out, strength_cols, strategy))
    for r in null_counts(out, [c for c in strength_cols if c in out.columns]).collect():
        log.warning("column %s still holds %d nulls", r["column_name"], r["nulls"])
    return out


def fit_scaler(df: DataFrame, cols: list[str] = STRENGTH_COLUMNS) -> DataFrame | None:
    """``(column_name, mean, scale, rows)`` over rows with every column numeric; population deviation, 1 when 0."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return None
    spark = df.sparkSession
    kept = df.select(*[as_number(c).alias(c) for c in cols]).dropna(subset=cols)
    stats = kept.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    ).first()
    if stats["rows"] == 0:
        return None
    rows = [(c, float(stats[f"m_{c}"]), float(stats[f"s_{c}"]) or 1.0, int(stats["rows"])) for c in cols]
    return scaler_frame(spark, rows)


def scaler_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "column_name string, mean double, scale double, rows long")


def apply_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Drop rows with a non-numeric scaled column, then map x to (x - mean) / scale."""
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    cols = [c for c in stats if c in df.columns]
    out = df
    for c in cols:
        out = out.withColumn(c, as_number(c))
    out = out.dropna(subset=cols)
    for c in cols:
        mean, scale = stats[c]
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(scale))
    return out


def scale_features(df: DataFrame, cols: list[str] = STRENGTH_COLUMNS) -> tuple[DataFrame, DataFrame | None]:
    """Standardise ``cols``; returns the scaled rows and the fitted scaler (None when no row is left)."""
    scaler = fit_scaler(df, cols)
    if scaler is None:
        return df.limit(0), None
    return apply_scaler(df, scaler), scaler


def enforce_types(df: DataFrame) -> DataFrame:
    """Counts as a map of BIGINT, intercept BIGINT, strengths DOUBLE, Outcome INT marked nominal (-1, 0, 1)."""
    meta = {"ml_attr": {"type": "nominal", "name": "Outcome", "vals": [str(v) for v in OUTCOME_LEVELS]}}
    return df.select(
        "game_id",
        F.col("counts").cast("map<string,bigint>").alias("counts"),
        *[F.col(c).cast("double").alias(c) for c in STRENGTH_COLUMNS],
        F.col("intercept").cast("long").alias("intercept"),
        F.col("Outcome").cast("int").alias("Outcome", metadata=meta),
    )
