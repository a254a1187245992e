"""Models of view growth built from the daily counters.

Both work on ``ln(1 + views)`` per video and day, where growth is close to
linear in time for a steady video. Per-video sequences are one row per day, so
windows by video stay small; model fitting is one aggregation over the training
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _log_views():
    return F.log1p(F.col("views").cast("double"))


def _with_history(daily: DataFrame) -> DataFrame:
    """Each daily row with its video's two preceding rows (day and log views)."""
    rows = daily.where(F.col("views").isNotNull()).select("video_id", "day", "views",
                                                          _log_views().alias("lv"))
    w = Window.partitionBy("video_id").orderBy("day")
    return rows.select(
        "*", F.lag("day").over(w).alias("d1"), F.lag("lv").over(w).alias("lv1"),
        F.lag("views").over(w).alias("v1"),
        F.lag("day", 2).over(w).alias("d2"), F.lag("lv", 2).over(w).alias("lv2"))


def _features(h: DataFrame) -> DataFrame:
    gap = F.date_diff("day", "d1").cast("double")
    prev_gap = F.date_diff("d1", "d2").cast("double")
    prev_rate = F.coalesce((F.col("lv1") - F.col("lv2")) / prev_gap, F.lit(0.0))
    return h.where(F.col("d1").isNotNull()).select(
        "*", gap.alias("gap"), (prev_rate * gap).alias("trend"),
        (F.col("lv") - F.col("lv1")).alias("delta"))


# Candidate daily drifts of log views and weights of a video's own last growth rate.
DRIFT_GRID = [0.0, 1e-4, 3e-4, 1e-3, 2e-3, 5e-3, 1e-2, 2e-2, 5e-2]
MOMENTUM_GRID = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def fit_growth(train: DataFrame) -> tuple[float, float]:
    """Coefficients of ``delta ~ a * gap + b * trend`` with the least mean absolute
    error on the training pairs. All candidates are scored in one aggregation; the
    pair ``(0, 0)`` is the last-value forecast, so the fit never does worse than
    it on the training data."""
    grid = [(a, b) for a in DRIFT_GRID for b in MOMENTUM_GRID]
    errors = train.agg(*[
        F.sum(F.abs(F.col("delta") - F.lit(a) * F.col("gap") - F.lit(b) * F.col("trend")))
        .alias(f"e{i}") for i, (a, b) in enumerate(grid)]).first()
    scored = [(errors[f"e{i}"], i) for i in range(len(grid)) if errors[f"e{i}"] is not None]
    if not scored:
        return 0.0, 0.0
    return grid[min(scored)[1]]


def forecast_next_day(daily: DataFrame, split_day: str) -> DataFrame:
    """Forecast views of every day from ``split_day`` on that has an earlier day.

    The model is fit on pairs of consecutive days that both precede the split;
    a forecast uses only the video's earlier rows. ``baseline`` is the last value.
    """
    feats = _features(_with_history(daily))
    split = F.lit(split_day).cast("date")
    a, b = fit_growth(feats.where(F.col("day") < split))
    test = feats.where(F.col("day") >= split)
    predicted = F.greatest(F.expm1(F.col("lv1") + F.lit(a) * F.col("gap")
                                   + F.lit(b) * F.col("trend")), F.lit(0.0))
    return test.select("video_id", "day", F.col("views").alias("actual"),
                       F.col("v1").alias("baseline"), predicted.alias("predicted"))


def growth_profiles(daily: DataFrame) -> DataFrame:
    """Per video with at least two days: overall, late and idle share of growth."""
    feats = _features(_with_history(daily)).select(
        "video_id", "day", "gap", "delta", (F.col("delta") / F.col("gap")).alias("rate"))
    span = Window.partitionBy("video_id")
    ranked = feats.select("*", F.percent_rank().over(span.orderBy("day")).alias("pos"))
    return ranked.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("steps"),
        (F.sum("delta") / F.sum("gap")).alias("growth_per_day"),
        F.avg(F.when(F.col("pos") >= 2.0 / 3.0, F.col("rate"))).alias("late_growth_per_day"),
        F.avg((F.col("delta") <= F.lit(1e-6)).cast("double")).alias("idle_share"))
