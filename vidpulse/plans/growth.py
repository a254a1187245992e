"""Growth models over the daily counters. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import graph, growth
from vidpulse.plans import topic_reports

# First day held out from training when forecasting.
FORECAST_SPLIT_DAY = "2026-05-01"

# Names given to the growth clusters, from fastest to slowest growth.
GROWTH_LABELS = ["viral", "steady", "stalled"]


def view_growth_forecast(spark: SparkSession, tables_dir: str,
                         split_day: str = FORECAST_SPLIT_DAY) -> DataFrame:
    """Forecast each video's views on its next observed day from its history."""
    daily = graph.materialize(topic_reports.daily_video_counters(spark, tables_dir))
    return growth.forecast_next_day(daily, split_day)


def video_growth_clusters(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Cluster videos by growth shape (overall rate, late rate, idle share) into
    viral, steady and stalled groups with k-means on standardized features."""
    # Fitting the scaler and k-means passes over the profiles several times;
    # compute them once.
    profiles = graph.materialize(
        growth.growth_profiles(topic_reports.daily_video_counters(spark, tables_dir))
        .na.fill({"late_growth_per_day": 0.0}))
    cols = ["growth_per_day", "late_growth_per_day", "idle_share"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    k = len(GROWTH_LABELS)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    centers = clustered.groupBy("cluster").agg(F.avg("growth_per_day").alias("g")).collect()
    order = sorted(centers, key=lambda r: -r["g"])
    names = {r["cluster"]: GROWTH_LABELS[min(i, k - 1)] for i, r in enumerate(order)}
    label = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    return clustered.select("video_id", "steps", *cols, F.col("cluster").cast("int"),
                            label[F.col("cluster")].alias("label"))
