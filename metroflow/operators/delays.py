"""Reports on hourly delay statistics: the dashboard's overview and alerts for spells of severe delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.operators.etl import SEGMENT_KEY

# Seconds above the usual level from which an hour counts as delayed and as severely delayed.
DELAYED_SECONDS, SEVERE_SECONDS = 10, 30


def rounded_delays(delay_stats: DataFrame) -> DataFrame:
    """Delays to 6 decimals, so that sums taken in another order don't move an hour over a limit."""
    return delay_stats.withColumn("delay", F.round("delay", 6))


def delay_overview(delay_stats: DataFrame) -> DataFrame:
    """One row per hour and line (level 'line'; a null line is one too) and per hour over all lines ('network').

    Shares and means count each segment once. The worst segment has the highest delay, ties by names.
    """
    worst = F.min_by(F.struct("station", "prev_station", "delay"), F.struct(-F.col("delay"), "station", "prev_station"))
    by_line, overall = [F.col(c) for c in ("date", "hour", "line_id")], [F.col(c) for c in ("date", "hour")]
    share = lambda seconds: F.avg((F.col("delay") > seconds).cast("double"))
    grouped = rounded_delays(delay_stats).groupingSets([by_line, overall], *by_line).agg(
        F.when(F.grouping("line_id") == 0, "line").otherwise("network").alias("level"),
        F.count(F.lit(1)).alias("segments"), F.sum("sample_count").alias("records"), F.avg("delay").alias("mean_delay"),
        share(DELAYED_SECONDS).alias("delayed_share"), share(SEVERE_SECONDS).alias("severe_share"), worst.alias("worst"))
    return grouped.select(
        "date", "hour", "level", "line_id", "segments", "records", "mean_delay", "delayed_share", "severe_share",
        F.col("worst.station").alias("worst_station"), F.col("worst.prev_station").alias("worst_prev_station"),
        F.col("worst.delay").alias("worst_delay"))


def delay_alerts(delay_stats: DataFrame) -> DataFrame:
    """One row per unbroken run of severe hours of a segment on one day, with its peak (the earliest, if repeated)."""
    severe = rounded_delays(delay_stats).where(F.col("delay") > SEVERE_SECONDS)
    by_hour = Window.partitionBy(*SEGMENT_KEY, "date").orderBy("hour")
    runs = severe.withColumn("run", F.col("hour") - F.row_number().over(by_hour)).groupBy(*SEGMENT_KEY, "date", "run").agg(
        F.min("hour").alias("first"), F.count(F.lit(1)).cast("int").alias("hours"), F.max("delay").alias("peak_delay"),
        F.min_by("hour", F.struct(-F.col("delay"), "hour")).alias("peak"))
    at = lambda hour: F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)
    return runs.select(*SEGMENT_KEY, at(F.col("first")).alias("started_at"), at(F.col("first") + F.col("hours")).alias("ended_at"),
                       "hours", "peak_delay", at(F.col("peak")).alias("peak_at"))
