"""The hourly delay feature table and the reports and splits built on it.

The matrix rows are hash-partitioned once by segment. Every later window (segment and weekday,
segment/hour/weekday, segment ordered by time) clusters on a superset of those keys, so they reuse
that one exchange and only add sorts.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.columns import (
    SERVICE_HOURS,
    is_evening_rush,
    is_late_night,
    is_morning_rush,
    rush_intensity,
    weekday_monday0,
)
from metroflow.operators.etl import SEGMENT_KEY, with_holiday_flag
from metroflow.operators.scraper import HOUR_COLUMNS

SEGMENT = ["station", "prev_station", "line", "direction"]
FEATURE_KEY = SEGMENT + ["datetime"]
FEATURE_COLUMNS = [
    "station", "prev_station", "line", "direction", "date", "datetime", "hour", "duration",
    "year", "month", "day", "dayofweek", "dayofweek_name", "is_weekend", "is_holiday",
    "avg_duration", "delay", "delay_ratio", "is_delayed", "is_severe_delay",
    "is_morning_rush", "is_evening_rush", "is_rush_hour", "is_late_night",
    "duration_lag_1", "duration_lag_2", "duration_lag_3", "duration_rolling_mean_3",
]


def impute_by_group(matrix: DataFrame) -> DataFrame:
    """Fill each hour column: segment-and-weekday mean first, then that hour's overall mean.

    The overall mean is taken after the first fill, so it includes values just imputed.
    """
    w = Window.partitionBy(*SEGMENT, "_dow")
    staged = matrix.repartition(*SEGMENT).withColumn("_dow", weekday_monday0(F.col("date")))
    first = staged.select(
        *[c for c in staged.columns if c not in HOUR_COLUMNS],
        *[F.coalesce(F.col(h), F.avg(h).over(w)).alias(h) for h in HOUR_COLUMNS],
    )
    overall = first.agg(*[F.avg(h).alias(f"_m_{h}") for h in HOUR_COLUMNS])
    filled = first.crossJoin(F.broadcast(overall))
    return filled.select(
        *[c for c in first.columns if c not in HOUR_COLUMNS],
        *[F.coalesce(F.col(h), F.col(f"_m_{h}")).alias(h) for h in HOUR_COLUMNS],
    ).drop("_dow")


def unpivot_hours(matrix: DataFrame) -> DataFrame:
    """Wide hour columns to long rows (hour, duration), keeping nulls; datetime = date + hour."""
    keys = [c for c in matrix.columns if c not in HOUR_COLUMNS]
    long = matrix.select(
        *keys,
        F.inline(F.array(*[
            F.struct(F.lit(h).alias("hour"), F.col(name).cast("double").alias("duration"))
            for h, name in zip(SERVICE_HOURS, HOUR_COLUMNS)
        ])),
    )
    return long.withColumn(
        "datetime",
        F.try_make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"),
                                 F.col("hour"), F.lit(0), F.lit(0)),
    )


def calendar_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """year, month, day, weekday (Monday 0), English day name, weekend and holiday flags (0/1)."""
    dow = weekday_monday0(F.col("date"))
    out = df.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "day", F.dayofmonth("date")).withColumn("dayofweek", dow).withColumn(
        "dayofweek_name", F.date_format("date", "EEEE")).withColumn(
        "is_weekend", (dow >= 5).cast("int"))
    out = with_holiday_flag(out, holidays, "feature_calendar", out="_hol")
    return out.withColumn("is_holiday", F.col("_hol").cast("int")).drop("_hol")


def delay_features(df: DataFrame) -> DataFrame:
    """Baseline by (segment, hour, weekday) including the row itself; delay, ratio and flags."""
    w = Window.partitionBy(*SEGMENT, "hour", "dayofweek")
    delay = F.col("duration") - F.col("avg_duration")
    return (
        df.withColumn("avg_duration", F.avg("duration").over(w))
        .withColumn("delay", delay)
        .withColumn("delay_ratio", F.try_divide(F.col("delay"), F.col("avg_duration")))
        .withColumn("is_delayed", F.coalesce((F.col("delay") > 10).cast("int"), F.lit(0)))
        .withColumn("is_severe_delay", F.coalesce((F.col("delay") > 30).cast("int"), F.lit(0)))
    )


def rush_flags(df: DataFrame) -> DataFrame:
    h = F.col("hour")
    return (
        df.withColumn("is_morning_rush", is_morning_rush(h).cast("int"))
        .withColumn("is_evening_rush", is_evening_rush(h).cast("int"))
        .withColumn("is_rush_hour", (is_morning_rush(h) | is_evening_rush(h)).cast("int"))
        .withColumn("is_late_night", is_late_night(h).cast("int"))
    )


def lag_features(df: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Previous rows of the same segment by time, and the mean of the current and two previous."""
    w = Window.partitionBy(*SEGMENT).orderBy("datetime")
    out = df
    for k in lags:
        out = out.withColumn(f"duration_lag_{k}", F.lag("duration", k).over(w))
    return out.withColumn("duration_rolling_mean_3", F.avg("duration").over(w.rowsBetween(-2, 0)))


def feature_table(matrix: DataFrame, holidays: DataFrame) -> DataFrame:
    """Matrix rows to the feature table: impute, unpivot, calendar, delay, rush, lags."""
    long = unpivot_hours(impute_by_group(matrix))
    out = lag_features(rush_flags(delay_features(calendar_features(long, holidays))))
    return out.select(*FEATURE_COLUMNS)


def past_only_features(facts: DataFrame) -> DataFrame:
    """Features of hourly facts that see earlier hours of the same segment only, never the row's own duration.

    Later facts therefore change nothing in a row, as when a delay is forecast. Values without an earlier row
    to stand on are null.
    """
    def earlier(*same, rows=Window.unboundedPreceding):
        return Window.partitionBy(*SEGMENT_KEY, *same).orderBy("date", "hour").rowsBetween(rows, -1)

    in_order = Window.partitionBy(*SEGMENT_KEY).orderBy("date", "hour")
    mean = lambda window: F.avg("duration").over(window)
    known = facts.withColumnRenamed("avg_duration", "duration").repartition(*SEGMENT_KEY)
    return known.select(
        "date", "hour", *SEGMENT_KEY, "duration", "dayofweek", "is_weekend", "is_holiday", "is_morning_rush", "is_evening_rush",
        *[F.lag("duration", k).over(in_order).alias(f"duration_lag_{k}") for k in (1, 2, 3)],
        mean(earlier(rows=-3)).alias("duration_rolling_mean_3"), mean(earlier("hour", "dayofweek")).alias("avg_duration"),
        mean(earlier("hour")).alias("hist_avg_by_hour"), mean(earlier("dayofweek")).alias("hist_avg_by_dow"),
    ).withColumn("delay", F.col("duration") - F.col("avg_duration"))


def dataset_summary(features: DataFrame) -> DataFrame:
    """One row of size, coverage, date range and delay/duration statistics."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("station").alias("stations"),
        F.countDistinct("station", "prev_station").alias("segments"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("delay").alias("delay_mean"),
        F.stddev_samp("delay").alias("delay_std"),
        F.avg("is_delayed").cast("double").alias("delayed_share"),
        F.avg("is_severe_delay").cast("double").alias("severe_share"),
        F.avg("duration").alias("duration_mean"),
        F.stddev_samp("duration").alias("duration_std"),
        F.min("duration").cast("double").alias("duration_min"),
        F.max("duration").cast("double").alias("duration_max"),
    )


def delay_by_hour(features: DataFrame, station, prev_station) -> DataFrame:
    """Mean delay and row count per hour for one station pair (all lines and directions)."""
    pair = features.filter((F.col("station") == station) & (F.col("prev_station") == prev_station))
    return pair.groupBy("hour").agg(
        F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("rows")
    ).orderBy("hour")


def historical_means(features: DataFrame) -> DataFrame:
    """Historical means per station pair by weekday and hour, hour, and weekday, plus rush terms."""
    pair = ["station", "prev_station"]
    staged = features.repartition(*pair)
    return staged.select(
        *SEGMENT, "datetime",
        F.avg("duration").over(Window.partitionBy(*pair, "dayofweek", "hour")).alias("hist_avg_by_dow_hour"),
        F.avg("duration").over(Window.partitionBy(*pair, "hour")).alias("hist_avg_by_hour"),
        F.avg("duration").over(Window.partitionBy(*pair, "dayofweek")).alias("hist_avg_by_dow"),
        "avg_duration", "hour", "is_weekend",
    ).select(
        *SEGMENT, "datetime", "hist_avg_by_dow_hour", "hist_avg_by_hour", "hist_avg_by_dow",
        (F.col("hist_avg_by_hour") / (F.col("avg_duration") + 1)).alias("hour_vs_avg_ratio"),
        rush_intensity(F.col("hour")).alias("rush_intensity"),
        (F.col("is_weekend") * F.col("hour")).cast("int").alias("weekend_hour_interaction"),
    )


def time_positions(df: DataFrame, ts: str = "datetime", tie=SEGMENT) -> DataFrame:
    """1-based global position in (ts, tie...) order without moving all rows to one partition.

    Rows are counted per timestamp; a running sum over that small table gives each timestamp's
    offset, and a row number inside each timestamp finishes the position.
    """
    per_ts = df.groupBy(ts).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_ts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, -1))
    ).select(ts, F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(ts).orderBy(*tie)
    return (
        df.join(offsets, ts)
        .withColumn("position", (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_offset")
    )


def chronological_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Label the first floor(share * n) rows in time order 'train' and the rest 'test'."""
    positioned = time_positions(features.select(*FEATURE_KEY))
    n = positioned.agg(F.count(F.lit(1)).alias("_total"))
    return positioned.crossJoin(n).select(
        *FEATURE_KEY, "position",
        F.when(F.col("position") <= F.floor(F.col("_total") * F.lit(train_share)), F.lit("train"))
        .otherwise(F.lit("test")).alias("split"),
    )


def expanding_folds(n: int, folds: int = 5):
    """Fold bounds of expanding-window validation: (fold, train_end, test_start, test_end), 1-based."""
    block = n // (folds + 1)
    out = []
    for i in range(1, folds + 1):
        start = n - (folds + 1 - i) * block + 1
        out.append((i, start - 1, start, start + block - 1))
    return out
