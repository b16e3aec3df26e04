"""Daily ETL of feed snapshots into the hourly segment fact table, and the reports built on it.

Plan shape: one scan of the snapshots, JSON parsing and explode inside one code-generated stage,
a partial (map-side) hash aggregate, one shuffle on the group key and the final aggregate. The
holiday calendar joins after aggregation as a size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.functions.columns import (
    INVALID_PREV_STATIONS,
    digits_or,
    hour_after_first_space,
    is_evening_rush,
    is_morning_rush,
    parse_wall_time,
    weekday_monday0,
)
from metroflow.sources.feed import feed_records, quarantine

SEGMENT_KEY = ["station", "prev_station", "line_id", "direction"]
FACT_KEY = ["date", "station", "prev_station", "line_id", "direction", "hour"]
FACT_COLUMNS = FACT_KEY + [
    "avg_duration", "min_duration", "max_duration", "sample_count", "dayofweek",
    "is_weekend", "is_holiday", "is_morning_rush", "is_evening_rush",
]


def segment_arrivals(records: DataFrame) -> DataFrame:
    """Typed arrival rows: segment names as exact text, duration (0 unless an integer), record hour."""
    return records.select(
        "snapshot_id", "item_index", "landed_at",
        F.col("landing_date").alias("date"),
        F.col("statnNm").alias("station"),
        F.col("arvlMsg3").alias("prev_station"),
        F.col("subwayId").alias("line_id"),
        F.col("updnLine").alias("direction"),
        digits_or(F.col("barvlDt"), 0).alias("duration"),
        hour_after_first_space(F.col("recptnDt")).alias("hour"),
        parse_wall_time(F.col("recptnDt")).alias("record_time"),
        # The collector writes a blank between date and time, landed envelopes a T.
        parse_wall_time(F.regexp_replace("collection_time", r"^([0-9-]{10})T", "$1 ")).alias("collected_at"),
    )


def valid_segment_rows(df: DataFrame, hour_col: str = "hour") -> DataFrame:
    """Keep service hours 5..23 and rows with a station and a real previous station."""
    prev = F.col("prev_station")
    return df.filter(
        F.col(hour_col).between(5, 23)
        & F.col("station").isNotNull() & (F.col("station") != "")
        & prev.isNotNull() & (prev != "") & ~prev.isin(*INVALID_PREV_STATIONS)
    )


def holiday_dates(holidays: DataFrame, calendar: str) -> DataFrame:
    """Distinct dates of one holiday list (`etl_calendar` or `feature_calendar`)."""
    return (
        holidays.filter(F.col(calendar))
        .select(F.col("holiday_date").alias("_holiday_date"))
        .distinct()
    )


def with_holiday_flag(df: DataFrame, holidays: DataFrame, calendar: str,
                      date_col: str = "date", out: str = "is_holiday") -> DataFrame:
    """Left join to a holiday list; the list is a calendar, broadcast after a row count."""
    days = broadcast_if_small(holiday_dates(holidays, calendar))
    return (
        df.join(days, F.col(date_col) == F.col("_holiday_date"), "left")
        .withColumn(out, F.col("_holiday_date").isNotNull())
        .drop("_holiday_date")
    )


def hourly_segment_stats(arrivals: DataFrame, holidays: DataFrame) -> DataFrame:
    """The daily fact table: one row per (date, segment, line, direction, hour).

    Mean rounded half-even to 2 places, min, max and count of duration, plus calendar flags.
    Repeated objects are counted again, as the collector landed them.
    """
    grouped = valid_segment_rows(arrivals).groupBy(*FACT_KEY).agg(
        F.bround(F.avg("duration"), 2).alias("avg_duration"),
        F.min("duration").cast("int").alias("min_duration"),
        F.max("duration").cast("int").alias("max_duration"),
        F.count(F.lit(1)).alias("sample_count"),
    )
    dow = weekday_monday0(F.col("date"))
    flagged = with_holiday_flag(grouped, holidays, "etl_calendar")
    return flagged.select(
        *FACT_KEY, "avg_duration", "min_duration", "max_duration", "sample_count",
        dow.alias("dayofweek"),
        (dow >= 5).alias("is_weekend"),
        "is_holiday",
        is_morning_rush(F.col("hour")).alias("is_morning_rush"),
        is_evening_rush(F.col("hour")).alias("is_evening_rush"),
    )


def daily_facts(snapshots: DataFrame, holidays: DataFrame) -> DataFrame:
    """Snapshots to the daily fact table in one plan."""
    return hourly_segment_stats(segment_arrivals(feed_records(snapshots)), holidays)


def snapshots_for_dates(snapshots: DataFrame, dates) -> DataFrame:
    """Restrict snapshots to the folder dates being processed (None keeps all)."""
    if dates is None:
        return snapshots
    wanted = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in dates]
    keys = [f"year={d.year:04d}/month={d.month:02d}/day={d.day:02d}/" for d in wanted]
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col("object_key").contains(k)
    return snapshots.filter(cond)


def write_by_date(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace exactly the partitions present in `df`; other dates stay; no rows writes nothing."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def run_daily_etl(snapshots: DataFrame, holidays: DataFrame, out_path: str,
                  quarantine_path: str, dates=None) -> DataFrame:
    """Build and store the fact table for `dates` (all when None), quarantining bad bodies.

    Each run replaces only the date partitions it produced, so reruns are idempotent.
    Returns the stored facts of the processed dates.
    """
    chosen = snapshots_for_dates(snapshots, dates)
    bad = quarantine(chosen).withColumn(
        "landing_date", F.regexp_extract("object_key", r"year=(\d{4})/month=(\d{2})/day=(\d{2})", 0)
    )
    write_by_date(bad, quarantine_path, "landing_date")
    facts = daily_facts(chosen, holidays)
    write_by_date(facts, out_path)
    stored = facts.sparkSession.read.schema(facts.schema).parquet(out_path)
    if dates is not None:
        wanted = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in dates]
        stored = stored.filter(F.col("date").isin(wanted))
    return stored.select(*FACT_COLUMNS)


def hourly_delay_stats(records: DataFrame) -> DataFrame:
    """Hourly statistics keyed on the body's collection time, with delay against the usual level.

    baseline is the mean of avg_duration over rows of the same segment, hour and weekday.
    """
    rows = segment_arrivals(records).filter(F.col("collected_at").isNotNull()).withColumn(
        "date", F.to_date("collected_at")
    ).withColumn("hour", F.hour("collected_at"))
    key = ["date", "hour", "station", "prev_station", "line_id", "direction"]
    grouped = valid_segment_rows(rows).groupBy(*key).agg(
        F.avg("duration").alias("avg_duration"),
        F.stddev_samp("duration").alias("stddev_duration"),
        F.count(F.lit(1)).alias("sample_count"),
    ).withColumn("dayofweek", weekday_monday0(F.col("date")))
    usual = Window.partitionBy("station", "prev_station", "line_id", "direction", "hour", "dayofweek")
    return grouped.withColumn("baseline", F.avg("avg_duration").over(usual)).withColumn(
        "delay", F.col("avg_duration") - F.col("baseline")
    ).select(*key, "avg_duration", "stddev_duration", "sample_count", "dayofweek", "baseline", "delay")


def quality_report(facts: DataFrame) -> DataFrame:
    """Six data-quality rules over the fact table: rule, observed value and verdict."""
    def filled(c):
        return F.avg(F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1.0).otherwise(0.0))

    totals = facts.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        filled("station").alias("station_complete"),
        filled("prev_station").alias("prev_station_complete"),
        F.avg("avg_duration").cast("double").alias("mean_duration"),
        F.avg(F.when(F.col("hour").between(5, 23), 1.0).otherwise(0.0)).alias("hour_range"),
    )
    keys = facts.groupBy("station", "prev_station", "date", "hour").agg(F.count(F.lit(1)).alias("n"))
    unique = keys.agg(
        F.try_divide(F.sum(F.when(F.col("n") == 1, 1).otherwise(0)), F.sum("n"))
        .cast("double").alias("key_uniqueness")
    )
    wide = totals.crossJoin(unique)
    rules = [
        ("row_count", F.col("row_count") > 1000),
        ("station_complete", F.col("station_complete") == 1.0),
        ("prev_station_complete", F.col("prev_station_complete") == 1.0),
        ("mean_duration", F.col("mean_duration").between(30, 300)),
        ("hour_range", F.col("hour_range") == 1.0),
        ("key_uniqueness", F.col("key_uniqueness") > 0.95),
    ]
    rows = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("observed"),
                 F.coalesce(cond, F.lit(False)).alias("passed"))
        for name, cond in rules
    ])
    return wide.select(F.inline(rows))


def failed_rules(report: DataFrame) -> DataFrame:
    """The alert output of the quality report: rules that did not pass."""
    return report.filter(~F.col("passed"))


def segment_series(facts: DataFrame, station: str, direction: str, first_date, last_date) -> DataFrame:
    """Fact rows of one station and direction between two dates (inclusive); pushed to the scan."""
    return facts.filter(
        (F.col("station") == F.lit(station)) & (F.col("direction") == F.lit(direction))
        & F.col("date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    )


def top_delayed_segments(delay_stats: DataFrame, as_of, days: int = 7, top: int = 10) -> DataFrame:
    """The `top` station pairs with the highest mean delay in the `days` days before `as_of`."""
    end = F.lit(as_of).cast("date")
    recent = delay_stats.filter((F.col("date") >= F.date_sub(end, days)) & (F.col("date") < end))
    ranked = recent.groupBy("station", "prev_station").agg(
        F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("mean_delay").desc_nulls_last(), F.col("station").asc(), F.col("prev_station").asc()]
    top_rows = ranked.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station", "prev_station", "mean_delay", "rows",
    )


def fact_timestamp(facts: DataFrame) -> DataFrame:
    """Add ts = date + hour to fact rows."""
    return facts.withColumn(
        "ts", F.try_make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"),
                                       F.col("hour"), F.lit(0), F.lit(0))
    )


def forward_fill(facts: DataFrame) -> DataFrame:
    """Each series on a regular hourly grid from its first to last hour, gaps filled forward."""
    obs = fact_timestamp(facts).select(*SEGMENT_KEY, "ts", F.col("avg_duration").alias("observed"))
    span = obs.groupBy(*SEGMENT_KEY).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = span.select(
        *SEGMENT_KEY, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )
    cond = [grid[c].eqNullSafe(obs[c]) for c in SEGMENT_KEY] + [grid["ts"] == obs["ts"]]
    joined = grid.join(obs, cond, "left").select(*[grid[c] for c in SEGMENT_KEY], grid["ts"], "observed")
    w = Window.partitionBy(*SEGMENT_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("filled", F.last("observed", ignorenulls=True).over(w))
