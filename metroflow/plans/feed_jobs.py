"""Jobs over landed collector snapshots: the daily fact table and the reports built on it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.common import fresh_dir, read_table, stored
from metroflow.operators import delays, etl
from metroflow.operators.features import past_only_features as earlier_hours_features
from metroflow.sources.feed import feed_records, land_envelopes, landed_envelopes, normalize_responses, raw_arrivals

# Names under which the arrival tables are registered.
RAW_TABLE, PROCESSED_TABLE = "subway_raw", "subway_processed"

# Default report parameters.
TOP_DELAY_AS_OF = _dt.date(2024, 5, 27)
SERIES_FIRST_DATE = _dt.date(2024, 4, 1)
SERIES_LAST_DATE = _dt.date(2024, 4, 30)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily hourly segment fact table over all landed snapshots."""
    return etl.daily_facts(read_table(spark, data_dir, "feed_snapshots"),
                           read_table(spark, data_dir, "holidays"))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table, stored first, for jobs that read it more than once."""
    return stored(fact_table(spark, data_dir), fresh_dir(spark, "facts"))


def daily_segment_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly segment fact table by date, set unparseable bodies aside, and return what is stored."""
    folder = fresh_dir(spark, "daily-etl")
    return etl.run_daily_etl(read_table(spark, data_dir, "feed_snapshots"), read_table(spark, data_dir, "holidays"),
                             f"{folder}/facts", f"{folder}/quarantine")


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut upstream responses to the collector's envelope, land them by day, and return what has landed."""
    folder = fresh_dir(spark, "landing")
    land_envelopes(normalize_responses(read_table(spark, data_dir, "feed_responses")), folder)
    return landed_envelopes(spark, folder)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw and processed arrival tables under their names and count what each date holds."""
    records = feed_records(read_table(spark, data_dir, "feed_snapshots"))
    number = lambda c: F.when(F.col(c).rlike("^-?[0-9]+$"), F.col(c).try_cast("int"))
    day = F.col("landing_date")
    raw = raw_arrivals(records).filter(day.isNotNull()).select(
        "collection_time", F.col("statn_nm").alias("station"), F.col("arvl_msg3").alias("prev_station"),
        number("subway_id").alias("line_id"), F.col("updn_line").alias("direction"),
        number("barvl_dt").alias("arrival_time"), number("arvl_cd").alias("arrival_code"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))
    processed = etl.hourly_delay_stats(records).select(
        "station", "prev_station", number("line_id").alias("line_id"), "direction", "hour", "avg_duration",
        F.col("stddev_duration").alias("std_duration"), "sample_count", "delay", "date")
    for name, table, parts in ((RAW_TABLE, raw, ["year", "month", "day"]), (PROCESSED_TABLE, processed, ["date"])):
        table.write.mode("overwrite").partitionBy(*parts).option("path", fresh_dir(spark, name)).saveAsTable(name)

    def held(name, date):
        return spark.table(name).groupBy(date.alias("partition_date")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("station").alias("stations")).select(
            F.lit(name).alias("table_name"), "partition_date", "row_count", "stations")

    return held(RAW_TABLE, F.make_date("year", "month", "day")).unionByName(held(PROCESSED_TABLE, F.col("date")))


def hourly_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics keyed on collection time with spread and delay against the usual level."""
    return etl.hourly_delay_stats(feed_records(read_table(spark, data_dir, "feed_snapshots")))


def quality_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Six quality rules checked against the fact table; those that failed are stored under `alerts`."""
    path = out_path or fresh_dir(spark, "quality")
    report = stored(etl.quality_report(stored_facts(spark, data_dir)), f"{path}/report")
    etl.failed_rules(report).write.json(f"{path}/alerts")
    return report


def busiest_station_direction(facts: DataFrame) -> DataFrame:
    """One row: the (station, direction) with the most fact rows, ties by station then direction."""
    counts = facts.groupBy("station", "direction").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "station", "direction").limit(1).select(
        F.col("station").alias("_s"), F.col("direction").alias("_d"))


def segment_series(spark: SparkSession, data_dir: str, station: str | None = None,
                   direction: str | None = None, first_date=SERIES_FIRST_DATE,
                   last_date=SERIES_LAST_DATE) -> DataFrame:
    """One station and direction over a date range; by default the busiest station and direction."""
    if station is not None and direction is not None:
        return etl.segment_series(fact_table(spark, data_dir), station, direction, first_date, last_date)
    facts = stored_facts(spark, data_dir).select(*etl.FACT_COLUMNS)
    pick = busiest_station_direction(facts)
    return (
        facts.join(F.broadcast(pick), (facts["station"] == pick["_s"]) & (facts["direction"] == pick["_d"]))
        .filter(F.col("date").between(F.lit(first_date), F.lit(last_date)))
        .select(*etl.FACT_COLUMNS)
    )


def top_delayed_segments(spark: SparkSession, data_dir: str, as_of=TOP_DELAY_AS_OF) -> DataFrame:
    """The ten station pairs with the highest mean delay over the week before `as_of`."""
    return etl.top_delayed_segments(hourly_delay_stats(spark, data_dir), as_of)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on an hourly grid with gaps filled from the last observed hour."""
    return etl.forward_fill(stored_facts(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late every line and the whole network run each hour, and which segment is worst."""
    return delays.delay_overview(hourly_delay_stats(spark, data_dir))


def delay_alerts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store one alert per spell of severe delay: rows under `alerts`, JSON messages under `messages`."""
    path = out_path or fresh_dir(spark, "delay-alerts")
    alerts = stored(delays.delay_alerts(hourly_delay_stats(spark, data_dir)), f"{path}/alerts")
    alerts.write.json(f"{path}/messages")
    return alerts


def past_only_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store delay features that know earlier hours only, by date."""
    return stored(earlier_hours_features(fact_table(spark, data_dir)), out_path or fresh_dir(spark, "past-features"), "date")
