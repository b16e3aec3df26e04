"""Jobs over the scraper's arrival log: profiles, samples, the duration matrix and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.common import fresh_dir, read_table, stored
from metroflow.operators import features as feat
from metroflow.operators import ml, scraper
from metroflow.sources.files import export_segment_csv


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the stored arrival log."""
    return scraper.null_profile(read_table(spark, data_dir, "arrival_log"))


def latest_rows(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """The most recent `n` arrival rows by poll time."""
    return scraper.latest_rows(read_table(spark, data_dir, "arrival_log"), n)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A seeded simple random sample of exactly min(n, rows) arrival rows."""
    return scraper.sample_rows(read_table(spark, data_dir, "arrival_log"), n, seed)


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date hourly mean durations of every network segment."""
    return scraper.scraper_segment_matrix(read_table(spark, data_dir, "arrival_log"),
                                          read_table(spark, data_dir, "network_stations")).select(
        *scraper.MATRIX_KEY, *scraper.HOUR_COLUMNS)


def scraper_segment_matrix(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the duration matrix, export one CSV folder per segment under `csv`, and return what is stored."""
    path = out_path or fresh_dir(spark, "segment-matrix")
    matrix = stored(segment_matrix(spark, data_dir), f"{path}/matrix")
    export_segment_csv(matrix, f"{path}/csv")
    return matrix


def repair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival durations far from the scheduled run time replaced by the schedule."""
    return scraper.repair_outliers(read_table(spark, data_dir, "arrival_log"),
                                   read_table(spark, data_dir, "network_stations"))


def backfill_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration matrix lengthened by copying May days to earlier same-weekday dates."""
    return scraper.backfill_by_shift(segment_matrix(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly delay features from the arrival log."""
    return feat.feature_table(segment_matrix(spark, data_dir), read_table(spark, data_dir, "holidays"))


def feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the hourly delay features by date and return what is stored."""
    return stored(feature_rows(spark, data_dir), out_path or fresh_dir(spark, "features"), "date")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.dataset_summary(feature_rows(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str, station: str | None = None,
                  prev_station: str | None = None) -> DataFrame:
    """Mean delay per hour for one station pair; by default the pair with the most rows."""
    features = feature_rows(spark, data_dir)
    if station is not None and prev_station is not None:
        return feat.delay_by_hour(features, station, prev_station)
    pick = (
        features.groupBy("station", "prev_station").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "station", "prev_station").limit(1)
        .select(F.col("station").alias("_s"), F.col("prev_station").alias("_p"))
    )
    chosen = features.join(F.broadcast(pick), (F.col("station") == F.col("_s")) & (F.col("prev_station") == F.col("_p")))
    return chosen.groupBy("hour").agg(
        F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("rows")).orderBy("hour")


def historical_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.historical_means(feature_rows(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.chronological_split(feature_table(spark, data_dir))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (line, seq, station) of the network in line order."""
    return scraper.station_catalog(read_table(spark, data_dir, "network_stations"))


def impute_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration matrix with empty hours filled by the segment's scheduled run time."""
    return scraper.impute_by_schedule(segment_matrix(spark, data_dir),
                                      read_table(spark, data_dir, "network_stations"))


def training_matrix(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store a numeric matrix for outside model trainers under `matrix` and the codes of its stations under `codes`."""
    path = out_path or fresh_dir(spark, "training-matrix")
    durations = stored(segment_matrix(spark, data_dir), fresh_dir(spark, "durations"))
    codes = stored(ml.station_codes(durations), f"{path}/codes")
    return stored(ml.training_matrix(durations, codes), f"{path}/matrix")
