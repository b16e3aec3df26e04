"""Forecast jobs over the daily fact table's hourly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.common import fresh_dir, stored
from metroflow.operators import forecast as fc
from metroflow.plans.feed_jobs import stored_facts

OUT = ["station", "prev_station", "line_id", "direction", "ts", "yhat"]


def _forecasts(spark, data_dir, models):
    return fc.forecasts(fc.segment_series(stored_facts(spark, data_dir)), models)


def holt_winters_forecast(spark: SparkSession, data_dir: str, settings=((0.3, 0.1),)) -> DataFrame:
    """Held-out forecasts by exponential smoothing; of several pairs of constants each segment takes its best."""
    return fc.smoothed_forecasts(fc.segment_series(stored_facts(spark, data_dir)), settings)


def harmonic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir, ["harmonic"]).select(*OUT)


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir, ["sarima"]).select(*OUT)


def forecast_backtest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Accuracy of the three forecasters per segment; publishes the best model's forecast table."""
    all_fc = stored(_forecasts(spark, data_dir, fc.MODELS), fresh_dir(spark, "held-out-forecasts"))
    metrics = fc.backtest_metrics(all_fc)
    fc.best_model_forecasts(all_fc, metrics).write.mode("overwrite").parquet(out_path or fresh_dir(spark, "forecasts"))
    return metrics


def next_day_forecast(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store each segment's hourly durations for the day after the last facts, by the model that did best on its tail."""
    facts = stored_facts(spark, data_dir)
    series = stored(fc.segment_series(facts), fresh_dir(spark, "series"))
    last = facts.agg(F.max("date")).first()[0] or dt.date.min  # no facts, no series
    metrics = fc.backtest_metrics(fc.forecasts(series))
    return stored(fc.next_day_forecasts(series, metrics, last + dt.timedelta(days=1)), out_path or fresh_dir(spark, "next-day"))
