import datetime as dt

from pyspark.sql import functions as F

from metroflow.operators import features as feat
from metroflow.operators.scraper import HOUR_COLUMNS

SEG = ("A", "P", 1, "하행")


def matrix(spark, rows):
    schema = "date date, line int, station string, prev_station string, direction string, " + ", ".join(
        f"{h} double" for h in HOUR_COLUMNS)
    return spark.createDataFrame(rows, schema)


def row(date, station, values):
    hours = [None] * 19
    for h, v in values.items():
        hours[h - 5] = v
    return (date, 1, station, "P", "하행", *hours)


def holidays(spark):
    return spark.createDataFrame([], "holiday_date date, name string, etl_calendar boolean, feature_calendar boolean")


def test_imputation_uses_filled_values_for_the_hour_mean(spark):
    mon1, mon2 = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    m = matrix(spark, [row(mon1, "A", {5: 100.0}), row(mon2, "A", {}), row(mon1, "B", {5: 160.0}),
                       row(mon1, "C", {})])
    got = {(r.station, r.date): r.h05 for r in feat.impute_by_group(m).collect()}
    assert got[("A", mon2)] == 100.0
    assert got[("C", mon1)] == 120.0


def test_rolling_mean_and_lags(spark):
    day = dt.date(2024, 3, 4)
    m = matrix(spark, [row(day, "A", {5: 100.0, 6: 110.0, 7: 150.0, 8: 160.0})])
    ft = feat.feature_table(m, holidays(spark)).filter(F.col("hour") <= 8).orderBy("datetime").collect()
    assert [r.duration_rolling_mean_3 for r in ft] == [100.0, 105.0, 120.0, 140.0]
    assert [r.duration_lag_1 for r in ft] == [None, 100.0, 110.0, 150.0]
    assert ft[0].dayofweek == 0 and ft[0].dayofweek_name == "Monday"


def test_delay_flags(spark):
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    m = matrix(spark, [row(d1, "A", {h: 100.0 for h in range(5, 24)}),
                       row(d2, "A", {**{h: 100.0 for h in range(5, 24)}, 9: 160.0})])
    ft = {(r.date, r.hour): r for r in feat.feature_table(m, holidays(spark)).collect()}
    r = ft[(d2, 9)]
    assert r.delay == 30.0 and r.is_delayed == 1 and r.is_severe_delay == 0
    assert ft[(d2, 8)].is_delayed == 0 and ft[(d2, 9)].is_morning_rush == 1 and ft[(d2, 22)].is_late_night == 1


def test_expanding_folds():
    folds = feat.expanding_folds(20)
    assert [f[1] for f in folds] == [5, 8, 11, 14, 17]
    assert all(f[3] - f[2] + 1 == 3 for f in folds)


def test_chronological_split_is_time_ordered(spark, small_dir):
    from metroflow.plans import scraper_jobs
    split = scraper_jobs.chronological_split(spark, small_dir).cache()
    n = split.count()
    positions = sorted(r.position for r in split.select("position").collect())
    assert positions == list(range(1, n + 1))
    last_train = split.filter(F.col("split") == "train").agg(F.max("datetime")).first()[0]
    first_test = split.filter(F.col("split") == "test").agg(F.min("datetime")).first()[0]
    assert last_train <= first_test
    assert split.filter(F.col("split") == "train").count() == int(n * 0.8)
