"""Per-segment hourly duration forecasts and their backtest.

Spark builds every segment's regular series (dates x service hours, gaps filled with the segment's
mean) and the holdout split; each segment's fit then runs as one pandas group, since smoothing
recursions and small least-squares fits are sequential per series. Accuracy is aggregated in Spark.
Exponential smoothing alone also runs as array expressions.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflow.functions.columns import SERVICE_HOURS

SEGMENT = ["station", "prev_station", "line_id", "direction"]
PERIOD = len(SERVICE_HOURS)
MODELS = ("holt_winters", "harmonic", "sarima")

FORECAST_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("prev_station", T.StringType()),
    T.StructField("line_id", T.StringType()), T.StructField("direction", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("yhat", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("n_train", T.IntegerType()), T.StructField("n_test", T.IntegerType()),
])


def segment_series(facts: DataFrame) -> DataFrame:
    """(segment, ts, y): every service hour of every date from a segment's first to last date.

    Missing points take the mean of the segment's observed points.
    """
    span = facts.groupBy(*SEGMENT).agg(F.min("date").alias("d0"), F.max("date").alias("d1"),
                                       F.avg("avg_duration").alias("mean_y"))
    grid = span.select(*SEGMENT, "mean_y", F.explode(F.sequence("d0", "d1")).alias("date")).select(
        *SEGMENT, "mean_y", "date", F.explode(F.array(*[F.lit(h) for h in SERVICE_HOURS])).alias("hour"))
    obs = facts.select(*SEGMENT, "date", "hour", F.col("avg_duration").alias("obs"))
    cond = [grid[c].eqNullSafe(obs[c]) for c in SEGMENT] + [grid["date"] == obs["date"], grid["hour"] == obs["hour"]]
    joined = grid.join(obs, cond, "left")
    ts = F.try_make_timestamp_ntz(F.year(grid["date"]), F.month(grid["date"]), F.dayofmonth(grid["date"]),
                                  grid["hour"], F.lit(0), F.lit(0))
    return joined.select(*[grid[c] for c in SEGMENT], ts.alias("ts"),
                         F.coalesce(F.col("obs"), F.col("mean_y")).cast("double").alias("y"))


def holt_winters(y_train: np.ndarray, horizon: int, m: int = PERIOD, alpha: float = 0.3,
                 gamma: float = 0.1) -> np.ndarray:
    """Additive seasonal exponential smoothing without trend, started from the first season."""
    level = float(np.mean(y_train[:m]))
    season = list(y_train[:m] - level)
    for t in range(m, len(y_train)):
        new_level = alpha * (y_train[t] - season[t - m]) + (1 - alpha) * level
        season.append(gamma * (y_train[t] - new_level) + (1 - gamma) * season[t - m])
        level = new_level
    last = len(y_train) - 1
    return np.array([level + season[last + h - m * math.ceil(h / m)] for h in range(1, horizon + 1)])


def harmonic_design(t: np.ndarray, m: int, k: int) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float)]
    for j in range(1, k + 1):
        cols += [np.sin(2 * np.pi * j * t / m), np.cos(2 * np.pi * j * t / m)]
    return np.column_stack(cols)


def harmonic(y_train: np.ndarray, horizon: int, m: int = PERIOD, k: int = 3) -> np.ndarray:
    """Constant plus K daily harmonics by least squares (minimum-norm when rank-deficient)."""
    n = len(y_train)
    coef, *_ = np.linalg.lstsq(harmonic_design(np.arange(n), m, k), y_train, rcond=None)
    return harmonic_design(np.arange(n, n + horizon), m, k) @ coef


def sarima_innovations(w: np.ndarray, terms: np.ndarray, m: int) -> np.ndarray:
    """What (1 - ar B)(1 - AR B^m) w = (1 + ma B)(1 + MA B^m) e leaves as e, with nothing before the first point."""
    ar, season_ar, ma, season_ma = terms
    e = w.astype(float)
    e[1:] -= ar * w[:-1]
    e[m:] -= season_ar * e[:-m].copy()
    for lo in range(m, len(e), m):
        e[lo:lo + m] -= season_ma * e[lo - m:lo][:len(e) - lo]
    return np.convolve(e, (-ma) ** np.arange(len(e)))[:len(e)]


def sarima_terms(w: np.ndarray, m: int, steps: int = 40) -> np.ndarray:
    """The four coefficients (ar, seasonal ar, ma, seasonal ma) with the least squared innovations.

    Damped Gauss-Newton steps; coefficients stay within (-0.98, 0.98), so that forecasts neither explode nor
    depend on the far past.
    """
    bound = lambda free: 0.98 * np.tanh(free)
    left = lambda free: sarima_innovations(w, bound(free), m)
    free, damping = np.array([0.1, 0.1, -0.3, -0.5]), 1e-3
    e = left(free)
    for _ in range(steps):
        slope = np.column_stack([(left(free + shift) - e) / 1e-5 for shift in 1e-5 * np.eye(4)])
        square = slope.T @ slope
        step = np.linalg.solve(square + damping * np.diag(np.diag(square) + 1e-9) + 1e-12 * np.eye(4), -slope.T @ e)
        tried = left(free + np.clip(step, -1, 1))
        gain = e @ e - tried @ tried
        if gain > 0:
            free, damping = free + np.clip(step, -1, 1), damping / 5
            if gain <= 1e-9 * (e @ e):
                break
            e = tried
        else:
            damping *= 10
            if damping > 1e8:
                break
    return bound(free)


def sarima(y_train: np.ndarray, horizon: int, m: int = PERIOD) -> np.ndarray:
    """Seasonal ARIMA (1,1,1)(1,1,1)_m by conditional least squares, for any series of two seasons or more.

    The series is differenced over one step and one season, the coefficients are fitted to it, and forecasts
    set future innovations to zero and undo the differences.
    """
    y = np.asarray(y_train, dtype=float)
    w = y[m + 1:] - y[m:-1] - y[1:-m] + y[:-m - 1]
    ar, season_ar, ma, season_ma = terms = sarima_terms(w, m)
    before = np.zeros(m + 1)
    w_ext, e_ext, y_ext = [*before, *w], [*before, *sarima_innovations(w, terms, m)], list(y)
    for _ in range(horizon):
        w_ext.append(ar * w_ext[-1] + season_ar * w_ext[-m] - ar * season_ar * w_ext[-m - 1]
                     + ma * e_ext[-1] + season_ma * e_ext[-m] + ma * season_ma * e_ext[-m - 1])
        e_ext.append(0.0)
        y_ext.append(w_ext[-1] + y_ext[-1] + y_ext[-m] - y_ext[-m - 1])
    return np.array(y_ext[len(y):])


def predict(model: str, y: np.ndarray, horizon: int, m: int = PERIOD, alpha: float = 0.3, gamma: float = 0.1,
            k: int = 3) -> np.ndarray:
    """The next `horizon` points after the series `y` by one of MODELS."""
    if model == "holt_winters":
        return holt_winters(y, horizon, m, alpha, gamma)
    if model == "harmonic":
        return harmonic(y, horizon, m, k)
    return sarima(y, horizon, m)


def ship_by_value() -> None:
    """Serialise this module's functions by value, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _forecaster(models, m, alpha, gamma, k, test_share):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        y = pdf["y"].to_numpy(dtype=float)
        n = len(y)
        n_test = math.ceil(test_share * n)
        n_train = n - n_test
        if n_train < 2 * m or n_test == 0:
            return pd.DataFrame(columns=FORECAST_SCHEMA.fieldNames())
        train, test_ts, test_y = y[:n_train], pdf["ts"].to_numpy()[n_train:], y[n_train:]
        out = []
        for name in models:
            yhat = predict(name, train, n_test, m, alpha, gamma, k)
            part = pd.DataFrame({"ts": test_ts, "yhat": yhat.astype(float), "y": test_y})
            part["model"] = name
            out.append(part)
        res = pd.concat(out, ignore_index=True)
        for c in SEGMENT:
            res[c] = pdf[c].iloc[0]
        res["n_train"] = n_train
        res["n_test"] = n_test
        return res[FORECAST_SCHEMA.fieldNames()]
    return run


def forecasts(series: DataFrame, models=MODELS, m: int = PERIOD, alpha: float = 0.3, gamma: float = 0.1,
              k: int = 3, test_share: float = 0.2) -> DataFrame:
    """Held-out forecasts of every segment with enough history, one row per model and point."""
    ship_by_value()
    fn = _forecaster(tuple(models), m, alpha, gamma, k, test_share)
    return series.groupBy(*SEGMENT).applyInPandas(fn, FORECAST_SCHEMA)


def smoothed_forecasts(series: DataFrame, settings=((0.3, 0.1),), m: int = PERIOD, test_share: float = 0.2) -> DataFrame:
    """Held-out Holt-Winters forecasts (segment, ts, yhat), computed without Python workers.

    `settings` are pairs of smoothing constants for level and season. Each segment uses the pair with the least
    squared error of its one-step forecasts within the training points.
    """
    points = series.groupBy(*SEGMENT).agg(F.sort_array(F.collect_list(F.struct("ts", "y"))).alias("points"))
    held = F.ceil(F.lit(test_share) * F.size("points")).cast("int")
    trained = F.size("points") - F.col("held")
    parts = points.withColumn("held", held).where((trained >= 2 * m) & (F.col("held") > 0)).select(
        *SEGMENT, F.slice("points.y", 1, trained).alias("train"), F.slice("points.ts", trained + 1, F.col("held")).alias("ts"))
    first = F.slice("train", 1, m)
    mean = F.aggregate(first, F.lit(0.0), lambda total, y: total + y) / m
    start = F.struct(F.lit(0.0).alias("error"), mean.alias("level"), F.transform(first, lambda y: y - mean).alias("season"))

    def fitted(alpha: float, gamma: float) -> F.Column:
        def step(state, y):  # `season` holds the last m terms, oldest first
            term = F.get(state["season"], 0)
            level = alpha * (y - term) + (1 - alpha) * state["level"]
            new_term = gamma * (y - level) + (1 - gamma) * term
            return F.struct((state["error"] + F.pow(y - state["level"] - term, F.lit(2.0))).alias("error"), level.alias("level"),
                            F.concat(F.slice(state["season"], 2, m - 1), F.array(new_term)).alias("season"))

        def ahead(state):
            steps = F.sequence(F.lit(0), F.size("ts") - 1)
            return F.struct(state["error"].alias("error"), F.transform(
                steps, lambda h: state["level"] + F.get(state["season"], h % m)).alias("yhat"))

        return F.aggregate(F.slice("train", m + 1, F.size("train")), start, step, ahead)

    best = F.array_min(F.array(*[fitted(*pair) for pair in settings]))["yhat"]
    return parts.select(*SEGMENT, F.inline(F.arrays_zip(F.col("ts"), best.alias("yhat"))))


def backtest_metrics(fc: DataFrame) -> DataFrame:
    """Accuracy per segment and model: mae, mse, rmse and mape (over points with actual > 0)."""
    err = F.col("yhat") - F.col("y")
    out = fc.groupBy(*SEGMENT, "model").agg(
        F.first("n_train").alias("n_train"), F.first("n_test").alias("n_test"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.avg(F.when(F.col("y") > 0, F.abs(err) / F.col("y"))).alias("mape"))
    return out.select(*SEGMENT, "model", "n_train", "n_test", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape")


def best_models(metrics: DataFrame) -> DataFrame:
    """The model with the lowest mae per segment; of those within 1e-6 of it, the first by name."""
    scores = metrics.groupBy(*SEGMENT).agg(F.collect_list(F.struct("model", "mae")).alias("scores"))
    lowest = F.array_min(F.transform("scores", lambda s: s["mae"]))
    return scores.select(*SEGMENT, F.array_min(F.filter("scores", lambda s: s["mae"] <= lowest + 1e-6))["model"].alias("model"))


def with_best_model(rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows of the segments that have metrics, with their best model as `best`; null names match."""
    best = best_models(metrics).select(*[F.col(c).alias(f"_{c}") for c in SEGMENT], F.col("model").alias("best"))
    return rows.join(best, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SEGMENT]).select(*rows.columns, "best")


def best_model_forecasts(fc: DataFrame, metrics: DataFrame) -> DataFrame:
    """Forecast table (segment, ts, yhat) of each segment's most accurate model."""
    return with_best_model(fc, metrics).where("model = best").select(*SEGMENT, "ts", "yhat")


def next_day_forecasts(series: DataFrame, metrics: DataFrame, day: dt.date) -> DataFrame:
    """Forecast of every service hour of `day` per segment with metrics: (segment, ts, model, yhat).

    The segment's best model is fitted anew on its whole series. A series that ends before the eve of `day` is
    forecast across the gap.
    """
    ship_by_value()

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        days = (pd.Timestamp(day) - pdf["ts"].iloc[-1].normalize()).days
        model = pdf["best"].iloc[0]
        out = pd.DataFrame({"ts": [pd.Timestamp(day) + pd.Timedelta(hours=h) for h in SERVICE_HOURS]})
        for c in SEGMENT:
            out[c] = pdf[c].iloc[0]
        out["model"] = model
        out["yhat"] = predict(model, pdf["y"].to_numpy(dtype=float), days * PERIOD)[-PERIOD:]
        return out[[*SEGMENT, "ts", "model", "yhat"]]

    return with_best_model(series, metrics).groupBy(*SEGMENT).applyInPandas(
        refit, "station string, prev_station string, line_id string, direction string, ts timestamp_ntz, model string, yhat double")
