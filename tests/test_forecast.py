import datetime as dt
import math

import numpy as np

from metroflow.operators import forecast as fc


def test_holt_winters_follows_definition():
    m = 4
    y = np.array([10, 12, 14, 12, 11, 13, 15, 13, 12, 14, 16, 14], dtype=float)
    level = y[:m].mean()
    season = list(y[:m] - level)
    for t in range(m, len(y)):
        new = 0.3 * (y[t] - season[t - m]) + 0.7 * level
        season.append(0.1 * (y[t] - new) + 0.9 * season[t - m])
        level = new
    expected = [level + season[len(y) - 1 + h - m * math.ceil(h / m)] for h in range(1, 7)]
    assert np.allclose(fc.holt_winters(y, 6, m), expected)


def test_smoothing_as_expressions_picks_the_best_constants(spark):
    draw = np.random.default_rng(5)
    jumps = np.where(np.arange(133) < 60, 100.0, 160.0) + draw.normal(0, 1, 133)  # a made-up level shift
    noise = 100 + draw.normal(0, 10, 133)
    wanted = {("jumps", "1001"): jumps, ("noise", None): noise}
    rows = [(name, "P", line, "up", dt.datetime(2024, 3, 4) + dt.timedelta(hours=i), float(v))
            for (name, line), y in wanted.items() for i, v in enumerate(y)]
    rows += [("short", "P", "1001", "up", dt.datetime(2024, 3, 4) + dt.timedelta(hours=i), 1.0) for i in range(46)]
    series = spark.createDataFrame(rows[::-1], "station string, prev_station string, line_id string, direction string, ts timestamp_ntz, y double")

    def found(**options):
        out = {}
        for r in fc.smoothed_forecasts(series, **options).orderBy("ts").collect():
            out.setdefault((r.station, r.line_id), []).append(r.yhat)
        return out

    plain, tuned = found(), found(settings=[(0.02, 0.1), (0.9, 0.1)])
    assert plain.keys() == tuned.keys() == wanted.keys()  # too short a series is left out
    for key, y in wanted.items():
        assert np.allclose(plain[key], fc.holt_winters(y[:106], 27))
        assert np.allclose(tuned[key], fc.holt_winters(y[:106], 27, alpha=0.9 if key[0] == "jumps" else 0.02))


def test_harmonic_recovers_a_pure_daily_wave():
    m = 19
    t = np.arange(5 * m)
    y = 100 + 5 * np.sin(2 * np.pi * t / m) - 2 * np.cos(4 * np.pi * t / m)
    pred = fc.harmonic(y[:4 * m], m, m, 3)
    assert np.allclose(pred, y[4 * m:], atol=1e-8)


def test_sarima_forecast_is_finite_and_sized():
    rng = np.random.default_rng(1)
    m = 19
    t = np.arange(20 * m)
    y = 150 + 10 * np.sin(2 * np.pi * t / m) + rng.normal(0, 1, len(t))
    pred = fc.sarima(y, 2 * m, m)
    assert len(pred) == 2 * m and np.all(np.isfinite(pred))
    assert np.mean(np.abs(pred - (150 + 10 * np.sin(2 * np.pi * np.arange(20 * m, 22 * m) / m)))) < 5


def simulated(terms, length, m, seed=3):
    """A made-up seasonal series whose double differences follow the given coefficients."""
    ar, season_ar, ma, season_ma = terms
    e = np.random.default_rng(seed).normal(0, 1, length)
    w, at = np.zeros(length), lambda x, t: x[t] if t >= 0 else 0.0
    for t in range(length):
        w[t] = (ar * at(w, t - 1) + season_ar * at(w, t - m) - ar * season_ar * at(w, t - m - 1)
                + e[t] + ma * at(e, t - 1) + season_ma * at(e, t - m) + ma * season_ma * at(e, t - m - 1))
    y = list(100 + np.sin(np.arange(m + 1)))
    for step in w:
        y.append(step + y[-1] + y[-m] - y[-m - 1])
    return np.array(y), w, e


def test_sarima_recovers_known_coefficients():
    terms = np.array([0.5, 0.3, -0.7, -0.6])
    y, w, e = simulated(terms, 4000, 19)
    assert np.allclose(fc.sarima_innovations(w, terms, 19), e)
    assert np.allclose(fc.sarima_terms(w, 19), terms, atol=0.1)


def test_sarima_fits_series_of_two_seasons_and_flat_ones():
    y, _, _ = simulated((0.5, 0.3, -0.7, -0.6), 18, 19)
    assert len(y) == 38 and np.all(np.isfinite(fc.sarima(y, 500)))
    assert np.allclose(fc.sarima(np.full(38, 7.0), 40), 7.0)


def test_next_day_is_forecast_by_the_best_model(spark):
    days = [dt.datetime(2024, 3, 4) + dt.timedelta(days=d) for d in range(4)]
    rows = [(name, "P", line, "up", day + dt.timedelta(hours=h), 100.0 + h + n)
            for name, line, held in (("A", "1001", 4), ("B", None, 3), ("C", "1001", 4))
            for n, day in enumerate(days[:held]) for h in range(5, 24)]
    series = spark.createDataFrame(rows, "station string, prev_station string, line_id string, direction string, ts timestamp_ntz, y double")
    scores = [("A", "1001", "sarima", 1.0), ("A", "1001", "holt_winters", 1.0000005), ("A", "1001", "harmonic", 2.0),
              ("B", None, "harmonic", 1.0), ("B", None, "sarima", 3.0)]
    metrics = spark.createDataFrame([(s, "P", line, "up", m, v) for s, line, m, v in scores],
                                    "station string, prev_station string, line_id string, direction string, model string, mae double")
    found = {}
    for r in fc.next_day_forecasts(series, metrics, dt.date(2024, 3, 8)).orderBy("ts").collect():
        found.setdefault((r.station, r.model), []).append((r.ts, r.yhat))
    hours = [dt.datetime(2024, 3, 8, h) for h in range(5, 24)]
    values = lambda name: np.array([r[5] for r in rows if r[0] == name])
    assert {k: [ts for ts, _ in v] for k, v in found.items()} == {("A", "holt_winters"): hours, ("B", "harmonic"): hours}
    assert np.allclose([v for _, v in found["A", "holt_winters"]], fc.holt_winters(values("A"), 19))
    assert np.allclose([v for _, v in found["B", "harmonic"]], fc.harmonic(values("B"), 38)[19:])  # a day without data lies between


def test_backtest_covers_every_long_segment(spark, small_dir):
    from metroflow.plans import feed_jobs
    facts = feed_jobs.fact_table(spark, small_dir)
    series = fc.segment_series(facts).cache()
    metrics = fc.backtest_metrics(fc.forecasts(series)).collect()
    lengths = {tuple(r[:4]): r.n for r in series.groupBy(*fc.SEGMENT).count().withColumnRenamed("count", "n").collect()}
    eligible = {k for k, n in lengths.items() if n - math.ceil(0.2 * n) >= 2 * fc.PERIOD}
    by_seg = {}
    for r in metrics:
        by_seg.setdefault(tuple(r[:4]), set()).add(r.model)
    assert set(by_seg) == eligible
    assert all(v == set(fc.MODELS) for v in by_seg.values())
