import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from metroflow.operators import features as feat
from metroflow.operators import forecast as fc
from metroflow.operators import graph
from metroflow.operators.scraper import HOUR_COLUMNS

finite = st.floats(min_value=1, max_value=500, allow_nan=False, allow_infinity=False)


@settings(max_examples=30, deadline=None)
@given(st.lists(finite, min_size=40, max_size=120), st.integers(min_value=1, max_value=12))
def test_holt_winters_constant_series_stays_constant(values, horizon):
    y = np.full(len(values), values[0])
    assert np.allclose(fc.holt_winters(y, horizon, 19), values[0])


@settings(max_examples=30, deadline=None)
@given(st.lists(finite, min_size=40, max_size=120), st.integers(min_value=1, max_value=40))
def test_harmonic_forecast_length_and_level(values, horizon):
    y = np.array(values)
    pred = fc.harmonic(y, horizon, 19, 3)
    assert len(pred) == horizon and np.all(np.isfinite(pred))
    fitted_mean = fc.harmonic_design(np.arange(len(y)), 19, 3) @ np.linalg.lstsq(
        fc.harmonic_design(np.arange(len(y)), 19, 3), y, rcond=None)[0]
    assert abs(fitted_mean.mean() - y.mean()) < 1e-6 * max(1.0, abs(y.mean()))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from("ABCDEFG"), st.integers(1, 5)),
                min_size=2, max_size=12))
def test_station_edges_are_symmetric(spark, rows):
    seq = {}
    data = []
    for line, station, minutes in rows:
        s = seq.get(line, 0)
        seq[line] = s + 1
        data.append((line, s, station, f"{minutes}:00"))
    net = spark.createDataFrame(data, "line int, seq int, station string, run_time string")
    pairs = {(r.src, r.dst) for r in graph.neighbour_edges(
        spark.createDataFrame([(r[2], [], []) for r in data], "station string, prev_stations array<string>, "
                                                              "next_stations array<string>")).collect()}
    assert pairs == set()
    edges = {(r.src, r.dst) for r in graph.station_edges(net).collect()}
    assert all((b, a) in edges for a, b in edges)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), finite), min_size=19, max_size=19))
def test_unpivot_keeps_every_hour(spark, hours):
    m = spark.createDataFrame([(dt.date(2024, 3, 4), 1, "A", "B", "하행", *hours)],
                              "date date, line int, station string, prev_station string, direction string, "
                              + ", ".join(f"{h} double" for h in HOUR_COLUMNS))
    long = sorted((r.hour, r.duration) for r in feat.unpivot_hours(m).collect())
    assert long == list(zip(range(5, 24), hours))
