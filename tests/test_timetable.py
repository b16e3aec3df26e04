import datetime as dt
import json

from metroflow.operators import timetable

TT = "station_id bigint, station string, line int, fetched_at timestamp_ntz, body string"


def body(up_times):
    # A timetable response made up for the test.
    return json.dumps({"result": {"stationName": "A", "laneName": "1호선", "OrdList": {"up": {"time": up_times}},
                                  "SatList": {"up": {"time": []}}, "SunList": {}}})


def test_next_departure_and_fallback(spark):
    times = [{"Idx": 10, "list": "05 20"}, {"Idx": 0, "list": "15"}]
    tts = spark.createDataFrame([(1, "A", 1, dt.datetime(2024, 3, 1), body(times))], TT)
    hol = spark.createDataFrame([], "holiday_date date, name string, etl_calendar boolean, feature_calendar boolean")
    req = spark.createDataFrame([
        (1, "A", "Z", dt.datetime(2024, 5, 1, 10, 6, 30), None, None, "live"),
        (2, "A", "Z", dt.datetime(2024, 5, 1, 23, 0, 0), None, None, "live"),
        (3, "nowhere", "Z", dt.datetime(2024, 5, 1, 10, 0, 0), None, None, "live"),
    ], "request_id bigint, origin string, destination string, departure timestamp_ntz, start_line int, "
       "end_line int, scenario string")
    got = {(r.request_id, r.direction): r for r in timetable.next_departure(req, tts, hol).collect()}
    assert got[(1, "up")].next_departure == dt.datetime(2024, 5, 1, 10, 20) and got[(1, "up")].wait_seconds == 810
    assert got[(2, "up")].next_departure == dt.datetime(2024, 5, 2, 0, 15)
    fb = got[(1, "down")]
    assert not fb.from_timetable and fb.next_departure == dt.datetime(2024, 5, 1, 10, 10)
    assert 3 not in {k[0] for k in got}


def week(saturday, sunday):
    """A made-up timetable whose Saturday and Sunday lists differ."""
    up = lambda minutes: {"up": {"time": [{"Idx": 9, "list": minutes}]}}
    return json.dumps({"result": {"stationName": "B", "laneName": "2호선", "OrdList": up("00 10 20"),
                                  "SatList": up(saturday), "SunList": up(sunday)}})


def test_weekend_headways_follow_the_sunday_list(spark):
    net = spark.createDataFrame([("B", 2), ("C", 3)], "station string, line int")
    tts = spark.createDataFrame([(1, "B", 2, dt.datetime(2024, 3, 1), week("00 06 12", "00 20 40"))], TT)
    lines = spark.createDataFrame([(3, "weekend", None, 7.5)], "line int, day_kind string, category string, minutes double")
    found = {(r.station, r.day_kind): (r.headway_seconds, r.source)
             for r in timetable.resolve_headway(tts, lines, net).where("hour = 9").collect()}
    assert found == {("B", "weekday"): (600, "timetable"), ("B", "weekend"): (1200, "timetable"),
                     ("C", "weekday"): (300, "default"), ("C", "weekend"): (450, "line")}


def test_arrival_estimates(spark):
    tts = spark.createDataFrame([(1, "B", 2, dt.datetime(2024, 3, 1), week("00", "00 20 40"))], TT)
    hol = spark.createDataFrame([(dt.date(2024, 5, 1),)], "holiday_date date")  # a Wednesday with Sunday service
    asked = dt.datetime(2024, 5, 1, 9, 5)
    routes = spark.createDataFrame([(i, r, asked) for i, r in enumerate([["B", "C"], ["B", "C", "D"], ["C", "B"], ["B"], None])],
                                   "request_id long, route array<string>, requested_at timestamp_ntz")
    legs = spark.createDataFrame([(0, 2, "up"), (1, 2, "down"), (2, 2, "up"), (3, None, None), (4, None, None)],
                                 "request_id long, line int, direction string")
    travel = spark.createDataFrame([(0, 1, 1, 90.4), (1, 2, 1, 60.0), (2, 1, 1, 70.0), (3, 0, 0, 0.0), (4, 0, 0, 0.0)],
                                   "request_id long, legs int, found_legs int, total_seconds double")
    found = {r.request_id: tuple(r)[3:] for r in timetable.arrival_estimates(routes, legs, travel, tts, hol).collect()}
    at = lambda minute, second=0: dt.datetime(2024, 5, 1, 9, minute, second)
    assert found == {0: (at(20), True, 90.4, at(21, 30)),  # next train of the Sunday list
                     1: (at(10), False, None, None),  # no train that way: every ten minutes; one leg is unknown
                     2: (None, None, 70.0, None),  # no timetable at the first station
                     3: (None, None, None, None), 4: (None, None, None, None)}
