import datetime as dt

from pyspark.sql import functions as F

from metroflow.functions import columns as C


def test_digits_rule(spark):
    df = spark.createDataFrame([("120",), ("90",), ("n/a",), ("12.7",), (None,), (" 5",)], "v string")
    got = [r[0] for r in df.select(C.digits_or(F.col("v"), 0)).collect()]
    assert got == [120, 90, 0, 0, 0, 0]


def test_hour_and_wall_time(spark):
    df = spark.createDataFrame([("2024-05-01 10:30:00",), ("2024-05-01 04:59:59",), ("",), (None,),
                                ("2024-02-30 10:00:00",)], "v string")
    rows = df.select(C.hour_after_first_space(F.col("v")).alias("h"), C.parse_wall_time(F.col("v")).alias("t")).collect()
    assert [r.h for r in rows] == [10, 4, None, None, 10]
    assert rows[0].t == dt.datetime(2024, 5, 1, 10, 30)
    assert rows[4].t is None


def test_run_time_seconds(spark):
    df = spark.createDataFrame([("2:30",), ("0:00",), (None,), ("1:02:03",), (" 1:05",)], "v string")
    assert [r[0] for r in df.select(C.run_time_seconds(F.col("v"))).collect()] == [150, 0, 0, 0, 65]


def test_folder_date(spark):
    df = spark.createDataFrame([("raw/year=2024/month=03/day=04/x.json",), ("raw/other.json",)], "k string")
    assert [r[0] for r in df.select(C.folder_date(F.col("k"))).collect()] == [dt.date(2024, 3, 4), None]


def test_bands(spark):
    df = spark.createDataFrame([(h, w) for h in range(24) for w in (False, True)], "h int, w boolean")
    rows = df.select("h", "w", C.routing_band(F.col("h"), F.col("w")).alias("b"),
                     C.headway_period(F.col("h")).alias("p")).collect()
    for r in rows:
        if r.w:
            assert r.b == "weekend"
        elif r.h in (7, 8, 18, 19):
            assert r.b == "rush_hour"
        elif r.h >= 22 or r.h < 5:
            assert r.b == "late_night"
        else:
            assert r.b == "normal"
        assert r.p == ("morning_rush" if 7 <= r.h <= 9 else "evening_rush" if 18 <= r.h <= 20
                       else "late_night" if r.h >= 21 or r.h <= 5 else "daytime")


def test_node_ids(spark):
    df = spark.createDataFrame([("가람", 2), ("a_b", 10)], "s string, l int")
    rows = df.select(C.node_id(F.col("s"), F.col("l")).alias("n")).select(
        "n", C.node_station(F.col("n")).alias("s"), C.node_line(F.col("n")).alias("l")).collect()
    assert rows[0].n == "가람_2호선" and rows[0].s == "가람" and rows[0].l == 2
    assert rows[1].s == "a_b" and rows[1].l == 10


def test_miss_cost_table(spark):
    cases = [(60, 180, 0.0, 0), (120, 180, 1 / 3, 60), (180, 180, 2 / 3, 120), (500, 180, 1.0, 180),
             (115, 300, 55 / 300, 54)]
    df = spark.createDataFrame([(c, h) for c, h, _, _ in cases], "c int, h int")
    p = C.miss_probability(F.col("c").cast("double"), F.col("h"))
    rows = df.select(p.alias("p"), C.miss_wait(p, F.col("h")).alias("w")).collect()
    for (c, h, prob, wait), r in zip(cases, rows):
        assert abs(r.p - prob) < 1e-12
        assert r.w == wait
