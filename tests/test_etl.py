import datetime as dt
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from metroflow.operators import etl
from metroflow.plans import feed_jobs
from metroflow.sources import feed
from metroflow.sources.feed import SNAPSHOT_SCHEMA, feed_records, quarantine

DAY = dt.date(2024, 4, 9)  # a Tuesday


def arrival(station="소라", before="하늘", seconds=65, **more):
    """One feed record, made up for the tests: a line 7 train that comes to `station` from the stop `before`."""
    number = sum(map(ord, station)) % 900
    return {"subwayId": 1007, "statnNm": station, "statnId": f"10070{number:05d}", "updnLine": "하행",
            "trainLineNm": f"종착행 - {station}방면", "barvlDt": seconds, "btrainNo": str(7000 + number), "bstatnNm": "종착",
            "arvlMsg2": f"{before} 출발", "arvlMsg3": before, "arvlCd": 5, "recptnDt": f"{DAY} 17:42:10"} | more


def snapshot(i, key_date, records, raw=None):
    body = raw if raw is not None else json.dumps(
        {"collection_time": f"{DAY} 17:43:00", "source": "test", "record_count": len(records), "data": records})
    key = f"raw/year={key_date:%Y}/month={key_date:%m}/day={key_date:%d}/{i}.json"
    return (i, key, dt.datetime(2024, 4, 9, 17, 44), body)


def holidays(spark):
    return spark.createDataFrame([(dt.date(2024, 5, 6), "h", True, False)],
                                 "holiday_date date, name string, etl_calendar boolean, feature_calendar boolean")


def test_records_are_summed_by_segment_and_hour(spark):
    records = [arrival(seconds=s) for s in (40, 65, 75)] + [
        arrival(seconds=200, recptnDt=f"{DAY} 18:00:00"), arrival("하늘", "소라", 50, updnLine="상행")]
    snaps = spark.createDataFrame([snapshot(1, DAY, records)], SNAPSHOT_SCHEMA)
    found = {(r.station, r.hour): r for r in etl.daily_facts(snaps, holidays(spark)).collect()}
    assert {k: (r.avg_duration, r.sample_count) for k, r in found.items()} == {
        ("소라", 17): (60.0, 3), ("소라", 18): (200.0, 1), ("하늘", 17): (50.0, 1)}
    assert {k: r.is_evening_rush for k, r in found.items()} == {("소라", 17): False, ("소라", 18): True, ("하늘", 17): False}
    assert {(r.line_id, r.dayofweek, r.is_weekend, r.is_holiday, r.is_morning_rush) for r in found.values()} == {
        ("1007", 1, False, False, False)}


def test_collection_times_with_blank_or_t(spark):
    body = lambda time: json.dumps({"collection_time": time, "source": "test", "record_count": 1, "data": [arrival()]})
    snaps = spark.createDataFrame([snapshot(i, DAY, [], raw=body(f"{DAY}{gap}17:43:00")) for i, gap in enumerate(" T")], SNAPSHOT_SCHEMA)
    assert [(r.hour, r.sample_count) for r in etl.hourly_delay_stats(feed_records(snaps)).collect()] == [(17, 2)]


def test_dirty_durations_and_drops(spark):
    records = [arrival(seconds=s) for s in (30, "45", "n/a")] + [
        arrival(recptnDt=f"{DAY} 04:10:00"), arrival(recptnDt=""), arrival(station=""), arrival(before=" "), arrival(before="종점")]
    snaps = spark.createDataFrame([snapshot(1, DAY, records)], SNAPSHOT_SCHEMA)
    rows = etl.daily_facts(snaps, holidays(spark)).collect()
    assert [(r.avg_duration, r.min_duration, r.max_duration, r.sample_count) for r in rows] == [(25.0, 0, 45, 3)]


def test_bad_bodies_are_quarantined(spark):
    snaps = spark.createDataFrame([
        snapshot(1, DAY, [arrival(), arrival("하늘"), arrival("바위")]),
        snapshot(2, DAY, [], raw='{"data": [{"statnNm": "x"'),  # truncated on purpose
        snapshot(3, DAY, [], raw='{"error": "upstream"}'),
    ], SNAPSHOT_SCHEMA)
    assert [r.snapshot_id for r in quarantine(snaps).collect()] == [2]
    assert feed_records(snaps).count() == 3


def test_daily_write_replaces_only_processed_dates(spark, scratch):
    d1, d2 = DAY, DAY + dt.timedelta(days=1)
    both = [arrival(), arrival("하늘")]
    snaps = spark.createDataFrame([snapshot(1, d1, both), snapshot(2, d2, both[:1])], SNAPSHOT_SCHEMA)
    out, bad = os.path.join(scratch, "facts"), os.path.join(scratch, "bad")
    etl.run_daily_etl(snaps, holidays(spark), out, bad)
    first = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    changed = spark.createDataFrame([snapshot(3, d2, both)], SNAPSHOT_SCHEMA)
    etl.run_daily_etl(changed, holidays(spark), out, bad, dates=[d2])
    etl.run_daily_etl(changed, holidays(spark), out, bad, dates=[d2])
    stored = spark.read.parquet(out)
    assert stored.filter(F.col("date") == d1).count() == 2
    assert stored.filter(F.col("date") == d2).count() == 2
    assert len(first) == 3
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    etl.run_daily_etl(empty, holidays(spark), out, bad, dates=[dt.date(2024, 5, 9)])
    assert stored.count() == 4


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def test_first_run_without_records_stores_nothing(spark, scratch):
    snaps = spark.createDataFrame([snapshot(1, DAY, [])], SNAPSHOT_SCHEMA)
    assert etl.run_daily_etl(snaps, holidays(spark), f"{scratch}/facts", f"{scratch}/bad", ["2024-05-01"]).count() == 0


def test_responses_land_as_envelopes(spark, scratch):
    items = [arrival(ordkey="01000"), {"statnNm": "바위"}]
    bodies = [json.dumps({"realtimeArrivalList": items}), json.dumps({"realtimeArrivalList": []}),
              json.dumps({"errorMessage": {"status": 500}}), '{"realtimeArrivalList": [{"stat']
    responses = spark.createDataFrame([(i, dt.datetime(2024, 3, 4, 5, 6, i), b) for i, b in enumerate(bodies)],
                                      "response_id long, received_at timestamp_ntz, body string")
    feed.land_envelopes(feed.normalize_responses(responses), f"{scratch}/raw")
    assert os.path.isdir(f"{scratch}/raw/year=2024/month=03/day=04")
    found = feed.landed_envelopes(spark, f"{scratch}/raw").orderBy("collection_time").collect()
    assert [r.record_count for r in found] == [2, 0, 0] and found[0].landing_date == dt.date(2024, 3, 4)
    full, short = found[0].data
    assert full.asDict() == {k: str(v) for k, v in arrival().items()}
    assert short.statnNm == "바위" and short.barvlDt is None


def test_catalog_counts_registered_tables(spark, small_dir):
    first = sorted(map(tuple, feed_jobs.catalog_tables(spark, small_dir).collect()))
    assert sorted(map(tuple, feed_jobs.catalog_tables(spark, small_dir).collect())) == first
    assert sum(r[2] for r in first if r[0] == "subway_raw") == spark.table("subway_raw").count() > 0
    assert sum(r[2] for r in first if r[0] == "subway_processed") == spark.table("subway_processed").count() > 0
