import csv
import datetime as dt
import json
import os

from metroflow.operators import scraper
from metroflow.operators.scraper import HOUR_COLUMNS
from metroflow.plans import network_jobs
from metroflow.sources import files


def test_cp949_station_file(spark, scratch):
    path = os.path.join(scratch, "stations.csv")
    with open(path, "w", encoding="cp949") as fh:
        fh.write("line,seq,station,code,run_time\n1,0,서울역,0150,0:00\n1,1,시청,0151,1:30\n")
    rows = sorted(tuple(r) for r in files.read_network_csv(spark, path).collect())
    assert rows == [(1, 0, "서울역", "0150", "0:00"), (1, 1, "시청", "0151", "1:30")]


def test_daily_folders_stack_by_name(spark, scratch):
    for day, header, line in (("2024-03-04", "statn_nm,barvl_dt", "A,120"),
                              ("2024-03-05", "barvl_dt,statn_nm,arvl_msg3", "90,B,C")):
        os.makedirs(os.path.join(scratch, day))
        with open(os.path.join(scratch, day, "train_1.csv"), "w", encoding="utf-8") as fh:
            fh.write(header + "\n" + line + "\n")
        with open(os.path.join(scratch, day, "notes.csv"), "w", encoding="utf-8") as fh:
            fh.write("x\n1\n")
    got = files.read_daily_csv(spark, scratch)
    rows = sorted((r.folder_date, r.statn_nm, r.barvl_dt) for r in got.collect())
    assert rows == [(dt.date(2024, 3, 4), "A", "120"), (dt.date(2024, 3, 5), "B", "90")]


def test_quoted_values_survive_daily_folders(spark, scratch):
    values = ['one, two', 'says "go"', "plain", " blanks ", None]
    for day, columns in (("2024-03-04", ["name", "place, floor"]), ("2024-03-05", ["place, floor", "name"])):
        os.makedirs(os.path.join(scratch, day))
        with open(os.path.join(scratch, day, "train_1.csv"), "w", encoding="utf-8", newline="") as out:
            rows = csv.DictWriter(out, columns, lineterminator="\n")
            rows.writeheader()
            rows.writerows({"name": v, "place, floor": f"{day}, {i}"} for i, v in enumerate(values))
    got = files.read_daily_csv(spark, scratch).select("folder_date", "place, floor", "name").collect()
    assert sorted(map(tuple, got)) == [(dt.date(2024, 3, d), f"2024-03-0{d}, {i}", v) for d in (4, 5) for i, v in enumerate(values)]


def test_schedule_fills_empty_hours(spark):
    net = spark.createDataFrame([(1, 0, "A", "0:00"), (1, 1, "B", "1:30")], "line int, seq int, station string, run_time string")
    hours = [None] * 19
    hours[0] = 100.0
    m = spark.createDataFrame([(dt.date(2024, 3, 4), 1, "B", "A", "하행", *hours)],
                              "date date, line int, station string, prev_station string, direction string, "
                              + ", ".join(f"{h} double" for h in HOUR_COLUMNS))
    r = scraper.impute_by_schedule(m, net).first()
    assert r.h05 == 100.0 and r.h06 == 90.0 and r.h23 == 90.0
    assert [tuple(x) for x in scraper.station_catalog(net).collect()] == [(1, 0, "A"), (1, 1, "B")]


def test_json_graph_with_odd_names(spark, scratch):
    # Made-up stations whose names hold quotes, a backslash, an underscore and a line break.
    odd, other = 'a "b"_\\c', "d\ne"
    ids = [f"{odd}_1호선", f"{odd}_2호선", f"{other}_1호선", "alone_9호선"]
    lists = {ids[0]: {ids[1]: 95, ids[2]: 60}, ids[1]: {ids[0]: 95}, ids[2]: {ids[0]: 60}, ids[3]: {}}
    facts = {"station_lines": {odd: [2, 1], other: [1], "alone": [9]}, "transfer_stations": [odd], "transfer_times": {odd: 95},
             "default_transfer_time": 180}
    for name, content in (("graph", lists), ("stations", facts)):
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as out:
            json.dump(content, out, ensure_ascii=False, indent=2)
    edges = network_jobs.import_route_graph(spark, f"{scratch}/graph.json", f"{scratch}/stations.json", f"{scratch}/out")
    assert {tuple(r) for r in edges.collect()} == {
        (ids[0], ids[1], odd, 1, odd, 2, 95, True), (ids[1], ids[0], odd, 2, odd, 1, 95, True),
        (ids[0], ids[2], odd, 1, other, 1, 60, False), (ids[2], ids[0], other, 1, odd, 1, 60, False)}
    assert {r.node for r in spark.read.parquet(f"{scratch}/out/nodes").collect()} == set(ids)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/stations").select("station", "is_transfer", "transfer_seconds").collect()} \
        == {(odd, True, 95), (other, False, 180), ("alone", False, 180)}
