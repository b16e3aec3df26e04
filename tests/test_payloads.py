import datetime as dt
import json
import os

from metroflow.sources import files, payloads


def test_xml_rows_typed_and_split(spark):
    # An XML arrival response made up for the test.
    xml = ("<response><row><rowNum>1</rowNum><subwayId>1002</subwayId><statnNm>강남 </statnNm><ordkey>0992</ordkey>"
           "<subwayList>1002,1003</subwayList><statnList></statnList><barvlDt>120</barvlDt><arvlMsg3> </arvlMsg3>"
           "</row><row><rowNum>2</rowNum><barvlDt>n/a</barvlDt></row></response>")
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 10, 0), xml)], "call_time timestamp_ntz, xml string")
    r1, r2 = sorted(payloads.arrivals_from_xml(df).collect(), key=lambda r: r.row_num)
    assert (r1.subway_id, r1.statn_nm, r1.ordkey, r1.barvl_dt, r1.arvl_msg3) == (1002, "강남 ", "0992", 120, " ")
    assert r1.subway_list == ["1002", "1003"] and r1.statn_list == []
    assert r2.subway_list is None and r2.barvl_dt is None and r2.statn_nm is None


def test_html_tips_take_parent_class(spark):
    # A live-map page made up for the test.
    html = ('<div class="line2 map"><div class="tip" data-statntcd="0222" title="2345 열차 강남 도착 상행"></div></div>'
            '<div class="line9"><p><div class="tip" data-statntcd="0901" title="9001 열차 개화 출발 하행">x</div></p></div>')
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = sorted((tuple(r)[2:] for r in payloads.positions_from_html(df).collect()), key=lambda t: t[1])
    assert got == [("line2", "0222", "2345", "강남", "도착", "상행"), (None, "0901", "9001", "개화", "출발", "하행")]


def test_live_arrivals_accept_lone_object(spark):
    # Live-arrival responses made up for the test.
    one = json.dumps({"result": {"arrival": {"lineId": "2", "direction": "up", "heading": "X", "arrivalSec": 90,
                                             "trainStatus": "ok"}}})
    many = json.dumps({"result": {"arrival": [{"lineId": "3"}, {"lineId": "4", "arrivalSec": "30"}]}})
    df = spark.createDataFrame([(1, "A", one), (2, "B", many), (3, "C", "{}")], "response_id long, station string, body string")
    got = sorted((r.response_id, r.line, r.seconds) for r in payloads.live_arrivals(df).collect())
    assert got == [(1, "2", 90), (2, "3", 0), (2, "4", 30)]


def test_itinerary_keeps_subway_and_walk_legs(spark):
    # An itinerary search response made up for the test.
    body = json.dumps({"result": {"path": [{"info": {"totalTime": 30, "subwayTransitCount": 1, "totalWalk": 5,
                                                     "payment": 1400, "firstStartStation": "A", "lastEndStation": "C"},
                                            "subPath": [{"trafficType": 3, "sectionTime": 5, "distance": 300},
                                                        {"trafficType": 2, "sectionTime": 9},
                                                        {"trafficType": 1, "lane": [{"name": "2호선"}], "startName": "A",
                                                         "endName": "C", "stationCount": 4, "sectionTime": 16}]}]}})
    df = spark.createDataFrame([(1, body)], "response_id long, body string")
    legs = sorted(payloads.itinerary_legs(df).collect(), key=lambda r: r.leg_index)
    assert [(r.leg_index, r.leg_type, r.minutes) for r in legs] == [(0, "walk", 5), (1, "subway", 16)]
    assert legs[1].line == "2호선" and legs[1].station_count == 4 and legs[0].total_time == 30


def test_segment_files_skip_misnamed(spark, scratch):
    header = "date," + ",".join(str(h) for h in range(5, 24)) + "\n"
    with open(os.path.join(scratch, "group_('가', '나').csv"), "w", encoding="utf-8-sig") as fh:
        fh.write(header + "2024-03-04,1.5" + "," * 18 + "\n")
    with open(os.path.join(scratch, "group_notes.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write(header + "2024-03-04" + ",1.0" * 19 + "\n")
    got = files.read_segment_files(spark, scratch).collect()
    assert len(got) == 1
    assert (got[0].station, got[0].prev_station, got[0].date, got[0].h05, got[0].h06) == ("가", "나", dt.date(2024, 3, 4), 1.5, None)
