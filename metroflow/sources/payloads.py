"""Parsers for stored API responses: XML arrival lists, live-map HTML, live arrivals and itineraries.

XML and JSON are parsed by Spark's own `from_xml` / `from_json` with declared schemas. HTML pages
have no native parser, so a small standard-library parser runs per page inside `mapInPandas`.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Child elements of one <row> of an XML arrival response, in feed order, with output names and types.
XML_FIELDS = [
    ("rowNum", "row_num", "int"), ("selectedCount", "selected_count", "int"), ("totalCount", "total_count", "int"),
    ("subwayId", "subway_id", "int"), ("updnLine", "updn_line", "string"), ("trainLineNm", "train_line_nm", "string"),
    ("statnFid", "statn_fid", "bigint"), ("statnTid", "statn_tid", "bigint"), ("statnId", "statn_id", "bigint"),
    ("statnNm", "statn_nm", "string"), ("trnsitCo", "trnsit_co", "int"), ("ordkey", "ordkey", "string"),
    ("subwayList", "subway_list", "list"), ("statnList", "statn_list", "list"),
    ("btrainSttus", "btrain_sttus", "string"), ("barvlDt", "barvl_dt", "int"), ("btrainNo", "btrain_no", "string"),
    ("bstatnNm", "bstatn_nm", "string"), ("recptnDt", "recptn_dt", "string"), ("arvlMsg2", "arvl_msg2", "string"),
    ("arvlMsg3", "arvl_msg3", "string"), ("arvlCd", "arvl_cd", "int"),
]
XML_ROW = T.StructType([T.StructField(x, T.StringType()) for x, _, _ in XML_FIELDS])
XML_BODY = T.StructType([T.StructField("row", T.ArrayType(XML_ROW))])
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "nullValue": "\u0000", "mode": "PERMISSIVE"}


def arrivals_from_xml(responses: DataFrame) -> DataFrame:
    """One typed arrival row per <row> of each stored response (call_time, xml).

    Every element is read as text so codes keep their leading zeros; integer fields are cast, list
    fields split on commas (an empty element is an empty list) and absent elements stay null.
    """
    parsed = responses.select("call_time", F.explode(F.from_xml("xml", XML_BODY, XML_OPTIONS)["row"]).alias("r"))
    cols = []
    for src, out, kind in XML_FIELDS:
        c = F.col(f"r.{src}")
        if kind == "list":
            cols.append(F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ",")).alias(out))
        elif kind == "string":
            cols.append(c.alias(out))
        else:
            cols.append(c.try_cast(kind).alias(out))
    return parsed.select("call_time", *cols)


class _TipParser(HTMLParser):
    """Collects `div.tip` elements with the first class of their parent element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[list[str]] = []
        self.tips: list[tuple] = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "div" and "tip" in classes:
            parent = self.stack[-1] if self.stack else []
            self.tips.append((parent[0] if parent else None, a.get("data-statntcd"), a.get("title")))
        if tag not in ("br", "img", "meta", "link", "input", "hr"):
            self.stack.append(classes)

    def handle_endtag(self, tag):
        if self.stack and tag not in ("br", "img", "meta", "link", "input", "hr"):
            self.stack.pop()


def _tips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            parser = _TipParser()
            parser.feed(html)
            for i, (line, code, title) in enumerate(parser.tips):
                rows.append((page_id, i, line, code, title))
        yield pd.DataFrame(rows, columns=["page_id", "tip_index", "line", "station_code", "title"])


TIP_SCHEMA = "page_id long, tip_index int, line string, station_code string, title string"


def positions_from_html(pages: DataFrame) -> DataFrame:
    """Train positions from live-map pages: line (parent's first class), station code, and the
    title's space-separated tokens 0, 2, 3 and 4 as train, station, status and direction."""
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tips = pages.select(F.col("page_id").cast("long").alias("page_id"), "html").mapInPandas(_tips, TIP_SCHEMA)
    tok = F.split(F.col("title"), " ")
    return tips.select(
        "page_id", "tip_index", "line", "station_code",
        F.get(tok, 0).alias("train_no"), F.get(tok, 2).alias("station"),
        F.get(tok, 3).alias("status"), F.get(tok, 4).alias("direction"))


ARRIVAL_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in
                             ["lineId", "direction", "heading", "arrivalSec", "trainStatus"]])


def live_arrivals(responses: DataFrame) -> DataFrame:
    """Rows of stored live-arrival responses (response_id, station, body): a lone object under
    `result.arrival` counts as a list of one; seconds default to 0."""
    raw = F.get_json_object(F.col("body"), "$.result.arrival")
    as_list = F.when(raw.startswith("["), raw).otherwise(F.concat(F.lit("["), raw, F.lit("]")))
    items = responses.select("response_id", "station", F.posexplode(
        F.coalesce(F.from_json(as_list, T.ArrayType(ARRIVAL_ITEM)), F.array().cast(T.ArrayType(ARRIVAL_ITEM)))
    ).alias("item_index", "a"))
    return items.select(
        "response_id", "station", F.col("item_index").cast("int").alias("item_index"),
        F.coalesce(F.col("a.lineId"), F.lit("")).alias("line"),
        F.coalesce(F.col("a.direction"), F.lit("")).alias("direction"),
        F.coalesce(F.col("a.heading"), F.lit("")).alias("destination"),
        F.coalesce(F.col("a.arrivalSec").try_cast("double").cast("int"), F.lit(0)).alias("seconds"),
        F.coalesce(F.col("a.trainStatus"), F.lit("")).alias("status"))


_LANE = T.StructType([T.StructField("name", T.StringType())])
_SUB = T.StructType([
    T.StructField("trafficType", T.StringType()), T.StructField("lane", T.ArrayType(_LANE)),
    T.StructField("startName", T.StringType()), T.StructField("endName", T.StringType()),
    T.StructField("stationCount", T.StringType()), T.StructField("sectionTime", T.StringType()),
    T.StructField("distance", T.StringType())])
_INFO = T.StructType([T.StructField(n, T.StringType()) for n in
                      ["totalTime", "subwayTransitCount", "totalWalk", "payment", "firstStartStation", "lastEndStation"]])
_PATH = T.StructType([T.StructField("info", _INFO), T.StructField("subPath", T.ArrayType(_SUB))])


def itinerary_legs(responses: DataFrame) -> DataFrame:
    """Itinerary totals with their subway (traffic type 1) and walking (type 3) legs, times in minutes.

    Other traffic types are dropped; leg_index counts the kept legs of an itinerary from 0.
    """
    raw = F.get_json_object(F.col("body"), "$.result.path")
    as_list = F.when(raw.startswith("["), raw).otherwise(F.concat(F.lit("["), raw, F.lit("]")))
    paths = responses.select("response_id", F.posexplode(
        F.coalesce(F.from_json(as_list, T.ArrayType(_PATH)), F.array().cast(T.ArrayType(_PATH)))
    ).alias("path_index", "p"))
    kept = paths.select(
        "response_id", F.col("path_index").cast("int").alias("path_index"), "p.info",
        F.filter(F.coalesce(F.col("p.subPath"), F.array().cast(T.ArrayType(_SUB))),
                 lambda s: s["trafficType"].isin("1", "3")).alias("legs"))
    legs = kept.select("response_id", "path_index", "info", F.posexplode_outer("legs").alias("leg_index", "s"))

    def num(c):
        return F.coalesce(c.try_cast("double").cast("int"), F.lit(0))

    subway = F.col("s.trafficType") == "1"
    return legs.select(
        "response_id", "path_index",
        num(F.col("info.totalTime")).alias("total_time"),
        num(F.col("info.subwayTransitCount")).alias("transfer_count"),
        num(F.col("info.totalWalk")).alias("walk_time"),
        num(F.col("info.payment")).alias("fare"),
        F.coalesce(F.col("info.firstStartStation"), F.lit("")).alias("first_start_station"),
        F.coalesce(F.col("info.lastEndStation"), F.lit("")).alias("last_end_station"),
        F.col("leg_index").cast("int").alias("leg_index"),
        F.when(F.col("s").isNull(), F.lit(None)).when(subway, F.lit("subway")).otherwise(F.lit("walk")).alias("leg_type"),
        F.when(subway, F.coalesce(F.get(F.col("s.lane"), 0)["name"], F.lit(""))).alias("line"),
        F.when(subway, F.coalesce(F.col("s.startName"), F.lit(""))).alias("start_station"),
        F.when(subway, F.coalesce(F.col("s.endName"), F.lit(""))).alias("end_station"),
        F.when(subway, num(F.col("s.stationCount"))).alias("station_count"),
        F.when(F.col("s").isNotNull(), num(F.col("s.sectionTime"))).alias("minutes"),
        F.when(~subway, num(F.col("s.distance"))).alias("distance"),
    )
