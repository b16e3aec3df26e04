"""Headways, service spans and next departures from the stored timetables.

Timetables are a fixed dimension (one response per station and line). Hourly headways come
straight from each hour's departure list: gaps telescope, so the mean gap is
(last - first) / (trains - 1) and no window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.functions.columns import routing_band
from metroflow.sources.timetables import DIRECTIONS, parse_timetables, time_elements, timetable_departures

# Headway assumed when a timetable hour has fewer than two trains, or nothing else is known.
DEFAULT_HEADWAY_SECONDS = 300
# Periods of the transfer headway table and the hour each one is read at.
PERIOD_HOURS = [("morning_rush", 7), ("evening_rush", 18), ("daytime", 10), ("late_night", 21)]
# Minutes between trains assumed when a station has no timetable.
FALLBACK_FREQUENCY_MINUTES = 10


def headway_by_hour(timetables: DataFrame) -> DataFrame:
    """Headway in seconds per (station_id, day_type, direction, hour); 300 with fewer than 2 trains."""
    elems = time_elements(timetables)
    grouped = elems.groupBy("station_id", "day_type", "direction", "hour").agg(
        F.first("line").alias("line"),
        F.sum(F.size("minutes")).cast("int").alias("trains"),
        F.min(F.array_min("minutes")).alias("lo"),
        F.max(F.array_max("minutes")).alias("hi"),
    )
    headway = F.when(
        F.col("trains") >= 2,
        F.floor((F.col("hi") - F.col("lo")) / (F.col("trains") - 1) * 60),
    ).otherwise(F.lit(DEFAULT_HEADWAY_SECONDS)).cast("int")
    return grouped.select("station_id", "line", "day_type", "direction", "hour", "trains",
                          headway.alias("headway_seconds"))


def service_span(timetables: DataFrame) -> DataFrame:
    """Train count and first/last departure per station, day type and direction in service order.

    Service order runs from 05:00 to 04:59 the next morning, then by minute.
    """
    deps = timetable_departures(timetables).withColumn(
        "_order", F.struct(F.pmod(F.col("hour") - 5, F.lit(24)).alias("svc"), "minute", "position", "hour"))
    grouped = deps.groupBy("station_id", "day_type", "direction").agg(
        F.first("line").alias("line"),
        F.count(F.lit(1)).alias("train_count"),
        F.min_by(F.struct("hour", "minute", "destination"), F.col("_order")).alias("f"),
        F.max_by(F.struct("hour", "minute", "destination"), F.col("_order")).alias("l"),
    )

    def hhmm(s):
        return F.concat(F.lpad(F.col(f"{s}.hour").cast("string"), 2, "0"), F.lit(":"),
                        F.lpad(F.col(f"{s}.minute").cast("string"), 2, "0"))

    return grouped.select(
        "station_id", "line", "day_type", "direction", "train_count",
        hhmm("f").alias("first_departure"), hhmm("l").alias("last_departure"),
        F.col("f.destination").alias("first_destination"),
        F.col("l.destination").alias("last_destination"),
    )


def transfer_headway_table(timetables: DataFrame, network: DataFrame) -> DataFrame:
    """Weekday 'up' headway per transfer station, line and period, read at the period's first hour."""
    lines = network.groupBy("station").agg(F.countDistinct("line").alias("_n")).filter(F.col("_n") >= 2)
    stations = network.join(lines.select("station"), "station", "left_semi").select(
        "station", "station_id").distinct()
    tts = parse_timetables(timetables).filter(F.col("parseable")).select(
        "station_id", F.col("line").cast("int").alias("line"))
    bodies = stations.join(tts, "station_id")
    periods = bodies.select("station", "station_id", "line", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.lit(h).alias("hour")) for p, h in PERIOD_HOURS])))
    hb = headway_by_hour(timetables).filter(
        (F.col("day_type") == "weekday") & (F.col("direction") == "up")
    ).select("station_id", "hour", "headway_seconds")
    return periods.join(hb, ["station_id", "hour"], "left").select(
        "station", "line", "period", "headway_seconds")


def line_headway_seconds(line_headways: DataFrame) -> DataFrame:
    """Usable line headways in seconds per (line, day_kind, category); 0 and null count as missing."""
    secs = F.floor(F.col("minutes") * 60).cast("int")
    return line_headways.select(
        F.col("line").cast("int").alias("line"), "day_kind", "category", secs.alias("seconds")
    ).filter(F.col("seconds") > 0).groupBy("line", "day_kind", "category").agg(
        F.max("seconds").alias("seconds"))


def band_headways(line_headways: DataFrame) -> DataFrame:
    """Line headway in seconds per routing band (weekend, rush_hour, late_night, normal)."""
    lh = line_headway_seconds(line_headways)
    return lh.select(
        "line",
        F.when(F.col("day_kind") == "weekend", F.lit("weekend")).otherwise(F.col("category")).alias("band"),
        "seconds",
    ).filter(F.col("band").isNotNull()).groupBy("line", "band").agg(F.max("seconds").alias("seconds"))


def resolve_headway(timetables: DataFrame, line_headways: DataFrame, network: DataFrame) -> DataFrame:
    """Effective headway per station, line, day kind and hour: timetable, then line table, then 300.

    Weekends follow the Sunday timetable.
    """
    grid = network.select("station", F.col("line").cast("int").alias("line")).distinct().select(
        "station", "line",
        F.explode(F.array(F.lit("weekday"), F.lit("weekend"))).alias("day_kind"),
    ).select("station", "line", "day_kind", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    has_tt = parse_timetables(timetables).filter(F.col("parseable")).groupBy(
        F.col("station").alias("_ts"), F.col("line").cast("int").alias("_tl")).agg(F.min("station_id").alias("station_id"))
    hb = headway_by_hour(timetables).filter(F.col("direction") == "up").select(
        F.col("station_id").alias("_hsid"),
        F.when(F.col("day_type") == "weekday", F.lit("weekday"))
        .when(F.col("day_type") == "sunday", F.lit("weekend")).alias("_kind"),
        F.col("hour").alias("_h"), F.col("headway_seconds").alias("_tt_secs"),
    ).filter(F.col("_kind").isNotNull())
    band = routing_band(F.col("hour"), F.col("day_kind") == "weekend")
    lines = band_headways(line_headways).select(
        F.col("line").alias("_ll"), F.col("band").alias("_band"), F.col("seconds").alias("_line_secs"))
    step1 = grid.join(has_tt, (grid["station"] == has_tt["_ts"]) & (grid["line"] == has_tt["_tl"]), "left")
    step2 = step1.join(hb, (step1["station_id"] == hb["_hsid"]) & (step1["day_kind"] == hb["_kind"])
                       & (step1["hour"] == hb["_h"]), "left")
    step3 = step2.withColumn("_b", band).join(
        lines, (F.col("line") == lines["_ll"]) & (F.col("_b") == lines["_band"]), "left")
    has_timetable = F.col("_ts").isNotNull()
    return step3.select(
        "station", "line", "day_kind", "hour",
        F.when(has_timetable, F.coalesce(F.col("_tt_secs"), F.lit(DEFAULT_HEADWAY_SECONDS)))
        .otherwise(F.coalesce(F.col("_line_secs"), F.lit(DEFAULT_HEADWAY_SECONDS))).cast("int")
        .alias("headway_seconds"),
        F.when(has_timetable, F.lit("timetable")).when(F.col("_line_secs").isNotNull(), F.lit("line"))
        .otherwise(F.lit("default")).alias("source"),
    )


def next_trains(asked: DataFrame, timetables: DataFrame) -> DataFrame:
    """The first departure at or after each asked minute: (station, line, day_type, direction, minute, train).

    Minutes count from midnight; hours 0..4 belong to the next calendar day. Asked minutes and departures are merged,
    so that a list holds at most one row per minute however many travellers ask, and read from its end.
    """
    key = ["station", "line", "day_type", "direction"]
    hour = F.when(F.col("hour") < 5, F.col("hour") + 24).otherwise(F.col("hour"))
    train = (hour * 60 + F.col("minute")).cast("int")
    trains = timetable_departures(timetables).select(*key, train.alias("minute"), train.alias("train"))
    points = asked.select(*key, "minute", F.lit(None).cast("int").alias("train")).unionByName(trains).where(
        F.col("minute").isNotNull()).groupBy(*key, "minute").agg(F.max("train").alias("train"))
    later = Window.partitionBy(*key).orderBy(F.col("minute").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.withColumn("train", F.min("train").over(later)).where(F.col("train").isNotNull())


def next_departure(requests: DataFrame, timetables: DataFrame, holidays: DataFrame,
                   frequency: int = FALLBACK_FREQUENCY_MINUTES) -> DataFrame:
    """Next scheduled train from each request's origin per line and direction, with the wait.

    Trains are looked up once for each minute that anyone asks for and joined back by that minute, which spreads
    the requests of a busy station.
    """
    stations = broadcast_if_small(timetables.select("station", F.col("line").cast("int").alias("line")).distinct())
    hol = broadcast_if_small(holidays.select(F.col("holiday_date").alias("_hd")).distinct())
    day = F.to_date("departure")
    dow = F.dayofweek(day)  # Sunday = 1, Saturday = 7
    minute_start = F.date_trunc("minute", F.col("departure")).cast("timestamp_ntz")
    since = F.hour("departure") * 60 + F.minute("departure") + (F.col("departure") > minute_start).cast("int")
    asked = requests.select("request_id", F.col("origin").alias("station"), "start_line", "departure").join(
        hol, day == hol["_hd"], "left").join(stations, "station").where(
        F.col("start_line").isNull() | (F.col("start_line") == F.col("line"))).select(
        "request_id", "station", "line", "departure",
        F.when((dow == 1) | F.col("_hd").isNotNull(), F.lit("sunday")).when(dow == 7, F.lit("saturday"))
        .otherwise(F.lit("weekday")).alias("day_type"),
        F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction"), since.alias("minute"))
    joined = asked.join(next_trains(asked, timetables), ["station", "line", "day_type", "direction", "minute"], "left")
    from_tt = F.timestamp_add("MINUTE", F.col("train"), F.to_timestamp_ntz(day))
    fallback = F.timestamp_add(
        "MINUTE", F.pmod(F.lit(frequency) - F.pmod(F.minute("departure"), F.lit(frequency)), F.lit(frequency)),
        minute_start)
    return joined.withColumn("next_departure", F.coalesce(from_tt, fallback)).select(
        "request_id", "line", "direction", "next_departure",
        F.greatest(F.lit(0), F.timestamp_diff("SECOND", F.col("departure"), F.col("next_departure")))
        .cast("long").alias("wait_seconds"),
        F.col("train").isNotNull().alias("from_timetable"),
    )


def arrival_estimates(routes: DataFrame, legs: DataFrame, travel: DataFrame, timetables: DataFrame,
                      holidays: DataFrame) -> DataFrame:
    """When each requested route departs and arrives.

    routes: request_id, route, requested_at. legs: line and direction of each route's first leg. travel: legs,
    found_legs and total_seconds of each route. Travellers board the next train of that line and direction at
    the first station; without a timetable there is no boarding time, and with an unknown leg no arrival.
    """
    led = routes.select("request_id", F.get("route", 0).alias("origin"), F.col("requested_at").alias("departure")).join(
        legs.select("request_id", F.col("line").alias("start_line"), "direction"), "request_id")
    trains = next_departure(led.where(F.col("start_line").isNotNull()), timetables, holidays).select(
        "request_id", "direction", "next_departure", "from_timetable")
    known = travel.select("request_id", F.when(
        (F.col("legs") > 0) & (F.col("found_legs") == F.col("legs")), F.col("total_seconds")).alias("travel_seconds"))
    boards = F.when(F.col("next_departure").isNotNull(), F.greatest("departure", "next_departure"))
    return led.join(trains, ["request_id", "direction"], "left").join(known, "request_id", "left").select(
        "request_id", F.col("start_line").alias("line"), "direction", boards.alias("boards_at"), "from_timetable", "travel_seconds",
        F.timestamp_add("SECOND", F.round("travel_seconds").cast("int"), boards).alias("arrives_at"))
