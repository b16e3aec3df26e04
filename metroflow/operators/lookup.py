"""Per-request lookups against the fixed network: station ids, time bands, route direction, ETA.

Requests can be many; the network-derived sides are small dimensions that are aggregated to one
row per key and broadcast after a row count, so request tables are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.functions.columns import headway_period, routing_band

# Fixed dwell added to every leg of an arrival-time estimate, in seconds.
LEG_DWELL_SECONDS = 30


def station_rows(network: DataFrame) -> DataFrame:
    """One row per station name with its (line, seq, station_id) rows sorted by line, then seq."""
    return network.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("line").cast("int").alias("line"), F.col("seq").cast("int").alias("seq"),
            F.col("station_id").alias("station_id")))).alias("rows"))


def _pick(rows: DataFrame, pin: str):
    return F.get(F.filter(F.col(rows), lambda r: F.col(pin).isNull() | (r["line"] == F.col(pin))), 0)["station_id"]


def station_lookup(requests: DataFrame, network: DataFrame) -> DataFrame:
    """origin_id and destination_id of every request: exact name, pinned line if set, lowest line then seq."""
    dim = broadcast_if_small(station_rows(network))
    o = dim.select(F.col("station").alias("_o"), F.col("rows").alias("_orows"))
    d = dim.select(F.col("station").alias("_d"), F.col("rows").alias("_drows"))
    joined = (
        requests.join(o, requests["origin"] == o["_o"], "left")
        .join(d, requests["destination"] == d["_d"], "left")
    )
    return joined.select(
        "request_id",
        _pick("_orows", "start_line").alias("origin_id"),
        _pick("_drows", "end_line").alias("destination_id"),
    )


def time_bands(requests: DataFrame) -> DataFrame:
    """Routing category and headway period of each request's departure."""
    hour = F.hour("departure")
    weekend = F.weekday(F.to_date("departure")) >= 5
    return requests.select(
        "request_id", hour.alias("hour"), weekend.alias("is_weekend"),
        routing_band(hour, weekend).alias("routing_category"),
        headway_period(hour).alias("headway_period"),
    )


def consecutive_pairs(network: DataFrame) -> DataFrame:
    """Best line for each ordered station pair (a, b) adjacent on a line: lowest line, then a's seq."""
    a = network.select(F.col("station").alias("a"), F.col("line").cast("int").alias("line"),
                       F.col("seq").cast("int").alias("a_seq"))
    b = network.select(F.col("station").alias("b"), F.col("line").cast("int").alias("b_line"),
                       F.col("seq").cast("int").alias("b_seq"))
    pairs = a.join(b, (a["line"] == b["b_line"]) & (F.abs(a["a_seq"] - b["b_seq"]) == 1))
    return pairs.groupBy("a", "b").agg(
        F.min(F.struct("line", "a_seq", F.when(F.col("b_seq") == F.col("a_seq") + 1, F.lit("down"))
                       .otherwise(F.lit("up")).alias("direction"))).alias("m"))


def route_direction(routes: DataFrame, network: DataFrame) -> DataFrame:
    """Line and direction of each route's first leg; null when no line links its first two stations."""
    dim = broadcast_if_small(consecutive_pairs(network))
    first = routes.select(
        "request_id",
        F.when(F.size("route") >= 2, F.get("route", 0)).alias("_a"),
        F.when(F.size("route") >= 2, F.get("route", 1)).alias("_b"),
    )
    joined = first.join(dim, (first["_a"] == dim["a"]) & (first["_b"] == dim["b"]), "left")
    return joined.select("request_id", F.col("m.line").alias("line"), F.col("m.direction").alias("direction"))


def forecast_by_hour(forecast: DataFrame) -> DataFrame:
    """Per (station, prev_station, hour of day): yhat of the earliest row, then the smallest yhat."""
    return forecast.groupBy("station", "prev_station", F.hour("ts").alias("hour")).agg(
        F.min(F.struct("ts", "yhat")).alias("m")).select(
        "station", "prev_station", "hour", F.col("m.yhat").alias("yhat"))


def route_eta(routes: DataFrame, forecast: DataFrame, dwell: int = LEG_DWELL_SECONDS) -> DataFrame:
    """Travel-time estimate per requested station sequence; the request hour is kept for every leg."""
    n = F.size("route")
    has_legs = F.coalesce(n, F.lit(0)) >= 2
    legs = routes.filter(has_legs).select(
        "request_id", F.hour("requested_at").alias("hour"),
        F.posexplode(F.arrays_zip(
            F.slice("route", 1, n - 1).alias("a"),
            F.slice("route", 2, n - 1).alias("b"),
        )).alias("pos", "leg"),
    ).select("request_id", "hour", "pos", F.col("leg.a").alias("a"), F.col("leg.b").alias("b"))
    fc = forecast_by_hour(forecast)
    valued = legs.join(
        fc, (legs["b"] == fc["station"]) & (legs["a"] == fc["prev_station"]) & (legs["hour"] == fc["hour"]), "left"
    ).select("request_id", "pos", (F.col("yhat") + F.lit(dwell)).alias("secs"))
    per_request = valued.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "secs"))).alias("_legs"))
    joined = routes.select("request_id").join(per_request, "request_id", "left")
    leg_seconds = F.coalesce(F.transform("_legs", lambda x: x["secs"]), F.array().cast("array<double>"))
    return joined.select(
        "request_id",
        leg_seconds.alias("leg_seconds"),
        F.size(leg_seconds).cast("int").alias("legs"),
        F.size(F.filter(leg_seconds, lambda x: x.isNotNull())).cast("int").alias("found_legs"),
        F.aggregate(leg_seconds, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("total_seconds"),
    )
