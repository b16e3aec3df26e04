"""Jobs over the network, timetables and trip requests: graphs, lookups, headways and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.common import fresh_dir, read_table, stored
from metroflow.operators import graph, lookup, routing, timetable
from metroflow.plans.feed_jobs import fact_table, hourly_delay_stats
from metroflow.sources.graph_files import read_json_graph, read_json_stations
from metroflow.sources.timetables import timetable_departures as parse_departures


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def route_graph(spark: SparkSession, data_dir: str):
    """(nodes, edges) of the line-expanded routing graph."""
    net = _t(spark, data_dir, "network_stations")
    return graph.route_nodes(net), graph.route_edges(net, _t(spark, data_dir, "transfer_overrides"))


def build_route_graph(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the routing graph, store nodes and edges as Parquet, and return the stored edges."""
    nodes, edges = route_graph(spark, data_dir)
    path = out_path or fresh_dir(spark, "route_graph")
    graph.write_route_graph(nodes, edges, path)
    return graph.read_route_graph(spark, path)[1].select(*graph.EDGE_COLUMNS)


def import_route_graph(spark: SparkSession, graph_file: str, stations_file: str, out_path: str | None = None) -> DataFrame:
    """Store a routing graph saved as JSON like a built one, with its `stations`, and return the stored edges."""
    path = out_path or fresh_dir(spark, "route_graph")
    graph.write_route_graph(*read_json_graph(spark, graph_file), path)
    stored(read_json_stations(spark, stations_file), f"{path}/stations")
    return graph.read_route_graph(spark, path)[1].select(*graph.EDGE_COLUMNS)


def station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.station_edges(_t(spark, data_dir, "network_stations"))


def neighbour_edges(spark: SparkSession, data_dir: str, weight: int = 1) -> DataFrame:
    return graph.neighbour_edges(_t(spark, data_dir, "network_stations"), weight)


def transfer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.transfer_stations(_t(spark, data_dir, "network_stations"))


def top_transfer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_transfer_stations(transfer_stations(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = route_graph(spark, data_dir)
    return graph.graph_stats(_t(spark, data_dir, "network_stations"), edges)


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.station_lookup(_t(spark, data_dir, "trip_requests"), _t(spark, data_dir, "network_stations"))


def time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.time_bands(_t(spark, data_dir, "trip_requests"))


def route_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.route_direction(_t(spark, data_dir, "route_requests"), _t(spark, data_dir, "network_stations"))


def fact_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly segment durations from the fact table, shaped as a forecast (station, prev, ts, yhat)."""
    facts = fact_table(spark, data_dir)
    ts = F.try_make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"),
                                  F.lit(0), F.lit(0))
    return facts.select("station", "prev_station", ts.alias("ts"), F.col("avg_duration").alias("yhat"))


def route_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel-time estimates of requested station sequences from hourly segment durations."""
    return lookup.route_eta(_t(spark, data_dir, "route_requests"), fact_forecast(spark, data_dir))


def timetable_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_departures(_t(spark, data_dir, "timetables"))


def headway_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.headway_by_hour(_t(spark, data_dir, "timetables"))


def service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.service_span(_t(spark, data_dir, "timetables"))


def transfer_headway_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.transfer_headway_table(_t(spark, data_dir, "timetables"), _t(spark, data_dir, "network_stations"))


def resolve_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.resolve_headway(_t(spark, data_dir, "timetables"), _t(spark, data_dir, "line_headways"),
                                     _t(spark, data_dir, "network_stations"))


def next_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.next_departure(_t(spark, data_dir, "trip_requests"), _t(spark, data_dir, "timetables"),
                                    _t(spark, data_dir, "holidays"))


def arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each requested route departs and arrives, by the timetables and the hourly segment durations."""
    return timetable.arrival_estimates(
        _t(spark, data_dir, "route_requests"), route_direction(spark, data_dir), route_eta(spark, data_dir),
        _t(spark, data_dir, "timetables"), _t(spark, data_dir, "holidays"))


def observed_delay_overlay(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the latest observed delay of every ride segment as an overlay that routing can use."""
    stats = hourly_delay_stats(spark, data_dir)
    return stored(routing.observed_overlay(stats, route_graph(spark, data_dir)[1]), out_path or fresh_dir(spark, "observed-delays"))


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.shortest_paths(_t(spark, data_dir, "trip_requests"), station_edges(spark, data_dir),
                                  _t(spark, data_dir, "network_stations"))


def line_aware_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = route_graph(spark, data_dir)
    return routing.line_aware_routes(_t(spark, data_dir, "trip_requests"), nodes, edges)


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = route_graph(spark, data_dir)
    routes = routing.line_aware_routes(_t(spark, data_dir, "trip_requests"), nodes, edges)
    return routing.route_legs(routes, edges)


def _delay_inputs(spark, data_dir):
    nodes, edges = route_graph(spark, data_dir)
    overlay = routing.delay_overlay(_t(spark, data_dir, "segment_delays"))
    bands = timetable.band_headways(_t(spark, data_dir, "line_headways"))
    return nodes, edges, overlay, bands


def delay_aware_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip request routed with its scenario's delays and missed-transfer waits."""
    return routing.delay_aware_routes(_t(spark, data_dir, "trip_requests"), *_delay_inputs(spark, data_dir))


def compare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.compare_routes(_t(spark, data_dir, "trip_requests"), *_delay_inputs(spark, data_dir))


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.alternative_routes(_t(spark, data_dir, "trip_requests"), *_delay_inputs(spark, data_dir),
                                      network=_t(spark, data_dir, "network_stations"))


def transfer_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _t(spark, data_dir, "trip_requests")
    routes = routing.delay_aware_routes(requests, *_delay_inputs(spark, data_dir))
    return routing.transfer_headways(routes, requests, resolve_headway(spark, data_dir)).drop("node")


def transfer_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when travellers are likely to miss a connection."""
    requests = _t(spark, data_dir, "trip_requests")
    nodes, edges, overlay, bands = _delay_inputs(spark, data_dir)
    return routing.transfer_hotspots(routing.delay_aware_routes(requests, nodes, edges, overlay, bands), requests, overlay, bands)


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _t(spark, data_dir, "trip_requests")
    routes = routing.delay_aware_routes(requests, *_delay_inputs(spark, data_dir))
    return routing.route_risk(routes, requests, resolve_headway(spark, data_dir))


def recommend_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recommended delay-aware route per trip request with alternatives, headways, risk and reason."""
    nodes, edges, overlay, bands = _delay_inputs(spark, data_dir)
    return routing.recommend_routes(_t(spark, data_dir, "trip_requests"), nodes, edges, overlay, bands,
                                    _t(spark, data_dir, "network_stations"), resolve_headway(spark, data_dir))
