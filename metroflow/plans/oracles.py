"""SQL statements (DuckDB dialect) stating what some jobs return, used by the tests."""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file beside the jobs.
SQL_FILES = {
    "daily_segment_etl": "hourly_segment_facts.sql",
    "hourly_delay_stats": "hourly_delay_stats.sql",
    "quality_report": "quality_report.sql",
    "top_delayed_segments": "top_delayed_segments.sql",
    "segment_series": "segment_series.sql",
    "station_edges": "station_edges.sql",
    "transfer_stations": "transfer_stations.sql",
    "top_transfer_stations": "top_transfer_stations.sql",
    "time_bands": "time_bands.sql",
    "station_lookup": "station_lookup.sql",
    "route_direction": "route_direction.sql",
    "latest_rows": "latest_rows.sql",
    "repair_outliers": "repair_outliers.sql",
    "null_profile": "null_profile.sql",
    "scraper_segment_matrix": "scraper_segment_matrix.sql",
    "backfill_by_shift": "backfill_by_shift.sql",
    "neighbour_edges": "neighbour_edges.sql",
    "graph_stats": "graph_stats.sql",
    "timetable_departures": "timetable_departures.sql",
    "service_span": "service_span.sql",
    "resolve_headway": "resolve_headway.sql",
    "transfer_headway_table": "transfer_headway_table.sql",
    "route_eta": "route_eta.sql",
    "build_route_graph": "build_route_graph.sql",
    "forward_fill": "forward_fill.sql",
    "next_departure": "next_departure.sql",
    "dashboard_summary": "dashboard_summary.sql",
    "delay_alerts": "delay_alerts.sql",
    "past_only_features": "past_only_features.sql",
    "training_matrix": "training_matrix.sql",
}


def _read(file: str) -> str:
    text = resources.files("metroflow.plans").joinpath(file).read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
