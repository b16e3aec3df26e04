import datetime as dt
import heapq
import random

import pytest
from metroflow.plans import network_jobs

NET = "line int, seq int, station string, run_time string"
REQ = ("request_id bigint, origin string, destination string, departure timestamp_ntz, start_line int, "
       "end_line int, scenario string")
NOON = dt.datetime(2024, 5, 1, 12, 0)


def network(spark, rows):
    return spark.createDataFrame(rows, NET)


def no_overrides(spark):
    return spark.createDataFrame([], "station string, seconds int")


def dijkstra(adj, src):
    dist = {src: 0}
    heap = [(0, src)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj.get(u, {}).items():
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def test_hotspots_add_up_to_the_routes(spark, small_dir):
    routes = network_jobs.delay_aware_routes(spark, small_dir).where("reachable").selectExpr(
        "sum(transfer_count) AS transfers", "sum(transfer_risk) AS risk").first()
    spots = network_jobs.transfer_hotspots(spark, small_dir).selectExpr(
        "sum(trips) AS transfers", "sum(trips * miss_probability) AS risk").first()
    assert spots.transfers == routes.transfers > 0
    assert abs(spots.risk - routes.risk) < 1e-6 * max(1, routes.risk)
