"""Network graphs from the station table: station edges, the line-expanded routing graph and stats.

The network is a fixed dimension (one row per line and position), so these plans are small; they
are still written as joins and aggregates so that larger networks partition the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.functions.columns import node_id
from metroflow.operators.scraper import line_sequences

# Default walk time of a transfer between two lines at one station, in seconds.
DEFAULT_TRANSFER_SECONDS = 180

EDGE_COLUMNS = ["src", "dst", "src_station", "src_line", "dst_station", "dst_line", "seconds", "is_transfer"]


def ride_candidates(network: DataFrame) -> DataFrame:
    """Both directions of every consecutive pair, weighted by the later row's run time; 0 dropped."""
    pairs = line_sequences(network).filter(F.col("b_seconds") > 0)
    fwd = pairs.select(F.col("a_station").alias("src"), F.col("b_station").alias("dst"), "line",
                       F.col("b_seconds").alias("seconds"), "b_seq")
    back = pairs.select(F.col("b_station").alias("src"), F.col("a_station").alias("dst"), "line",
                        F.col("b_seconds").alias("seconds"), "b_seq")
    return fwd.unionByName(back)


def station_edges(network: DataFrame) -> DataFrame:
    """One weighted edge per directed station pair; the highest line wins, then the higher seq."""
    cand = ride_candidates(network)
    best = cand.groupBy("src", "dst").agg(
        F.max_by(F.struct("seconds", "line"), F.struct("line", "b_seq")).alias("w")
    )
    return best.select("src", "dst", F.col("w.seconds").cast("int").alias("seconds"),
                       F.col("w.line").cast("int").alias("line"))


def route_nodes(network: DataFrame) -> DataFrame:
    """Distinct (station, line) nodes with their ids."""
    return network.select("station", F.col("line").cast("int").alias("line")).distinct().select(
        node_id(F.col("station"), F.col("line")).alias("node"), "station", "line")


def transfer_edges(network: DataFrame, overrides: DataFrame,
                   default_seconds: int = DEFAULT_TRANSFER_SECONDS) -> DataFrame:
    """Every ordered pair of distinct lines at a station, weighted by its override or the default."""
    lines = network.select("station", F.col("line").cast("int").alias("line")).distinct()
    a, b = lines.alias("a"), lines.alias("b")
    pairs = a.join(b, (F.col("a.station") == F.col("b.station")) & (F.col("a.line") != F.col("b.line")))
    walk = overrides.groupBy("station").agg(F.min("seconds").alias("walk"))
    joined = pairs.join(broadcast_if_small(walk), F.col("a.station") == walk["station"], "left")
    return joined.select(
        node_id(F.col("a.station"), F.col("a.line")).alias("src"),
        node_id(F.col("b.station"), F.col("b.line")).alias("dst"),
        F.col("a.station").alias("src_station"), F.col("a.line").alias("src_line"),
        F.col("b.station").alias("dst_station"), F.col("b.line").alias("dst_line"),
        F.coalesce(F.col("walk"), F.lit(default_seconds)).cast("int").alias("seconds"),
        F.lit(True).alias("is_transfer"),
    )


def route_edges(network: DataFrame, overrides: DataFrame,
                default_seconds: int = DEFAULT_TRANSFER_SECONDS) -> DataFrame:
    """Ride and transfer edges of the line-expanded graph; a repeated directed pair keeps the cheapest."""
    rides = ride_candidates(network).select(
        node_id(F.col("src"), F.col("line")).alias("src"),
        node_id(F.col("dst"), F.col("line")).alias("dst"),
        F.col("src").alias("src_station"), F.col("line").cast("int").alias("src_line"),
        F.col("dst").alias("dst_station"), F.col("line").cast("int").alias("dst_line"),
        F.col("seconds").cast("int").alias("seconds"),
        F.lit(False).alias("is_transfer"),
    )
    both = rides.unionByName(transfer_edges(network, overrides, default_seconds))
    best = both.groupBy("src", "dst").agg(
        F.min_by(F.struct(*EDGE_COLUMNS[2:]), F.struct("seconds", "is_transfer")).alias("e"))
    return best.select("src", "dst", *[F.col(f"e.{c}").alias(c) for c in EDGE_COLUMNS[2:]])


def write_route_graph(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Store the routing graph as two Parquet tables, `<path>/nodes` and `<path>/edges`."""
    nodes.write.mode("overwrite").parquet(f"{path}/nodes")
    edges.write.mode("overwrite").parquet(f"{path}/edges")


def read_route_graph(spark, path: str):
    """Load a stored routing graph: (nodes, edges)."""
    return spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/edges")


def neighbour_edges(network: DataFrame, weight: int = 1) -> DataFrame:
    """Symmetric unweighted edges from the first previous and first next neighbour of each row."""
    first_next = network.select("station", F.get(F.col("next_stations"), 0).alias("other"))
    first_prev = network.select("station", F.get(F.col("prev_stations"), 0).alias("other"))
    ends = first_next.unionByName(first_prev).filter(F.col("other").isNotNull())
    fwd = ends.select(F.col("station").alias("src"), F.col("other").alias("dst"))
    back = ends.select(F.col("other").alias("src"), F.col("station").alias("dst"))
    return fwd.unionByName(back).distinct().withColumn("weight", F.lit(int(weight)))


def transfer_stations(network: DataFrame) -> DataFrame:
    """Every station with its sorted distinct lines; two or more lines make a transfer station."""
    grouped = network.groupBy("station").agg(
        F.sort_array(F.collect_set(F.col("line").cast("int"))).alias("lines"))
    return grouped.select(
        "station", "lines", F.size("lines").cast("int").alias("line_count"),
        (F.size("lines") >= 2).alias("is_transfer"))


def top_transfer_stations(stations: DataFrame, top: int = 20) -> DataFrame:
    """The `top` stations with the most lines, ties by name."""
    order = [F.col("line_count").desc(), F.col("station").asc()]
    best = stations.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station", "line_count", "lines")


def graph_stats(network: DataFrame, edges: DataFrame) -> DataFrame:
    """Size figures of the routing graph as (metric, value) rows."""
    edge_figs = edges.agg(
        F.count_if(~F.col("is_transfer")).cast("double").alias("ride_edges"),
        F.count_if(F.col("is_transfer")).cast("double").alias("transfer_edges"),
        F.avg("seconds").cast("double").alias("mean_edge_seconds"),
    )
    net_figs = network.agg(
        F.countDistinct("station", "line").cast("double").alias("nodes"),
        F.countDistinct("station").cast("double").alias("stations"),
    )
    ts = transfer_stations(network).agg(F.count_if(F.col("is_transfer")).cast("double").alias("transfer_stations"))
    figures = net_figs.crossJoin(edge_figs).crossJoin(ts)
    fixed = figures.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ["nodes", "stations", "ride_edges", "transfer_edges", "transfer_stations", "mean_edge_seconds"]
    ])))
    per_line = network.groupBy("line").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("rows_line_"), F.col("line").cast("string")).alias("metric"),
        F.col("n").cast("double").alias("value"))
    return fixed.unionByName(per_line)
