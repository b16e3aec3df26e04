"""Import of routing graphs saved as JSON: one file of neighbours per node, one of facts about the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import node_line, node_station
from metroflow.operators.graph import DEFAULT_TRANSFER_SECONDS, EDGE_COLUMNS

STATION_FACTS = ("station_lines map<string, array<int>>, transfer_stations array<string>, "
                 "transfer_times map<string, int>, default_transfer_time int")


def _json_object(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(F.from_json("value", schema).alias("found"))


def read_json_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of a graph file, one object that maps node ids to {neighbour id: seconds}.

    An id is a station's name, an underscore and the line's name. Nodes without neighbours are kept.
    """
    lists = _json_object(spark, path, "map<string, map<string, int>>").select(F.explode("found").alias("src", "ends"))
    nodes = lists.select(F.col("src").alias("node"), node_station(F.col("src")).alias("station"), node_line(F.col("src")).alias("line"))
    ends = lists.select("src", F.explode("ends").alias("dst", "seconds")).select(
        "*", *[part(F.col(end)).alias(f"{end}_{name}") for end in ("src", "dst")
               for name, part in (("station", node_station), ("line", node_line))])
    changes = (F.col("src_station") == F.col("dst_station")) & (F.col("src_line") != F.col("dst_line"))
    return nodes, ends.withColumn("is_transfer", changes).select(*EDGE_COLUMNS)


def read_json_stations(spark: SparkSession, path: str) -> DataFrame:
    """(station, lines, is_transfer, transfer_seconds) of a metadata file; stations without a time take the default."""
    facts = _json_object(spark, path, STATION_FACTS).select("found.*")
    return facts.select(F.explode("station_lines").alias("station", "lines"), "transfer_stations", "transfer_times",
                        "default_transfer_time").select(
        "station", F.sort_array("lines").alias("lines"),
        F.coalesce(F.array_contains("transfer_stations", F.col("station")), F.lit(False)).alias("is_transfer"),
        F.coalesce(F.try_element_at("transfer_times", F.col("station")), "default_transfer_time",
                   F.lit(DEFAULT_TRANSFER_SECONDS)).alias("transfer_seconds"))
