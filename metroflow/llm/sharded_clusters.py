"""Exact k-means rounds on vectors whose columns are dealt out over shards.

Components become integers, so that every sum is exact and reruns agree. A table of up to some thousand
vectors and a few columns is one row (a block). A task sees the blocks of a shard beside that shard's slice of
the centroids and finds partial squared distances; the partial distances of the same vectors are added up over
the shards, and the smallest sum names the cluster. Each shard then moves its own slice of the centroids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.groups import stored

# Columns of a shard, and (vector, centroid) pairs of a block.
SHARD_COLUMNS = 16
BLOCK_PAIRS = 1 << 16
# Scaled components must stay below this, so that no squared distance over 64 columns leaves 64 bits.
MOST = 1 << 27
# Centroid slices up to this many integers are sent to every executor.
BROADCAST_CELLS = 1 << 22


def integer_points(embeddings: DataFrame, dims: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, cells) for vectors of exactly `dims` finite components: cells are floor(scale * component).

    Raises an error if a scaled component reaches 2^27, since exact distances could then leave 64 bits.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def scaled(x):
        y = x.cast("double") * scale
        return F.when(F.abs(y) < MOST, F.floor(y)).otherwise(
            F.raise_error(F.lit("a component is too large for exact clustering"))).cast("int")

    kept = embeddings.where((F.size(vector) == dims) & F.forall(vector, finite))
    return kept.select(F.col(key), F.transform(vector, scaled).alias("cells"))


def into_blocks(points: DataFrame, key: str, dims: int, clusters: int) -> DataFrame:
    """Blocks (block, shard, cells) of `points`, with the keys of their vectors (ids) on shard 0."""
    most = max(1, BLOCK_PAIRS // clusters)

    def cut(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                cells = part["cells"].flatten().to_numpy().reshape(part.num_rows, dims)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part[key])
                shards = range(-(-dims // SHARD_COLUMNS))
                slices = [cells[:, s * SHARD_COLUMNS:(s + 1) * SHARD_COLUMNS].tobytes() for s in shards]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(shards)), pa.array(shards, pa.int32()), pa.array(slices, pa.binary()),
                     pa.concat_arrays([ids, pa.nulls(len(shards) - 1, ids.type)])],
                    names=["block", "shard", "cells", "ids"])
                block += 1

    kind = points.schema[key].dataType.simpleString()
    return points.mapInArrow(cut, f"block long, shard int, cells binary, ids array<{kind}>")


def partial_distances(batches):
    """Squared distances of each block's vectors to all centroids over the columns of its shard."""
    for batch in batches:
        parts = []
        for cells, slice_ in zip(batch["cells"].to_pylist(), batch["slice"]):
            centers = slice_.values.to_numpy()
            clusters = batch["clusters"][0].as_py()
            centers = centers.reshape(clusters, -1)
            rows = np.frombuffer(cells, np.int32).astype(np.int64).reshape(-1, centers.shape[1])
            total = np.zeros((len(rows), clusters), np.int64)
            for column in range(centers.shape[1]):
                total += (rows[:, column, None] - centers[None, :, column]) ** 2
            parts.append(total.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["block"], batch["clusters"], pa.array(parts, pa.binary())], names=["block", "clusters", "part"])


def nearest(batches):
    """Add up a block's partial distances; the nearest cluster (the smaller number at ties) and its distance."""
    for batch in batches:
        labels, distances = [], []
        for clusters, parts in zip(batch["clusters"].to_pylist(), batch["parts"].to_pylist()):
            total = sum(np.frombuffer(p, np.int64) for p in parts).reshape(-1, clusters)
            label = total.argmin(axis=1)
            labels.append(label.tolist())
            distances.append(total[np.arange(len(total)), label].tolist())
        yield pa.RecordBatch.from_arrays(
            [batch["block"], pa.array(labels, pa.list_(pa.int32())), pa.array(distances, pa.list_(pa.int64()))],
            names=["block", "labels", "distances"])


def member_sums(batches):
    """Per shard and cluster, the sum of each column over the task's vectors, and their number."""
    sums = {}
    for batch in batches:
        for shard, cells, labels in zip(batch["shard"].to_pylist(), batch["cells"].to_pylist(), batch["labels"]):
            label = labels.values.to_numpy()
            rows = np.frombuffer(cells, np.int32).astype(np.int64).reshape(len(label), -1)
            for cluster in np.unique(label).tolist():
                members = rows[label == cluster]
                total, count = sums.get((shard, cluster), (0, 0))
                sums[shard, cluster] = total + members.sum(axis=0), count + len(members)
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in sums], pa.int32()), pa.array([c for _, c in sums], pa.int32()),
             pa.array([t.tolist() for t, _ in sums.values()], pa.list_(pa.int64())),
             pa.array([n for _, n in sums.values()], pa.int64())], names=["shard", "cluster", "totals", "members"])


def assign(blocks: DataFrame, centroids: DataFrame, dims: int, clusters: int) -> DataFrame:
    """(block, labels, distances) of every block's vectors for the centroids (shard, cluster, place, value)."""
    slices = centroids.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("cluster", "place", "value"))).alias("s")).select(
        "shard", F.col("s.value").alias("slice"), F.lit(clusters).alias("clusters"))
    if dims * clusters <= BROADCAST_CELLS:
        slices = F.broadcast(slices)
    parts = blocks.select("block", "shard", "cells").join(slices, "shard").mapInArrow(
        partial_distances, "block long, clusters int, part binary")
    return parts.groupBy("block").agg(F.first("clusters").alias("clusters"), F.collect_list("part").alias("parts")).mapInArrow(
        nearest, "block long, labels array<int>, distances array<long>")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Centroids at the rounded-down means of their vectors; a centroid without vectors stays."""
    sums = blocks.select("block", "shard", "cells").join(assigned.select("block", "labels"), "block").mapInArrow(
        member_sums, "shard int, cluster int, totals array<long>, members long")
    total, count = F.sum("total"), F.sum("members")
    means = (sums.select("shard", "cluster", "members", F.posexplode("totals").alias("place", "total"))
             .groupBy("shard", "cluster", "place").agg(total.alias("total"), count.alias("members"))
             .select("shard", "cluster", "place", F.expr("(total - pmod(total, members)) div members").alias("mean")))
    return centroids.join(means, ["shard", "cluster", "place"], "left").select(
        "shard", "cluster", "place", F.coalesce("mean", "value").alias("value"))


def clustered(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
              key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """The cluster and squared distance of every usable vector, and the centroids.

    Returns (key, cluster, distance) and (cluster, cells). Vectors of another length and those with null or
    non-finite components are left out. Centroids start at the vectors whose key has the smallest SHA-256 of
    '<seed>:<key>'; fewer vectors give fewer clusters, and an empty table gives empty results. Repeated rows
    count as often as they occur; of centroids at equal distance the smaller number wins. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    points = stored(integer_points(embeddings, dims, scale, key, vector), "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = points.orderBy(digest, "cells").limit(clusters).select("cells").collect()  # clusters x dims integers
    start = [(j // SHARD_COLUMNS, i, j % SHARD_COLUMNS, x) for i, row in enumerate(first) for j, x in enumerate(row.cells)]
    centroids = spark.createDataFrame(start, "shard int, cluster int, place int, value long")
    found = max(1, len(first))
    blocks = stored(into_blocks(points, key, dims, found), "blocks")
    for _ in range(rounds):
        centroids = stored(moved(blocks, assign(blocks, centroids, dims, found), centroids), "centroids")
    near = assign(blocks, centroids, dims, found).join(blocks.where("shard = 0").select("block", "ids"), "block")
    members = near.select(F.inline(F.arrays_zip(
        F.col("ids").alias(key), F.col("labels").alias("cluster"), F.col("distances").alias("distance"))))
    cells = centroids.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("shard", "place", "value"))).alias("s"))
    return stored(members, "clusters"), cells.select("cluster", F.col("s.value").alias("cells"))


def cluster_report(embeddings: DataFrame) -> DataFrame:
    """Cluster, distance, inertia and centroid digest of every vector with 64 usable components, in 16 clusters."""
    members, centroids = clustered(embeddings)
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    everything = Window.partitionBy(F.lit(0))  # one row a cluster
    clusters = sums.withColumn("inertia", F.sum("cluster_inertia").over(everything)).join(
        centroids.select("cluster", F.sha2(F.concat_ws(",", F.col("cells").cast("array<string>")), 256).alias("centroid_sha256")),
        "cluster")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
