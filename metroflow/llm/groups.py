"""Helpers for work on groups of rows: stored steps, sorted streams of whole groups, split groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.common import fresh_dir

# Members of a group that are compared in one piece; larger groups are dealt out as pairs of blocks.
BLOCK_ROWS = 1000
# Setting by which Spark removes a query's shuffle files as soon as it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to the shared work folder and read it back, which cuts its lineage.

    The shuffle files that the write needed are released at once, so that a job of many steps never holds
    those of all of them. Another running write may still need its own, so the setting is put back at the end.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, parts: int, rest: int) -> Column:
    """Whether crc32 of the id as text leaves `rest` when divided by `parts`; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == rest, F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column `key` into tables that never cut a group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and last != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def bounds_of(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]))


def in_block_pairs(members: DataFrame, group: str, member: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal each group out so that any two members meet in a task of at most about 2 x `rows` members.

    Adds `piece` (long, the group's part to gather) and `side` (0: compare within and against side 1,
    1: only against side 0; -1: compare all with all). A group up to `rows` members is one piece. A
    larger one is split into blocks by a hash of the member, and each pair of blocks is a piece.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("blocks"))
    dealt = members.join(sizes, group).withColumn(
        "block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("piece", F.xxhash64(F.col(group), low, high))
            .withColumn("side", F.when(F.col("block") == F.col("other"), -1)
                        .when(F.col("block") < F.col("other"), 0).otherwise(1))
            .drop("blocks", "block", "other"))


def over_pieces(pieces: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run `work(table) -> iterator of batches` on tables of whole `piece` groups, sorted by piece."""

    def run(batches):
        for table in whole_groups(batches, "piece"):
            yield from work(table)

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(parts, "piece").sortWithinPartitions("piece").mapInArrow(run, schema)


def linked_rows(links: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Keep the links that a piece answers for: all if its sides are -1, else only those across sides."""
    if side[0] == -1:
        np.fill_diagonal(links, False)
        return links
    return links & (side[:, None] != side[None, :])


def roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the symmetric matrix `links`."""
    labels = ids.copy()
    top = np.iinfo(labels.dtype).max
    while True:
        new = np.minimum(labels, np.where(links, labels[None, :], top).min(axis=1, initial=top))
        if (new == labels).all():
            return labels
        labels = new


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the undirected links (a, b): the smallest node that each node reaches.

    Labels fall to the smallest one next door and then jump to the label's own label, so that the
    number of rounds grows with the logarithm of a chain's length. Each round is one join and one
    partial aggregate on small rows; a node with very many links is summed before it is shuffled.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(both.a.alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component",
                                                 F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        new = stored(lower.join(jump, "low", "left").select(
            "node", F.least("low", F.coalesce("next", "low")).alias("component"),
            F.col("component").alias("before")), "components")
        labels = new.select("node", "component")
        if new.where("component <> before").isEmpty():
            return labels


def links_in_groups(members: DataFrame, near: Callable, rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, links, component) for the members (component, node, copies, ...) of candidate groups.

    `near(table)` tells which rows of an Arrow table are truly linked, as a matrix. `links` counts a node's
    linked members, each with its `copies`; `component` is the smallest node reached through true links.
    Pairs are counted where they meet and never written out.
    """

    def compare(table):
        table = table.combine_chunks()
        ids, copies, sides = (table[c].to_numpy() for c in ("node", "copies", "side"))
        links, root = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        for lo, hi in bounds_of(table["piece"].to_numpy()):
            found = linked_rows(near(table.slice(lo, hi - lo)), sides[lo:hi])
            links[lo:hi] = found @ copies[lo:hi]
            root[lo:hi] = roots(found, ids[lo:hi])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(root)], names=["node", "links", "root"])

    pieces = in_block_pairs(members, "component", "node", rows).drop("component")
    compared = stored(over_pieces(pieces, compare, "node long, links long, root long"), "links")
    components = connected_components(compared.select(F.col("root").alias("a"), F.col("node").alias("b")))
    return compared.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left").select(
        "node", "links", F.coalesce("component", "node").alias("component"))
