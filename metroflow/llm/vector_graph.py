"""Near copies among embeddings, found with a robust-pruned flat graph.

Vectors are dealt to overlapping shards: each to its nearest cluster and to those that may hold a vector in
range of it, so that the two ends of every link share a shard. Every shard links its vectors to diverse near
neighbours (robust pruning), and the shards' neighbour lists are united. A greedy search then walks from each
shard's medoid towards every vector and widens from there over all neighbours in range. An audit compares some
vectors with their whole shard; where the search left one apart from a vector in range, it is repeated wider.
Vectors connected that way are compared exactly within their groups. Equal vectors are one vector until then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.groups import bounds_of, connected_components, in_block_pairs, links_in_groups, over_pieces, roots, stored
from metroflow.llm.vectors import matrix, places_by_length, unit, usable_vectors

SHARD_ROWS = 500
MOST_CLUSTERS = 1000
SAMPLE_ROWS = 20_000  # vectors that the clusters are fitted on
DEGREE, NEAREST, ALPHA = 16, 64, 1.2
AUDITED = 64  # vectors of each shard that are compared with all of it
SLACKS = (0.05, 0.2, 2.0)  # how far below the least cosine a search still widens; 2 is everywhere


def cluster_centres(rows: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Unit centres of `count` clusters by spherical k-means."""
    centres = rows[np.random.default_rng(1).choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        some = np.linalg.norm(sums, axis=1) > 1e-9
        centres[some] = unit(sums[some])
    return centres


def clusters_in_range(rows: np.ndarray, centres: np.ndarray, least: float) -> np.ndarray:
    """Which clusters each unit row goes to, such that any two rows within `least` cosine share one.

    A row goes to its nearest cluster. It may have a partner in another one only if it lies within the angle of
    `least` from the plane halfway between the two centres. One of the two partners then visits the other's
    cluster; which one does depends on the pair of clusters, so that every cluster gets its share of visitors.
    """
    shares = rows @ centres.T
    home, places = np.argmax(shares, axis=1), np.arange(len(centres))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = np.sqrt(1 - min(1, least)**2) if least > 0 else np.inf
    lead = shares[np.arange(len(rows)), home][:, None] - shares
    visits = (home[:, None] > places) == ((home[:, None] + places) % 2 == 0)
    goes = visits & (lead <= reach * np.maximum(apart, 1e-7)[home] + 1e-7)
    goes[np.arange(len(rows)), home] = True
    return goes


def shard_pieces(dealt: DataFrame, rows: int) -> DataFrame:
    """(piece, node) for the members (shard, node, guest) of shards: residents meet each other and every guest.

    Guests of one shard need not meet there. A piece has at most about 2 x `rows` members.
    """
    guest = F.col("guest")
    sizes = dealt.groupBy("shard").agg(*(F.ceil(F.count_if(who) / rows).cast("int").alias(name)
                                         for who, name in ((~guest, "homes"), (guest, "guests"))))
    own, other = (F.when(guest, F.col(a)).otherwise(F.col(b)) for a, b in (("guests", "homes"), ("homes", "guests")))
    met = (dealt.join(sizes.where("homes > 0 AND guests > 0"), "shard")
           .withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1))))
    home, visit = (F.when(guest, F.col(a)).otherwise(F.col(b)) for a, b in (("other", "own"), ("own", "other")))
    return in_block_pairs(dealt.where(~guest), "shard", "node", rows).select("piece", "node").unionByName(
        met.select(F.xxhash64("shard", home, visit, F.lit("guests")).alias("piece"), "node"))


def robust_prune(cosines: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each row (-1: none): near ones, none much closer to a chosen one than to the row."""
    size = len(cosines)
    near = min(NEAREST, size - 1)
    own = cosines.copy()
    np.fill_diagonal(own, -2)
    some = np.argpartition(-own, near - 1, axis=1)[:, :near]
    some = np.take_along_axis(some, np.argsort(-np.take_along_axis(own, some, 1), axis=1, kind="stable"), 1)
    apart = 1 - np.take_along_axis(own, some, 1)
    alive = np.ones(some.shape, bool)
    chosen = np.full((size, DEGREE), -1)
    for k in range(DEGREE):
        left = alive.any(axis=1)
        if not left.any():
            break
        pick = some[np.arange(size), np.argmax(alive, axis=1)]
        chosen[left, k] = pick[left]
        alive &= (ALPHA * (1 - cosines[pick[:, None], some]) > apart) & (some != pick[:, None])
    return chosen


def search_in_range(rows: np.ndarray, neighbours: np.ndarray, least: float, slack: float = 0.05) -> np.ndarray:
    """For each row, the rows within `least` cosine that a search from the medoid finds (symmetric matrix)."""
    size = len(rows)
    everyone = np.arange(size)
    medoid = int(np.argmax(rows @ rows.sum(axis=0)))
    at = np.full(size, medoid)
    best = rows @ rows[medoid]
    while True:  # greedy: step to the neighbour nearest to the goal while that gets nearer
        options = np.where(neighbours[at] < 0, at[:, None], neighbours[at])
        values = np.einsum("ijk,ik->ij", rows[options], rows)
        step = np.argmax(values, axis=1)
        value = values[everyone, step]
        closer = value > best + 1e-12
        if not closer.any():
            break
        at[closer], best[closer] = options[everyone, step][closer], value[closer]
    seen = np.zeros((size, size), bool)
    seen[everyone, at] = seen[everyone, everyone] = True  # the goal is a node itself and widens too
    query, node = np.nonzero(seen)
    found = np.zeros((size, size), bool)
    while len(query):
        values = np.einsum("ij,ij->i", rows[query], rows[node])
        found[query[values >= least], node[values >= least]] = True
        wide = values >= least - slack
        query, options = np.repeat(query[wide], neighbours.shape[1]), neighbours[node[wide]].ravel()
        new = options >= 0
        pairs = np.unique(query[new] * size + options[new])
        query, node = pairs // size, pairs % size
        new = ~seen[query, node]
        query, node = query[new], node[new]
        seen[query, node] = True
    return found | found.T


def audited_groups(rows: np.ndarray, neighbours: np.ndarray, ids: np.ndarray, least: float) -> np.ndarray:
    """The smallest id that each row reaches by links of the search, widened until the audit misses none.

    The audited rows' own comparisons count as links too.
    """
    some = np.random.default_rng(len(rows)).permutation(len(rows))[:AUDITED]
    true = rows[some] @ rows.T >= least
    for slack in SLACKS:
        found = search_in_range(rows, neighbours, least, slack)
        root = roots(found, ids)
        if not (true & (root[some][:, None] != root)).any():
            return root
    found[some] |= true
    found[:, some] |= true.T
    return roots(found, ids)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Vectors are linked if their labels and lengths are equal and their cosine is at least `least`. n_links counts
    a vector's links, component_id is the smallest id that it reaches by links, itself included, and kept
    marks that one. Rows with a null label or id, or a vector that is null, zero or not finite throughout, link
    with nothing. Rows that repeat an id count once. Ids are whole numbers. An empty table gives no rows.
    """
    given = vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("node"), F.xxhash64(label_col, F.size(vector_col)).alias("label"),
        F.col(vector_col).alias("vector"))
    given = stored(usable_vectors(given, "vector").dropDuplicates(["node"]), "vectors")
    rows = stored(given.groupBy("label", "vector").agg(F.min("node").alias("node"), F.count("node").alias("copies")), "distinct-vectors")
    length = F.size("vector")
    large = rows.groupBy(length.alias("length")).agg(F.count("node").alias("rows"), F.count_distinct("label").alias("labels")).where(
        F.col("rows") > SHARD_ROWS).collect()
    share = int(1e6 * min(1, SAMPLE_ROWS / max(1, sum(r.rows for r in large)))) + 1
    centres = {}
    for kind in large:  # rarer lengths are one cluster each
        sample = rows.where((length == kind.length) & (F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share))
        sample = matrix(sample.select("vector").toArrow().column(0))
        if len(sample):
            centres[kind.length] = cluster_centres(unit(sample), min(MOST_CLUSTERS, -(-kind.rows // (SHARD_ROWS * kind.labels))))

    def deal(batches):
        for batch in batches:
            for length, places in places_by_length(batch.column("vector")).items():
                part = batch.take(pa.array(places))
                copies, cluster = np.arange(len(places)), np.zeros(len(places), np.int64)
                guest = np.zeros(len(places), bool)
                if length in centres:
                    own = unit(matrix(part.column("vector")))
                    copies, cluster = np.nonzero(clusters_in_range(own, centres[length], least))
                    guest = cluster != np.argmax(own @ centres[length].T, axis=1)[copies]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(copies)), part.column("label").take(pa.array(copies)),
                     pa.array(cluster), pa.array(guest)], names=["node", "label", "cluster", "guest"])

    dealt = stored(rows.select("node", "label", "vector").mapInArrow(deal, "node long, label long, cluster long, guest boolean").select(
        "node", F.xxhash64("label", "cluster").alias("shard"), "guest"), "visits")
    pieces = stored(shard_pieces(dealt, 2 * SHARD_ROWS).join(
        rows.select("node", "vector"), "node"), "shards")

    def link(table):
        table = table.combine_chunks()
        ids = table["node"].to_numpy()
        for lo, hi in bounds_of(table["piece"].to_numpy()):
            if hi - lo > 1:
                own = unit(matrix(table["vector"].slice(lo, hi - lo)))
                a, k = np.nonzero((chosen := robust_prune(own @ own.T)) >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(ids[lo:hi][a]), pa.array(ids[lo:hi][chosen[a, k]])],
                                                 names=["node", "neighbour"])

    graph = over_pieces(pieces, link, "node long, neighbour long").groupBy("node").agg(
        F.collect_set("neighbour").alias("neighbours"))

    def search(table):
        table = table.combine_chunks()
        ids, lists = table["node"].to_numpy(), table["neighbours"]
        for lo, hi in bounds_of(table["piece"].to_numpy()):
            if hi - lo < 2:
                continue
            own, own_ids = unit(matrix(table["vector"].slice(lo, hi - lo))), ids[lo:hi]
            order = np.argsort(own_ids)
            known = [np.array(x or [], np.int64) for x in lists.slice(lo, hi - lo).to_pylist()]
            neighbours = np.full((hi - lo, max(map(len, known))), -1)
            most = 0
            for i, x in enumerate(known):  # neighbours in other shards are searched there
                place = np.minimum(np.searchsorted(own_ids, x, sorter=order), hi - lo - 1)
                inside = order[place][own_ids[order[place]] == x]
                neighbours[i, :len(inside)] = inside
                most = max(most, len(inside))
            root = audited_groups(own, neighbours[:, :most], own_ids, least)
            linked = root != own_ids
            yield pa.RecordBatch.from_arrays([pa.array(root[linked]), pa.array(own_ids[linked])], names=["a", "b"])

    groups = connected_components(over_pieces(pieces.join(graph, "node", "left"), search, "a long, b long"))

    def near(table):
        own = unit(matrix(table["vector"]))
        return own @ own.T >= least

    linked = links_in_groups(groups.join(rows.select("node", "vector", "copies"), "node"), near)
    same = rows.where("copies > 1").select("label", "vector", F.col("node").alias("first"), "copies")
    firsts = given.join(same, ["label", "vector"], "left").select(
        F.col("node").alias("given"), F.coalesce("first", "node").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
    found = firsts.join(linked, F.col("first") == F.col("node"), "left").select(
        "given", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    ids = F.col(id_col).cast("long")
    return vectors.select(id_col).join(found, ids == F.col("given"), "left").select(
        id_col, F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", ids).alias("component_id"),
        F.coalesce(F.col("component") == ids, F.lit(True)).alias("kept"))


def near_embeddings(vectors: DataFrame) -> DataFrame:
    """Near copies among labelled embeddings at a cosine of 0.98 or more."""
    return near_vectors(vectors)
