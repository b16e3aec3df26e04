"""Nearest vectors by largest inner product, found with multi-index hashing.

Vectors get binary codes: the signs after a rotation that is learnt to lose little (iterative
quantisation). The code is split into substrings, each with an index of its own. If two codes differ in
few bits, some substring of theirs differs in very few, so looking up the near substrings finds every code
within a Hamming radius. Those vectors are then ranked by their true inner products. The radius is learnt
on a sample from where true neighbours lie. Queries for which it holds too few vectors search all codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.groups import stored
from metroflow.llm.vectors import matrix, places_by_length, usable_vectors

SAMPLE_ROWS = 20_000  # vectors that the rotation and the radius are learnt on
SAMPLE_QUERIES = 400
SUBSTRINGS = 4  # of 16 bits each
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000
_PLACES = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Codes:
    """Binary codes of up to 64 bits whose Hamming distance follows the inner product."""

    def __init__(self, rows: np.ndarray, longest: float, steps: int = 30):
        """`longest` is the largest length of any vector; shorter ones get a component that makes up for it,
        so that the largest inner product becomes the smallest angle."""
        self.longest = longest
        rows = self._level(rows)
        self.mean = rows.mean(axis=0)
        _, _, axes = np.linalg.svd((rows - self.mean).T @ (rows - self.mean))
        self.axes = axes[:64].T
        flat = (rows - self.mean) @ self.axes
        turn = np.linalg.qr(np.random.default_rng(3).normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        self.axes = self.axes @ turn

    def _level(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        if query:
            return np.column_stack([rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros(len(rows))])
        rows = rows / self.longest
        return np.column_stack([rows, np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1)))])

    def __call__(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        bits = (self._level(rows, query) - self.mean) @ self.axes >= 0
        return (bits * _PLACES[: bits.shape[1]]).sum(axis=1, dtype=np.uint64)


class SubstringIndexes:
    """Codes ordered by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.width = codes, 64 // SUBSTRINGS
        self.tables = []
        for k in range(SUBSTRINGS):
            part = self._part(codes, k)
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((order, values, starts, np.append(starts[1:], len(codes))))

    def _part(self, codes, k: int):
        return (codes >> np.uint64(k * self.width)) & np.uint64((1 << self.width) - 1)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Every row whose code differs in at most `radius` bits."""
        if radius >= 64:
            return np.arange(len(self.codes))
        marked = np.zeros(len(self.codes), bool)
        for k, (order, values, starts, ends) in enumerate(self.tables):
            # More bits than this in every substring would add up to more than the radius.
            most = (radius - k) // SUBSTRINGS
            near = np.bitwise_count(values ^ self._part(code, k)) <= most
            lengths = (ends - starts)[near]
            if len(lengths):
                first = np.repeat(starts[near] - (np.cumsum(lengths) - lengths), lengths)
                marked[order[first + np.arange(len(first))]] = True
        found = np.flatnonzero(marked)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def learn_codes(sample: np.ndarray, longest: float, count: int, kept: float = 0.98) -> tuple[Codes, int]:
    """Codes, and the radius that holds the share `kept` of the sample's true nearest neighbours."""
    codes = Codes(sample, longest)
    queries = np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int)
    values = sample[queries] @ sample.T
    values[np.arange(len(queries)), queries] = -np.inf
    count = min(count, len(sample) - 1)
    if count < 1:
        return codes, 64
    nearest = np.argpartition(-values, count - 1, axis=1)[:, :count]
    apart = np.bitwise_count(codes(sample)[nearest] ^ codes(sample[queries], True)[:, None])
    return codes, int(np.quantile(apart, kept, method="higher"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `count` nearest vectors, itself excepted.

    Nearest means largest inner product in double precision; ties go to the smaller id. With fewer
    candidates all are returned. Vectors that are null, zero or not finite throughout take no part, and only
    vectors of one length are compared. Of rows that repeat an id, any one counts. Queries and vectors are
    compared in blocks, so no task holds a whole table.
    """
    pick = lambda df: df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = stored(usable_vectors(pick(vectors), "vector").dropDuplicates(["id"]).withColumn("length", F.size("vector")), "vectors")
    asked = stored(usable_vectors(pick(queries), "vector").join(rows.select("id"), "id", "left_semi").dropDuplicates(["id"])
                   .withColumn("length", F.size("vector")), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    size = rows.count()
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLE_ROWS / max(1, size))) + 1)
    sample = sample.select("vector").toArrow().column(0).combine_chunks()
    places = places_by_length(sample)
    longest = {r.length: r.norm for r in rows.where(F.col("length").isin(list(places))).groupBy("length").agg(F.max(norm).alias("norm")).collect()}
    # Vectors of a length too rare for the sample are compared without codes.
    learned = {n: learn_codes(matrix(sample.take(pa.array(at))), longest[n], count) for n, at in places.items() if len(at) > count}
    blocks, asked_blocks = -(-size // BLOCK_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def dealt(df, own, own_blocks, other, other_blocks):
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(asked: DataFrame, everywhere: bool = False) -> DataFrame:
        def run(left, right):
            names = ["query_id", "vec_id", "score"]
            found = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
            if left.num_rows and right.num_rows:
                ids, values = right["id"].to_numpy(), matrix(right["vector"])
                goals = matrix(left["vector"])
                codes, radius = learned.get(values.shape[1], (None, 64))
                all_rows = np.arange(len(ids))
                if codes and not everywhere:
                    index, wanted = SubstringIndexes(codes(values)), codes(goals, True)
                for i, (query, goal) in enumerate(zip(left["id"].to_numpy(), goals)):
                    near = index.within(wanted[i], radius) if codes and not everywhere else all_rows
                    near = near[ids[near] != query]
                    scores = values[near] @ goal
                    if len(near) > 4 * count:  # ties at the border stay in
                        border = np.partition(scores, len(scores) - count)[len(scores) - count]
                        near, scores = near[scores >= border], scores[scores >= border]
                    best = np.lexsort((ids[near], -scores))[:count]
                    for part, x in zip(found, (np.full(len(best), query), ids[near][best], scores[best])):
                        part.append(x)
            return pa.table([pa.array(np.concatenate(x)) for x in found], names=names)

        return dealt(asked, "q", asked_blocks, "b", blocks).groupBy("length", "q", "b").cogroup(
            dealt(rows, "b", blocks, "q", asked_blocks).groupBy("length", "q", "b")).applyInArrow(
            run, "query_id long, vec_id long, score double")

    found = stored(search(asked), "neighbours")
    wanted = asked.join(rows.groupBy("length").agg(F.least(F.lit(count), F.count("id") - 1).alias("most")), "length")
    enough = found.groupBy("query_id").count()
    short = wanted.join(enough, wanted["id"] == enough["query_id"], "left").where(
        F.coalesce("count", F.lit(0)) < F.col("most")).select(*asked.columns)
    if not short.isEmpty():
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(search(short, everywhere=True))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_embeddings(vectors: DataFrame) -> DataFrame:
    """The 20 nearest of all other embeddings for each one whose id is divisible by 20."""
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
