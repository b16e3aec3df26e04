"""Finds near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A chosen-path join gathers candidates. Each document is a row of min-hash values. A bucket that holds too
many documents is split by values sampled for that bucket, so that alike documents stay together in at
least one part; small buckets are compared outright. A bucket that hardly shrinks when it is split holds one
large group of near copies: its blocks are compared each with itself and with a few leaders that all of them
share, which takes time and space in proportion to the group. Independent runs repeat this until they connect nearly
all links of a sample of documents, which is compared with every document. Documents connected by candidates
are then compared exactly, shingle by shingle, within their groups, so the counted links are true ones and no
pairs are written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.llm.groups import (
    bounds_of, connected_components, links_in_groups, over_pieces, roots, stored)
from metroflow.llm.text import as_bytes, mix, release_memory, shingle_sets

POSITIONS = 64  # min-hash values of a document
AUDITED = 1000  # documents whose links are looked for among all documents
LEADERS = 32  # documents of a large bucket that all its blocks are compared with, on average
SHRINKS = 0.6  # a bucket that keeps more than this share of its parent isn't split again
RECALL = 0.999  # share of those links that the runs must connect
_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of POSITIONS values per set; two sets agree at a position with the chance of their similarity."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((len(sets), POSITIONS), np.uint32)
    for k in range(POSITIONS):
        out[:, k] = np.minimum.reduceat((values ^ _SEEDS[k]) * _FACTORS[k] >> np.uint64(32), starts)
    return out


def _sketch(documents: DataFrame, words: int) -> DataFrame:
    """(doc, set_a, set_b, hashes) of each document that has words; equal sets have equal set_a and set_b."""

    def run(batches):
        release_memory()
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for lo in range(0, len(texts), 500):
                sets = shingle_sets(texts[lo:lo + 500], words)
                some = [i for i, s in enumerate(sets) if len(s)]
                if some:
                    sets = [sets[i] for i in some]
                    sums = np.array([[np.bitwise_xor.reduce(mix(s)), mix(s + np.uint64(len(s))).sum()] for s in sets])
                    a, b = sums.astype(np.uint64).view(np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(some) if not lo else pa.array([i + lo for i in some])),
                         pa.array(a), pa.array(b), pa.array([row.tobytes() for row in min_hashes(sets)], pa.binary())],
                        names=["doc", "set_a", "set_b", "hashes"])

    return documents.mapInArrow(run, "doc long, set_a long, set_b long, hashes binary")


def _split(rows: DataFrame, level: int, runs: range, similarity: float) -> DataFrame:
    """Move documents (rep, hashes, node, size) to child buckets (rep, node, above) by the values sampled for the node.

    `above` is the size of the bucket that they come from.
    Each position is sampled with a chance of 1 / (similarity x positions): a document goes to about one
    child or two, and a pair as similar as asked shares one child on average. Every node samples something.
    """
    chance = np.uint64(int(2**64 / (similarity * POSITIONS)))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint32).reshape(-1, POSITIONS)
            reps, nodes = batch.column("rep").to_numpy(), batch.column("node").to_numpy().view(np.uint64)
            above = batch.column("size").to_numpy()
            for number in runs if level == 0 else [0]:
                parent = mix(nodes + np.uint64(number * 7919 + 1))
                drawn = mix(parent[:, None] ^ _SEEDS[None, :]) < chance
                spare = number if level == 0 else parent.view(np.int64)
                drawn[np.arange(len(drawn)), spare % POSITIONS] |= ~drawn.any(axis=1)
                row, position = np.nonzero(drawn)
                child = mix(parent[row] ^ mix(_SEEDS[position] + hashes[row, position]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reps[row]), pa.array(child.view(np.int64)), pa.array(above[row])], names=["rep", "node", "above"])

    return rows.select("rep", "node", "hashes", "size").mapInArrow(run, "rep long, node long, above long")


def _led_blocks(leaves: DataFrame, small: int) -> DataFrame:
    """Deal buckets (node, rep, size) into pieces of about `small` documents; each also gets the bucket's leaders."""
    blocks = F.ceil(F.col("size") / small)
    leads = F.pmod(F.xxhash64("rep", "node"), F.col("size")) < LEADERS
    own = F.array(F.pmod(F.xxhash64("rep"), blocks))
    block = F.explode(F.when((blocks > 1) & leads, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own))
    return leaves.select("node", "rep", block.alias("block")).select(F.xxhash64("node", "block").alias("piece"), "rep")


def _least_alike(similarity: float) -> float:
    """Equal min-hash values that a pair as similar as asked has at least: four standard deviations below the mean."""
    return (similarity - 0.2) * POSITIONS


def _candidates(reps: DataFrame, similarity: float, runs: range, small: int, depth: int) -> DataFrame:
    """Candidate links (a, b): each member of a bucket with the smallest one that it is connected to there."""
    hashes = reps.select("rep", "hashes")
    rows = hashes.select("rep", "hashes", F.lit(0).cast("long").alias("node"), F.lit(2**62).alias("size"))
    leaves = None
    for level in range(depth):
        dealt = stored(_split(rows, level, runs, similarity), "buckets")
        sizes = dealt.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        dealt = stored(dealt.join(sizes, "node"), "buckets")
        full = (F.col("size") > small) & (F.col("size") < SHRINKS * F.col("above")) & F.lit(level < depth - 1)
        leaf = dealt.where(~full).select("node", "rep", "size")
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        rest = dealt.where(full).select("node", "rep", "size")
        if level == depth - 1 or rest.isEmpty():
            break
        rows = rest.join(hashes, "rep")
    least = _least_alike(similarity)

    def compare(table):
        table = table.combine_chunks()
        values = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32).reshape(-1, POSITIONS)
        ids = table["rep"].to_numpy()
        low, high = [], []
        for lo, hi in bounds_of(table["piece"].to_numpy()):
            if hi - lo == 2:
                if (values[lo] == values[lo + 1]).sum() >= least:
                    low.append(ids[lo:lo + 1])
                    high.append(ids[lo + 1:hi])
                continue
            own = values[lo:hi]
            alike = np.zeros((hi - lo, hi - lo), np.uint8)
            for k in range(POSITIONS):
                alike += own[:, None, k] == own[None, :, k]
            root = roots(alike >= least, ids[lo:hi])
            low.append(root[root != ids[lo:hi]])
            high.append(ids[lo:hi][root != ids[lo:hi]])
        if low:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], names=["a", "b"])

    pieces = _led_blocks(leaves, small).join(hashes, "rep")
    return over_pieces(pieces, compare, "a long, b long")


def jaccard_links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets are at least so similar, exactly; shingles are taken in slices."""
    sizes = np.array([len(s) for s in sets], np.float64)
    if len(sets) == 2:
        shared = np.intersect1d(*sets, assume_unique=True).size
        shared = np.array([[sizes[0], shared], [shared, sizes[1]]])
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)))
        width = max(256, 4_000_000 // len(sets))
        for start in range(0, len(values), width):
            lo, hi = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), min(width, len(values) - start)), np.float32)
            part[row[lo:hi], column[lo:hi] - start] = 1
            shared += part @ part.T
    return shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9


def _sampled_links(reps: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """True links (a, b) of a sample of documents a, looked for among all documents b; at most one for each b."""
    share = int(1e6 * min(1, AUDITED / max(1, reps.count()))) + 1
    sample = reps.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < share).select(F.col("rep").alias("doc"), "hashes")
    sample = texts.join(F.broadcast(sample), "doc").dropDuplicates(["doc"]).toArrow().combine_chunks()
    ids, sets = sample["doc"].to_numpy(), shingle_sets(as_bytes(sample["text"]), words)
    known = np.frombuffer(b"".join(sample["hashes"].to_pylist()), np.uint32).reshape(-1, POSITIONS).T.copy()
    least, turn = _least_alike(similarity), np.random.default_rng(7)

    def look(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows if len(ids) else 0, 500):
                part = batch.slice(lo, 500)
                values = np.frombuffer(b"".join(part.column("hashes").to_pylist()), np.uint32).reshape(-1, POSITIONS)
                alike = np.zeros((len(values), len(ids)), np.uint8)
                for k in range(POSITIONS):
                    alike += values[:, k, None] == known[k]
                reps = part.column("rep").to_numpy()
                near = (alike >= least) & (reps[:, None] != ids)
                some = np.flatnonzero(near.any(axis=1))
                pick = np.argmax(near[some] * turn.random((len(some), len(ids))), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pick), pa.array(reps[some])], names=["place", "doc"])

    def check(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                own, places = shingle_sets(as_bytes(part.column("text")), words), part.column("place").to_numpy()
                true = np.array([jaccard_links([sets[i], x], similarity)[0, 1] for i, x in zip(places, own)], bool)
                yield pa.RecordBatch.from_arrays([pa.array(ids[places[true]]), part.column("doc").filter(pa.array(true))],
                                                 names=["a", "b"])

    near = stored(reps.select("rep", "hashes").mapInArrow(look, "place long, doc long"), "sampled")
    return stored(near.join(texts, "doc").select("place", "doc", "text").mapInArrow(check, "a long, b long"), "sampled")


def _recall(links: DataFrame, groups: DataFrame) -> float:
    """The share of links (a, b) whose ends are in one group; 1 if there are no links."""
    ends = [groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab"]
    found = links.join(ends[0], "a", "left").join(ends[1], "b", "left").agg(
        F.avg(F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False)).cast("double"))).first()[0]
    return 1.0 if found is None else found


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                similarity: float = 0.8, runs: int = 12, small: int = 1000, depth: int = 6) -> DataFrame:
    """One row per document: id, n_links, component_id, copy_of and kept.

    n_links counts the other documents that are near copies of it, exact ones included. component_id is
    the smallest id that the document reaches by links (itself included), copy_of the smallest id with
    the same shingles, and kept marks the one document of each component that stays. Words are split at
    white space and A-Z lower-cased. A text of fewer than five words is one shingle; null, empty and blank
    texts link with nothing, and so do rows with a null id. Rows that repeat an id are copies like others
    but count once. Ids are whole numbers. `runs` are made at a time until the sampled recall reaches RECALL.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"),
                                                            F.col(text_col).alias("text"))
    sketches = stored(_sketch(texts, words), "sketches")
    reps = stored(sketches.groupBy("set_a", "set_b").agg(
        F.min("doc").alias("rep"), F.count_distinct("doc").alias("copies"), F.first("hashes").alias("hashes")), "classes")
    sampled = _sampled_links(reps, texts, words, similarity)
    candidates, done = None, 0
    while True:
        new = stored(_candidates(reps, similarity, range(done, done + runs), small, depth), "candidates")
        candidates, done = new if candidates is None else candidates.unionByName(new), done + runs
        groups = connected_components(candidates)
        if _recall(sampled, groups) >= RECALL:
            break
    members = groups.join(reps.select(F.col("rep").alias("node"), "copies"), "node").join(
        texts.withColumnRenamed("doc", "node"), "node").dropDuplicates(["node"])

    def near(table):
        return jaccard_links(shingle_sets(as_bytes(table["text"]), words), similarity)

    linked = links_in_groups(members, near, small // 2).withColumnRenamed("node", "rep")
    classes = (reps.select("set_a", "set_b", "rep", "copies").join(linked, "rep", "left")
               .select("set_a", "set_b", "rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component")))
    known = sketches.select("doc", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select(
        "doc", "n_links", "component", "rep").dropDuplicates(["doc"])
    ids = documents.select(id_col)
    return ids.join(known, ids[id_col].cast("long") == known["doc"], "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", ids[id_col].cast("long")).alias("component_id"),
        F.coalesce("rep", ids[id_col].cast("long")).alias("copy_of"),
        F.coalesce(F.col("component") == ids[id_col].cast("long"), F.lit(True)).alias("kept"))


def near_copy_links(documents: DataFrame) -> DataFrame:
    """Near copies at the standard setting: five words and a similarity of 0.8 or more."""
    return near_copies(documents)


def without_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies of others: one of each group stays, that with the smallest id.

    Of rows that repeat an id, one stays. Rows with a null id all stay.
    """
    found = stored(near_copies(documents, id_col, text_col), "near-copies")
    dropped = broadcast_if_small(found.where(~F.col("kept")).select(id_col).distinct())  # spares the texts a shuffle
    rest = documents.join(dropped, id_col, "left_anti").select(documents.columns)
    if found.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        return rest
    return rest.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(rest.where(F.col(id_col).isNull()))
