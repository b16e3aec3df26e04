"""Removes passages that occur before, found by ranking text positions at growing prefix lengths.

Positions whose texts agree over a prefix share a rank. A position that is alone with its rank can't repeat and
drops out; the others are ranked again over a longer prefix, until it has the full passage length. A rank is a
64-bit fingerprint, so that it is alike in every task and needs no trip back to its position.

1. Sample: each string of full length is stood for by the smallest-ranked short prefix inside it. Neighbouring
   strings mostly share one, so a run of them is one row. Spark sorts the rows by rank. Runs alone with theirs
   drop out, and runs whose whole texts agree fall to the first of them.
2. What is left is ranked position by position over twice the length: the rank of the first half beside that
   of the second. Spark sorts the pairs with their positions, and the first position of each pair stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.groups import stored, whole_groups
from metroflow.llm.text import as_bytes

LENGTH = 100
# Bytes of text whose positions are ranked at once inside a task; longer texts are taken in pieces.
PIECE_BYTES = 1 << 20
PLACE_BITS = np.uint64(21)

_random = np.random.default_rng(20240511)
_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15

# What is known of a run of strings.
SAMPLED, SAMPLED_OFTEN, OPEN, REPEATED = range(4)


class Ranks:
    """Ranks of all substrings of some bytes: equal strings have equal ranks."""

    powers = inverses = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Ranks.powers):
            size = max(len(data) + 1, PIECE_BYTES + 2 * LENGTH)
            Ranks.powers, Ranks.inverses = (
                np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, b, np.uint64))))
                for b in (_BASE, pow(_BASE, -1, 2**64)))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODE[data] * Ranks.powers[:len(data)])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * Ranks.inverses[start]

    def all(self, size: int) -> np.ndarray:
        """Ranks of the strings of `size` bytes at every place that has one."""
        places = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:places]) * Ranks.inverses[:places]


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Texts side by side, about PIECE_BYTES at a time: (text number, its offset, where it begins) and the bytes.

    Pieces of a longer text overlap, so that each string of `length` bytes lies in exactly one.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE_BYTES):
            part = text[at:at + PIECE_BYTES + length - 1]
            if held and size + len(part) > PIECE_BYTES:
                yield _side_by_side(held)
                held, size = [], 0
            held.append((number, at, part))
            size += len(part)
    if held:
        yield _side_by_side(held)


def _side_by_side(parts):
    numbers, offsets, texts = zip(*parts)
    begins = np.cumsum([0, *map(len, texts)])
    return np.array(numbers), np.array(offsets), begins, b"".join(texts)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def runs_of_strings(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share the smallest-ranked prefix inside: (text, at, strings, rank, rank of the whole run).

    No two strings of one run are equal, and equal strings lie in runs of equal rank.
    """
    prefix = length // 2
    for numbers, offsets, begins, text in pieces(texts, length):
        ranks = Ranks(np.frombuffer(text, np.uint8))
        short = ranks.all(prefix)
        # The place in the low bits tells ties apart, the first one winning.
        least = sliding_least((short >> PLACE_BITS << PLACE_BITS) | np.arange(len(short), dtype=np.uint64), length - prefix + 1)
        chosen = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        inside = np.ones(len(chosen) + 1, bool)
        for end in begins[1:-1].tolist():  # strings that would reach into the next text
            inside[end - length + 1:end] = False
        inside[-1] = False
        new = inside[:-1] & np.concatenate(([True], (chosen[1:] != chosen[:-1]) | ~inside[:-2]))
        start = np.flatnonzero(new)
        last = inside[:-1] & (np.concatenate((new[1:], [True])) | ~inside[1:])
        end = np.flatnonzero(last) + 1
        part = np.searchsorted(begins, start, side="right") - 1
        yield (numbers[part], start - begins[part] + offsets[part], end - start, short[chosen[start]],
               ranks.of(start, end + length - 1))


def first_in_group(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows, whether each differs from the one before in any key."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def sampled_runs(docs: DataFrame, length: int) -> DataFrame:
    """Rows (deal, rank, whole, doc, at, strings, state) to be sorted by `deal`.

    Equal runs of a batch of documents are summed up first. Only one run of each rank goes to that rank's
    group, so that no group holds more rows than there are batches; the others are open or repeated already.
    """

    def sample(batches):
        for batch in batches:
            found = list(runs_of_strings(as_bytes(batch["text"]), length))
            if not found:
                continue
            text, at, strings, rank, whole = (np.concatenate(c) for c in zip(*found))
            doc = batch["doc"].to_numpy()[text]
            order = np.lexsort((at, doc, strings, whole, rank))
            doc, at, strings, rank, whole = (c[order] for c in (doc, at, strings, rank, whole))
            first, head = first_in_group(rank, whole, strings), first_in_group(rank)
            kinds = np.add.reduceat(first.astype(np.int64), np.flatnonzero(head))[np.cumsum(head) - 1]
            state = np.where(~first, REPEATED, np.where(~head, OPEN, np.where(kinds > 1, SAMPLED_OFTEN, SAMPLED)))
            deal = np.where(head, rank, rank * np.uint64(3) + at.astype(np.uint64) + doc.astype(np.uint64) * np.uint64(_BASE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (deal.view(np.int64), rank.view(np.int64), whole.view(np.int64), doc,
                                       at.astype(np.int32), strings.astype(np.int32), state.astype(np.int8))],
                names=["deal", "rank", "whole", "doc", "at", "strings", "state"])

    return docs.select("doc", "text").mapInArrow(
        sample, "deal long, rank long, whole long, doc long, at int, strings int, state byte")


def judged_runs(batches):
    """Drop runs that are alone with their rank; of equal ones the first stays open and the others are repeated."""
    for table in whole_groups(batches, "deal"):
        rank, whole, doc, at, strings, state = (table[c].to_numpy() for c in ("rank", "whole", "doc", "at", "strings", "state"))
        sampled = state <= SAMPLED_OFTEN
        order = np.lexsort((at, doc, strings, whole, rank, ~sampled))
        rank, whole, doc, at, strings, state = (c[order] for c in (rank, whole, doc, at, strings, state))
        many = int(sampled.sum())
        if many:
            first, head = first_in_group(rank[:many], whole[:many], strings[:many]), first_in_group(rank[:many])
            starts = np.flatnonzero(head)
            kinds = np.add.reduceat(first + (state[:many] == SAMPLED_OFTEN).astype(np.int64), starts)[np.cumsum(head) - 1]
            state = state.copy()
            state[:many] = np.where(~first, REPEATED, np.where(kinds > 1, OPEN, SAMPLED))
        left = state >= OPEN
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[left]), pa.array(at[left]), pa.array(strings[left]), pa.array(state[left] == REPEATED)],
            names=["doc", "at", "strings", "repeated"])


def flat_lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and the elements; null lists have none."""
    return np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()), column.flatten()


def ranked_positions(docs: DataFrame, length: int) -> DataFrame:
    """(head, tail, doc, at): the rank pair of every string in the open `runs` of a document."""
    half = length // 2

    def rank(batches):
        for batch in batches:
            row, runs = flat_lists(batch["runs"])
            texts = as_bytes(batch["text"])
            doc = batch["doc"].to_numpy()
            start, many = runs.field("at").to_numpy().astype(np.int64), runs.field("strings").to_numpy().astype(np.int64)
            for lo in range(0, len(start), 1 << 13):
                part = slice(lo, lo + (1 << 13))
                strings = [texts[r][a:a + n + length - 1] for r, a, n in zip(row[part].tolist(), start[part].tolist(), many[part].tolist())]
                begins = np.cumsum([0, *map(len, strings[:-1])])
                ranks = Ranks(np.frombuffer(b"".join(strings), np.uint8))
                step = np.arange(many[part].sum()) - np.repeat(np.cumsum(many[part]) - many[part], many[part])
                place = np.repeat(begins, many[part]) + step
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranks.of(place, place + half).view(np.int64)),
                     pa.array(ranks.of(place + half, place + length).view(np.int64)),
                     pa.array(np.repeat(doc[row[part]], many[part])),
                     pa.array((np.repeat(start[part], many[part]) + step).astype(np.int32))], names=["head", "tail", "doc", "at"])

    return docs.mapInArrow(rank, "head long, tail long, doc long, at int")


def cut_repeats(length: int):
    """A function that drops from each text the bytes under repeated strings."""

    def cut(batches):
        for batch in batches:
            texts = as_bytes(batch["text"])
            run_row, runs = flat_lists(batch["runs"])
            first_row, first = flat_lists(batch["firsts"])
            start, end = runs.field("at").to_numpy(), runs.field("at").to_numpy() + runs.field("strings").to_numpy()
            first = first.to_numpy()
            run_bounds, first_bounds = (np.searchsorted(r, np.arange(len(texts) + 1)) for r in (run_row, first_row))
            kept, spans = [], []
            for i, text in enumerate(texts):
                a, b = run_bounds[i:i + 2]
                if a == b:
                    kept.append(text)
                    spans.append([])
                    continue
                edge = np.zeros(len(text) + 1, np.int64)
                np.add.at(edge, start[a:b], 1)
                np.add.at(edge, end[a:b], -1)
                repeated = np.cumsum(edge[:-1]) > 0
                repeated[first[slice(*first_bounds[i:i + 2])]] = False
                seen = np.concatenate((np.zeros(length, np.int64), np.cumsum(repeated)))
                covered = seen[length:] > seen[:-length]
                change = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
                kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
                spans.append([{"start": s, "end": e} for s, e in change.reshape(-1, 2).tolist()])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, texts)), pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                names=["doc_id", "n_bytes", "kept", "spans"])

    return cut


def numbered(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, doc, text), where the long `doc` is unique and follows the order of the ids.

    Unique integer ids are their own numbers. Otherwise rows are sorted by id, nulls first, and then by text.
    """
    docs = docs.select("doc_id", "text")
    whole = docs.schema["doc_id"].dataType.typeName() in ("byte", "short", "integer", "long")
    if whole and docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("doc", F.col("doc_id").cast("long"))
    return stored(docs.orderBy(F.asc_nulls_first("doc_id"), "text").withColumn("doc", F.monotonically_increasing_id()), "texts")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of any `length`-byte string that also starts earlier.

    Returns (doc_id, n_bytes, kept, spans): the text's UTF-8 bytes, those left over, and the removed ranges.
    Earlier means in a document with a smaller id or further ahead in the same one; strings may overlap and are
    judged on the texts as given. Texts shorter than `length`, empty and null ones stay whole (null as empty).
    Rows that share an id are ordered by their texts, and rows with a null id come first. An empty table gives
    an empty result; other columns are ignored. `length` is even and at least 2.
    """
    docs = numbered(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(sampled_runs(docs, length).repartition(parts, "deal").sortWithinPartitions("deal").mapInArrow(
        judged_runs, "doc long, at int, strings int, repeated boolean"), "runs")
    run = F.struct("at", "strings")
    open_runs = runs.where("NOT repeated").groupBy("doc").agg(F.collect_list(run).alias("runs"))
    pairs = ranked_positions(docs.select("doc", "text").join(open_runs, "doc"), length)
    place = F.row_number().over(Window.partitionBy("head", "tail").orderBy("doc", "at"))
    firsts = stored(pairs.withColumn("place", place).where("place = 1").select("doc", "at"), "first-positions")
    found = runs.groupBy("doc").agg(F.collect_list(run).alias("runs")).join(
        firsts.groupBy("doc").agg(F.collect_list("at").alias("firsts")), "doc", "left")
    return docs.join(found, "doc", "left").select("doc_id", "text", "runs", "firsts").mapInArrow(
        cut_repeats(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, kept binary, "
                             "spans array<struct<start: int, end: int>>")


def passage_digests(docs: DataFrame) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes, and a digest of the rest."""
    cut = without_repeated_passages(docs)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
