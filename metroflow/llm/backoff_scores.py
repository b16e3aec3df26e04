"""Scores texts with a word bigram model run as a weighted backoff automaton.

A state is the last word read (or the start of a text). It has an arc for each word that followed it in
training, and a failure arc to the root, which knows single words only. One pass from left to right
follows the arcs and adds up their log-probabilities.

The model grows with the corpus, so no task holds it all. Documents are gathered into chunks. Each chunk
asks for the counts of just the words and pairs that it holds; the counting is dealt out by hash, many
counts to a row. Each chunk then builds the part of the automaton that its texts can walk through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.groups import held_out, stored
from metroflow.llm.text import as_bytes, mix, slices, word_hashes

CHUNK_WORDS = 500_000
PART_WORDS = 1_000_000  # words of the corpus per part of the counting
END = np.uint64(0x5BD1E995A1B2C3D5)  # stands for the end of a text, and so for the start of the next
WORDS, PAIRS = 0, 1
KEY_BYTES = (2, 8)  # what is sent of a key without the bits that its part implies; a part has about a million keys of 48 bits


def pack(values: np.ndarray, first: int, last: int) -> bytes:
    """The bytes from `first` to `last` of unsigned little-endian numbers, one plane per byte."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize)[:, first:last]
    return planes.T.tobytes()


def unpack(data: bytes, first: int, last: int, kind: type) -> np.ndarray:
    """What pack() was given, with zeros for the other bytes."""
    planes = np.frombuffer(data, np.uint8).reshape(last - first, -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, first:last] = planes.T
    return values.view(kind).ravel()


def _chunks(documents: DataFrame) -> DataFrame:
    """Rows of about CHUNK_WORDS words: ids, training flags, lengths, distinct words and the texts as indexes."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        ids, learn, tokens, lengths, size = [], [], [], [], 0

        def chunk():
            words, index = np.unique(np.concatenate(tokens), return_inverse=True)
            return pa.RecordBatch.from_pylist([{
                "chunk": number, "ids": ids, "learn": learn, "lengths": np.concatenate(lengths).tolist(),
                "words": words.tobytes(), "texts": pack(index.astype(np.uint32), 0, 3)}], schema=schema)

        schema = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                            ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("texts", pa.binary())])
        for batch in batches:
            texts, all_ids, flags = as_bytes(batch.column(1)), batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for a, b in slices(texts):
                hashes, bounds = word_hashes(texts[a:b])
                tokens.append(np.insert(hashes, bounds[1:], END))
                lengths.append(np.diff(bounds) + 1)
                ids += all_ids[a:b]
                learn += flags[a:b]
                size += len(tokens[-1])
                if size >= CHUNK_WORDS:
                    yield chunk()
                    number += 1
                    ids, learn, tokens, lengths, size = [], [], [], [], 0
        if ids:
            yield chunk()

    return documents.mapInArrow(
        run, "chunk long, ids array<long>, learn array<boolean>, lengths array<long>, words binary, texts binary")


class Chunk:
    """A chunk's texts as word indexes, with its distinct words and pairs."""

    def __init__(self, row: dict):
        self.ids, self.learn = row["ids"], row["learn"]
        self.lengths = np.array(row["lengths"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.texts = unpack(row["texts"], 0, 3, np.uint32).astype(np.int64)
        self.end = int(np.searchsorted(self.words, END))
        # The end token of one text stands before the first word of the next.
        before = np.concatenate(([self.end], self.texts[:-1]))
        self.pairs, self.pair_of = np.unique(before * len(self.words) + self.texts, return_inverse=True)

    def keys(self, kind: int) -> np.ndarray:
        if kind == WORDS:
            return self.words
        left, right = np.divmod(self.pairs, len(self.words))
        return mix(mix(self.words[left]) + self.words[right])

    def counts(self, kind: int) -> np.ndarray:
        """How often each word or pair stands in the chunk's training texts."""
        learn = np.repeat(np.array(self.learn, np.float64), self.lengths)
        items, size = (self.texts, len(self.words)) if kind == WORDS else (self.pair_of, len(self.pairs))
        return np.bincount(items, weights=learn, minlength=size).astype(np.uint32)


def corpus_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sums of all chunks' counts for each chunk's keys, and for each distinct key."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.uint64)
    np.add.at(totals, place, np.concatenate(counts).astype(np.uint64))
    return np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1]), totals


def _count(chunks: DataFrame, bits: int) -> DataFrame:
    """(chunk, kind, part, counts, known, total): the corpus counts of each chunk's keys, in key order.

    A part holds the keys that begin with the same `bits` bits. `known` and `total` are its distinct keys and
    their sum, given on one of its rows.
    """
    edges = [i << (64 - bits) for i in range(1, 1 << bits)]

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                for kind in (WORDS, PAIRS):
                    keys, counts = chunk.keys(kind), chunk.counts(kind)
                    order = np.argsort(keys)
                    keys, counts = keys[order], counts[order]
                    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
                    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["chunk"]] * len(rows)), pa.array([kind] * len(rows), pa.int32()),
                         pa.array([i for i, _, _ in rows], pa.int32()),
                         pa.array([pack(keys[a:b] << np.uint64(bits), *KEY_BYTES) for _, a, b in rows], pa.binary()),
                         pa.array([pack(counts[a:b], 0, 4) for _, a, b in rows], pa.binary())],
                        names=["chunk", "kind", "part", "keys", "counts"])

    def answer(table):
        keys = [unpack(x, *KEY_BYTES, np.uint64) for x in table["keys"].to_pylist()]
        found, totals = corpus_counts(keys, [unpack(x, 0, 4, np.uint32) for x in table["counts"].to_pylist()])
        first = [1] + [0] * (len(keys) - 1)
        return pa.table({
            "chunk": table["chunk"], "kind": table["kind"], "part": table["part"],
            "counts": pa.array([pack(x, 0, 8) for x in found], pa.binary()),
            "known": pa.array([x * int((totals > 0).sum()) for x in first]),
            "total": pa.array([x * int(totals.sum()) for x in first])})

    asked = chunks.mapInArrow(ask, "chunk long, kind int, part int, keys binary, counts binary")
    return asked.groupBy("kind", "part").applyInArrow(
        answer, "chunk long, kind int, part int, counts binary, known long, total long")


class BackoffAutomaton:
    """States are the words of one chunk; a word that training lacks leads to the root."""

    def __init__(self, chunk: Chunk, words: np.ndarray, pairs: np.ndarray, total: int, known: int, strength: float):
        """`words` and `pairs` are the corpus counts of the chunk's words and pairs.

        A pair's probability is its count plus `strength` times the second word's own probability, over
        the first word's count plus `strength`. The failure arc carries what that leaves to unseen pairs.
        """
        single = (words + 0.5) / (total + 0.5 * (known + 1))
        left, right = np.divmod(chunk.pairs, len(chunk.words))
        seen = pairs > 0
        weights = (pairs[seen] + strength * single[right[seen]]) / (words[left[seen]] + strength)
        self.states, self.start = len(chunk.words), chunk.end
        self.root = np.log10(single).tolist()
        self.arcs = dict(zip(chunk.pairs[seen].tolist(), np.log10(weights).tolist()))
        self.failure = np.log10(strength / (words + strength)).tolist()

    def score(self, text: list[int]) -> float:
        arcs, failure, root, states = self.arcs.get, self.failure, self.root, self.states
        total, state = 0.0, self.start
        for word in text:
            weight = arcs(state * states + word)
            total += failure[state] + root[word] if weight is None else weight
            state = word  # an unseen word's state has no arcs and a failure weight of 1: it is the root
        return total


def backoff_scores(documents: DataFrame, strength: float = 20.0) -> DataFrame:
    """Score every whole text, learning from the documents outside the held-out fifth.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen in training), train_tokens,
    base_score (single words only) and score, both log10 probabilities. Null and empty texts are just an
    end. Repeated rows are scored, and learnt from, once each; those with a null id are learnt from. An empty
    table gives an empty result.
    """
    held = held_out(F.col("doc_id"), 5, 1)
    chunks = stored(_chunks(documents.select(F.col("doc_id").cast("long"), "text", ~held)), "chunks")
    size = chunks.agg(F.sum(F.length("texts") / 3)).first()[0] or 0
    counts = stored(_count(chunks, max(0, int(size // PART_WORDS).bit_length())), "counts")
    stats = counts.where(F.col("kind") == WORDS).agg(F.sum("known"), F.sum("total")).first()
    known, total = stats[0] or 0, stats[1] or 0

    def run(left, right):
        chunk = Chunk(left.to_pylist()[0])
        found = []
        rows = sorted(right.select(["kind", "part", "counts"]).to_pylist(), key=lambda r: (r["kind"], r["part"]))
        for kind in (WORDS, PAIRS):
            values = np.concatenate([unpack(r["counts"], 0, 8, np.uint64) for r in rows if r["kind"] == kind])
            in_order = np.empty(len(values))
            in_order[np.argsort(chunk.keys(kind))] = values
            found.append(in_order)
        automaton = BackoffAutomaton(chunk, *found, total, known, strength)
        base = np.log10((found[0] + 0.5) / (total + 0.5 * (known + 1)))[chunk.texts]
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        texts = chunk.texts.tolist()
        return pa.table({
            "doc_id": pa.array(chunk.ids, pa.int64()), "held_out": pa.array([not x for x in chunk.learn]),
            "n_tokens": pa.array(chunk.lengths),
            "n_known": pa.array(np.add.reduceat((found[0] > 0)[chunk.texts].astype(np.int64), starts)),
            "train_tokens": pa.array([total] * len(starts), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base, starts)),
            "score": pa.array([automaton.score(texts[a:a + n]) for a, n in zip(starts.tolist(), chunk.lengths.tolist())])})

    return chunks.groupBy("chunk").cogroup(counts.select("chunk", "kind", "part", "counts").groupBy("chunk")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
