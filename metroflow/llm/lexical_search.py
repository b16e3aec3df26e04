"""Ranked lexical search of a stated set of items in all documents, as dense matrix products.

Items are taken in tiles whose distinct terms make a compact vocabulary. A task turns its documents, a tile at
a time, into a matrix of term impacts and multiplies the items' term weights with it in float64. Weights and
impacts are integers, and a product covers only so many terms that no sum can reach 2^53, so every score is
exact. Each task keeps the best documents of each item; equal scores are told apart by the document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from metroflow.llm.text import as_bytes, slices, word_hashes

# (item, vocabulary term) cells of an item tile (8 bytes each in a task) and documents of a document tile.
ITEM_CELLS = 1 << 22
TILE_DOCUMENTS = 256
# Bits of a term's hash that are looked up first; most terms of a document are in no item.
FILTER_BITS = 20
# No impact of a term reaches this.
MOST_IMPACT = 10**6
# Ascii bytes other than letters and digits end a term.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NO_ID = np.iinfo(np.int64).min


class Vocabulary:
    """The distinct terms of a tile of items, looked up by hash."""

    def __init__(self, items: list[np.ndarray]):
        self.terms = np.unique(np.concatenate(items)) if items else np.empty(0, np.uint64)
        self.places = [np.searchsorted(self.terms, terms) for terms in items]

    def counts(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For ranges of texts: their start, each one's number of terms, and (text, place, occurrences) of known terms."""
        likely = np.zeros(1 << FILTER_BITS, bool)
        mask = np.uint64(len(likely) - 1)
        likely[self.terms & mask] = True
        for a, b in slices(texts):
            hashes, bounds = word_hashes(texts[a:b], GAP)
            at = np.flatnonzero(likely[hashes & mask])
            place = np.searchsorted(self.terms, hashes[at])
            hit = place < len(self.terms)
            hit[hit] = self.terms[place[hit]] == hashes[at[hit]]
            text = np.searchsorted(bounds, at[hit], side="right") - 1
            pairs, times = np.unique(text * len(self.terms) + place[hit], return_counts=True)
            yield a, np.diff(bounds), *np.divmod(pairs, max(1, len(self.terms))), times


def item_tiles(items: DataFrame, key: str, text: str, cells: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(keys, distinct term hashes) of the items, in tiles of at most `cells` items times terms (one item at least)."""

    def terms(batches):
        for batch in batches:
            found = []
            for item in as_bytes(batch["text"]):
                found.append(np.unique(word_hashes([item], GAP)[0]).tobytes())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, pa.binary())], names=["key", "terms"])

    kind = items.schema[key].dataType.simpleString()
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(terms, f"key {kind}, terms binary")
    keys, tile, size = [], [], 0
    for row in rows.toLocalIterator():
        found = np.frombuffer(bytes(row.terms), np.uint64)
        if tile and (len(tile) + 1) * (size + len(found)) > cells:
            yield keys, tile
            keys, tile, size = [], [], 0
        keys.append(row.key)
        tile.append(found)
        size += len(found)
    if tile:
        yield keys, tile


def corpus_statistics(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and in how many documents each term of the vocabulary occurs."""

    def count(batches):
        texts = terms = 0
        holding = np.zeros(len(vocabulary.terms), np.int64)
        for batch in batches:
            for _, lengths, _, place, _ in vocabulary.counts(as_bytes(batch["text"])):
                texts, terms = texts + int((lengths > 0).sum()), terms + int(lengths.sum())
                holding += np.bincount(place, minlength=len(holding))
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(([-2, -1], at))), pa.array(np.concatenate(([texts, terms], holding[at])))],
            names=["place", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    holding = np.array([sums.get(i, 0) for i in range(len(vocabulary.terms))], np.int64)
    return sums.get(-2, 0), sums.get(-1, 0), holding


def product(weights: np.ndarray, impacts: np.ndarray, most_weight: int) -> np.ndarray:
    """Exact integer product of two float64 matrices of whole numbers, in runs of terms whose sums stay below 2^53."""
    terms = max(1, (2**53 - 1) // (MOST_IMPACT * max(1, most_weight)))
    total = np.zeros((weights.shape[0], impacts.shape[1]), np.int64)
    for at in range(0, weights.shape[1], terms):
        total += (weights[:, at:at + terms] @ impacts[at:at + terms]).astype(np.int64)
    return total


class Best:
    """The `k` best (score, document) pairs of each item; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.score = np.zeros((items, k), np.int64)
        self.doc = np.full((items, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        last = self.score[:, -1:]
        better = (scores > last) | ((scores == last) & (scores > 0) & (docs[None, :] < self.doc[:, -1:]))
        for item in np.flatnonzero(better.any(axis=1)):
            score = np.concatenate((self.score[item], scores[item, better[item]]))
            doc = np.concatenate((self.doc[item], docs[better[item]]))
            order = np.lexsort((doc, -score))[:self.k]
            self.score[item], self.doc[item] = score[order], doc[order]


def search_tile(docs: DataFrame, keys: pa.Array, kind: str, items: list[np.ndarray], k: int) -> DataFrame:
    """(item, item_id, doc_id, score): each task's best documents of every item of a tile."""
    vocabulary = Vocabulary(items)
    texts, all_terms, holding = corpus_statistics(docs, vocabulary)
    weight = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()]

    def score(batches):
        weights = np.zeros((len(items), len(vocabulary.terms)))
        for item, places in enumerate(vocabulary.places):
            weights[item, places] = np.array(weight, float)[places]
        best = Best(len(items), k)
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for start, lengths, text, place, times in vocabulary.counts(as_bytes(batch["text"])):
                longness = np.array([10 + 90 * n * texts // all_terms if n else 1 for n in lengths.tolist()], np.int64)
                impact = 10**9 * times // (1000 * times + 8 * longness[text])
                for lo in range(0, len(lengths), TILE_DOCUMENTS):
                    a, b = np.searchsorted(text, (lo, lo + TILE_DOCUMENTS))
                    present, column = np.unique(place[a:b], return_inverse=True)
                    impacts = np.zeros((len(present), min(TILE_DOCUMENTS, len(lengths) - lo)))
                    impacts[column, text[a:b] - lo] = impact[a:b]
                    best.add(product(weights[:, present], impacts, max(weight, default=0)),
                             ids[start + lo:start + lo + impacts.shape[1]])
        item, rank = np.nonzero(best.score)
        doc = best.doc[item, rank]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), keys.take(pa.array(item)), pa.array(doc, mask=doc == NO_ID),
             pa.array(best.score[item, rank])], names=["item", "item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"item long, item_id {kind}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring documents of each item, by rank: (item_id, rank, doc_id, score).

    A term is a run of ascii letters, digits and other characters above ascii, with A-Z lower-cased. Its weight
    falls with the documents that hold it; its impact on a document grows with its share of the text. Documents
    that share no term with an item are not listed, so that an item without terms has no rows. Every item row is
    searched for itself, repeated ones too; repeated documents are all listed, and a null id comes first among
    equal scores. Document ids are integers; other columns are ignored. Null texts have no terms.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType
    kind = id_type.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for keys, tile in item_tiles(items, "item_id", "text", ITEM_CELLS):
        found = search_tile(docs, pa.array(keys, to_arrow_type(id_type)), kind, tile, k)
        order = [F.desc("score"), F.asc_nulls_first("doc_id")]
        # Tasks are merged in groups first, so that no item gathers the rows of all tasks at once.
        for group in (["item", F.pmod(F.spark_partition_id(), F.lit(64))], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
        out = out.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return out
