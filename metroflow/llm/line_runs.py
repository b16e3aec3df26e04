"""Removes lines that many documents share, counting them in levelled sorted runs.

Line keys are hashed to 128 bits and counted per batch of documents. A batch first drops the keys that
the runs already know to be frequent (a merge anti-join), then adds a sorted run of its own counts.
When a level has gathered enough runs they are merged into one run of the next level, so the number of
runs stays logarithmic in the number of batches.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflow.llm.groups import stored
from metroflow.llm.text import as_bytes

STRIPPED = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return line.strip(STRIPPED).lower()


def _hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


class LineRuns:
    """Sorted runs of (line, documents), in levels."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.frequent: DataFrame | None = None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, lines: DataFrame) -> None:
        """Count one batch of (line) rows, one for each document that holds the line."""
        if self.frequent is not None:
            lines = lines.join(self.frequent, "line", "left_anti")
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        self.levels[0].append(stored(counts.sortWithinPartitions("line"), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = self._merged(self.levels[level]).sortWithinPartitions("line")
            self.levels[level + 1].append(stored(merged, "line-run"))
            self.levels[level] = []
            level += 1
        runs = [run for level in self.levels for run in level]
        # Counts of known lines stop growing, but they stay in the runs and so stay frequent.
        self.frequent = stored(self._merged(runs).where(F.col("documents") >= self.min_docs).select("line"),
                               "frequent-lines")


def drop_shared_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                      batches: int = 4, keep_first: bool = False, counts: bool = True) -> DataFrame:
    """Drop every line whose key is found in at least `min_docs` documents; the rest stays, joined by \\n.

    All columns come back, plus, with `counts`, n_lines and n_dropped (columns of those names are replaced). White space
    is no key, so blank lines stay. Null text counts as one empty line and comes back empty. Repeated
    rows count as documents of their own. With `keep_first`, the document with the smallest id keeps
    its copy of a shared line, so that no passage is lost altogether. Documents come in `batches` dealt
    by a hash of the id; together they hold every document.
    """
    added = ["n_lines", "n_dropped"] if counts else []
    documents = documents.drop(*added)
    kind = documents.schema[id_col].dataType

    def keys(rows):
        for batch in rows:
            ids, lines = [], []
            for number, text in enumerate(as_bytes(batch.column(1))):
                found = {_hash(k) for k in map(line_key, text.split(b"\n")) if k}
                lines += found
                ids += [number] * len(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(lines, pa.binary())], names=["doc", "line"])

    found = stored(documents.select(id_col, text_col).mapInArrow(
        keys, T.StructType([T.StructField("doc", kind), T.StructField("line", T.BinaryType())])), "line-keys")
    runs = LineRuns(min_docs)
    for number in range(batches):
        runs.add(found.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == number).select("line"))
    shared = found.join(runs.frequent, "line", "left_semi")
    if keep_first:
        first = shared.groupBy("line").agg(F.min("doc").alias("first"))
        shared = shared.join(first, "line").where(~F.col("doc").eqNullSafe(F.col("first")))
    shared = shared.groupBy("doc").agg(F.collect_set("line").alias("_shared"))
    joined = documents.join(shared, documents[id_col].eqNullSafe(shared["doc"]), "left").drop(shared["doc"])
    names = documents.columns
    place = names.index(text_col)

    def rebuild(rows):
        for batch in rows:
            texts, totals, dropped = [], [], []
            shared_lines = batch.column(batch.num_columns - 1).to_pylist()
            for text, gone in zip(as_bytes(batch.column(place)), shared_lines):
                lines = text.split(b"\n")
                kept = lines
                if gone:
                    gone = set(gone)
                    kept = [x for x in lines if not (k := line_key(x)) or _hash(k) not in gone]
                texts.append(b"\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
            if counts:
                columns += [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in documents.schema),
                           *(T.StructField(name, T.LongType()) for name in added)])
    return joined.mapInArrow(rebuild, schema)


def shared_line_digests(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and the SHA-256 of what stays of its text."""
    kept = drop_shared_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
