"""Language identification by rank-order profiles of n-grams.

A language's profile is the list of its most frequent n-grams over all training texts. A text is given to
the language whose profile ranks the text's own most frequent n-grams least out of place.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.groups import held_out
from metroflow.llm.text import LOWER, as_bytes

LONGEST = 4  # bytes of an n-gram
PROFILE = 300  # n-grams of a profile, and out-of-place steps of an n-gram that a profile lacks
UNKNOWN = "und"
_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to LONGEST bytes as numbers, and how often each stands in the text.

    Words are set apart by single blanks; n-grams of a blank alone or with a blank inside are left out.
    """
    data = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    blank = data == 32
    wide = data.astype(np.uint32)
    keys, inside = [wide[~blank]], np.zeros(len(data), bool)
    key = wide
    for n in range(2, LONGEST + 1):
        key = (key[:-1] << np.uint32(8)) | wide[n - 1:]
        if n > 2:
            inside = inside[:-1] | blank[n - 2:-1]
        else:
            inside = inside[:-1]
        keys.append(key[~inside])
    keys = np.sort(np.concatenate(keys))
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[edges], np.diff(np.append(edges, len(keys)))


def learn_profiles(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The most frequent n-grams of each language over all given texts, most frequent first."""

    def count(batches):
        for batch in batches:
            texts, langs = as_bytes(batch.column(0)), batch.column(1).to_pylist()
            for lang in set(langs):
                own = b" ".join(t for t, x in zip(texts, langs) if x == lang)
                keys, counts = gram_counts(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)),
                                                  pa.array(counts)], names=["lang", "gram", "n"])

    grams = (documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
             .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = grams.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict(documents: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the nearest profile's language, and 1 minus its share of the largest distance.

    Null texts and texts without a letter are `und` with score 0, as is everything if there is no profile.
    """
    langs = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint32))
    places = np.full((len(langs), len(grams) + 1), -PROFILE * 2, np.int64)  # far away: the language lacks it
    for i, lang in enumerate(langs):
        places[i, np.searchsorted(grams, np.array(profiles[lang], np.uint32))] = np.arange(len(profiles[lang]))
    kind = documents.schema[id_col].dataType.simpleString()

    def nearest(text: bytes) -> tuple[str, float]:
        if not langs or not (_ASCII_LETTER.search(text) or any(c.isalpha() for c in text.decode())):
            return UNKNOWN, 0.0
        keys, counts = gram_counts(text)
        if not len(keys):
            return UNKNOWN, 0.0
        top = keys[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
        at[grams[at] != top] = len(grams)
        steps = np.minimum(np.abs(places[:, at] - np.arange(len(top))), PROFILE).sum(axis=1)
        best = int(np.argmin(steps))
        return langs[best], float(1 - steps[best] / (PROFILE * len(top)))

    def run(batches):
        for batch in batches:
            found = [nearest(t) for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())],
                                             names=[id_col, "lang_pred", "score"])

    return documents.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Every document's language, learnt from the documents outside the held-out quarter.

    Returns doc_id, held_out, lang_pred and score.
    """
    held = held_out(F.col("doc_id"), 4, 2)
    found = predict(documents, learn_profiles(documents.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
