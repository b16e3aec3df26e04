"""Toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: negatives are never labelled. The loss on unlabelled text
is corrected by the share of toxic text expected in it (the class prior), and the corrected loss on
negatives is kept from falling below zero, which would mean overfitting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.groups import held_out
from metroflow.llm.text import LOWER, as_bytes, slices

GRAM = 6  # bytes of a feature; white space, digits and signs all read as one blank
MARK_BITS = 22
SLICE = 300_000  # bytes of text handled at once; each takes about fifty bytes of memory
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def gram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of six bytes as a number, and the text that it stands in. Texts never share a run."""
    blank = b" " * GRAM
    data = _LETTERS[np.frombuffer(b" " + blank.join(texts) + blank, np.uint8)].astype(np.uint64)
    count = len(data) - GRAM + 1
    keys = data[:count].copy()
    for k in range(1, GRAM):
        keys |= data[k:count + k] << np.uint64(8 * k)
    return keys, np.cumsum([0, *(len(t) + GRAM for t in texts)])


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _MULTIPLIER) >> np.uint64(64 - MARK_BITS)


def presence(texts: list[bytes], vocabulary: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of each feature found in each text, once each.

    `marks` flags the hash slots that hold a feature, so that only likely keys are looked up.
    """
    rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a, b in slices(texts, SLICE):
        keys, begins = gram_keys(texts[a:b])
        at = np.flatnonzero(marks[_slots(keys)])
        place = np.searchsorted(vocabulary, keys[at])
        hit = vocabulary[np.minimum(place, len(vocabulary) - 1)] == keys[at]
        row = np.searchsorted(begins, at[hit], side="right") - 1
        found = np.unique(row * len(vocabulary) + place[hit])
        rows.append(found // len(vocabulary) + a)
        columns.append(found % len(vocabulary))
    return np.concatenate(rows), np.concatenate(columns)


def mark_table(vocabulary: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[_slots(vocabulary)] = True
    return marks


def choose_features(positive: list[bytes], unlabelled: list[bytes], prior: float, most: int,
                    least_texts: int = 3) -> np.ndarray:
    """The runs that surely mark toxic texts, the surest first up to `most`.

    Unlabelled text holds a `prior` share of toxic texts, which alone explains `prior` times a run's
    share of toxic texts. A run is kept if that explains most of what unlabelled text has of it.
    """
    keys, texts = np.empty(0, np.uint64), np.empty(0)
    for a, b in slices(positive, SLICE):
        found, begins = gram_keys(positive[a:b])
        new = np.concatenate([np.unique(found[lo:hi]) for lo, hi in zip(begins[:-1], begins[1:])])
        keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
        texts = np.bincount(place, weights=np.concatenate([texts, np.ones(len(new))]))
    keys, texts = keys[texts >= least_texts], texts[texts >= least_texts]
    if not len(keys):
        return np.zeros(1, np.uint64)
    marks, elsewhere = mark_table(keys), np.full(len(keys), 0.5)
    for a, b in slices(unlabelled, SLICE):
        elsewhere += np.bincount(presence(unlabelled[a:b], keys, marks)[1], minlength=len(keys))
    elsewhere /= len(unlabelled) + 1
    ratio = np.log(texts / len(positive) / elsewhere)
    proof = 2 * texts * ratio  # close to a log-likelihood ratio: chance alone seldom reaches 20
    sure = np.flatnonzero((ratio > np.log(0.6 / prior)) & (proof > 20))
    if not len(sure):
        sure = np.argsort(-proof, kind="stable")[:1]
    return np.sort(keys[sure[np.argsort(-proof[sure], kind="stable")[:most]]])


def fit_nonnegative_pu(positive, unlabelled, n_positive: int, n_unlabelled: int, features: int, prior: float,
                       steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear classifier under the non-negative corrected risk (logistic loss).

    `positive` and `unlabelled` are (text number, feature number) arrays. Adam steps on all texts.
    """
    weights = np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def values(found, count):
        return np.bincount(found[0], weights=weights[found[1]], minlength=count) + weights[-1]

    def gradient(found, slope):
        return np.append(np.bincount(found[1], weights=slope[found[0]], minlength=features), slope.sum())

    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        p, u = values(positive, n_positive), values(unlabelled, n_unlabelled)
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        as_negative = (gradient(unlabelled, sigmoid(u) / n_unlabelled)
                       - prior * gradient(positive, sigmoid(p) / n_positive))
        if negative >= 0:
            slope = as_negative - prior * gradient(positive, sigmoid(-p) / n_positive)
        else:
            slope = -as_negative  # the corrected risk fell below zero: step back
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", folds: int = 5, held_fold: int = 0, most_positive: int = 3000,
          most_unlabelled: int = 6000, features: int = 4096) -> dict:
    """Learn a model from documents outside the held-out fold.

    The fit takes at most about `most_positive` confirmed toxic texts and `most_unlabelled` texts drawn
    from all training documents by a hash of the id; the class prior is the toxic share of all labelled
    training documents. Labels with a null id or mark are ignored. Without any toxic text the model
    scores every document 0.
    """
    ids = documents.where(F.col(id_col).isNotNull() & ~held_out(F.col(id_col), folds, held_fold))
    marked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .where(~held_out(F.col(id_col), folds, held_fold))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_mark")))
    counts = marked.agg(F.count("_id").alias("n"), F.sum("_mark").alias("toxic")).first()
    total = ids.count()
    if not counts.toxic or not total:
        return {"keys": np.zeros(1, np.uint64), "weights": np.zeros(1), "offset": -50.0, "prior": 0.0}

    def drawn(share: float, salt: int):
        return F.pmod(F.xxhash64(F.lit(salt), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000) + 1

    chosen = marked.where("_mark = 1").withColumnRenamed("_id", id_col).where(
        drawn(min(1.0, most_positive / counts.toxic), 1)).select(id_col)
    positive = as_bytes(ids.select(id_col, text_col).join(chosen, id_col, "left_semi")
                        .select(text_col).toArrow().column(0))
    unlabelled = as_bytes(ids.where(drawn(min(1.0, most_unlabelled / total), 2)).select(text_col).toArrow().column(0))
    if not positive or not unlabelled:
        return {"keys": np.zeros(1, np.uint64), "weights": np.zeros(1), "offset": -50.0, "prior": 0.0}
    prior = min(0.5, max(0.001, counts.toxic / counts.n))
    keys = choose_features(positive, unlabelled, prior, features)
    marks = mark_table(keys)
    found, elsewhere = presence(positive, keys, marks), presence(unlabelled, keys, marks)
    # Labels may favour toxic texts. Unlabelled text has no larger toxic share than its share of texts with as
    # many features as a toxic text has explains; fewer may be there by chance. A prior a little too small only
    # makes the model more careful.
    known, other = np.bincount(found[0], minlength=len(positive)), np.bincount(elsewhere[0], minlength=len(unlabelled))
    enough = max(1.0, np.median(known) / 2)
    prior = max(0.001, 0.9 * min(prior, (other >= enough).mean() / ((known >= enough).mean() or 1.0)))
    weights, offset = fit_nonnegative_pu(found, elsewhere, len(positive), len(unlabelled), len(keys), prior)
    return {"keys": keys, "weights": weights, "offset": offset, "prior": prior}


def _scorer(model: dict):
    """A function that scores a list of texts."""
    keys, weights, offset = model["keys"], model["weights"], model["offset"]
    marks = mark_table(keys)

    def scores(texts: list[bytes]) -> np.ndarray:
        rows, columns = presence(texts, keys, marks)
        raw = np.bincount(rows, weights=weights[columns], minlength=len(texts)) + offset
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))

    return scores


def score(documents: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every document, from its whole text; null and empty texts get the offset's score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        scores = _scorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(as_bytes(batch.column(1))))],
                                             names=[id_col, "score"])

    return documents.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")


def without_toxic(documents: DataFrame, labels: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that a model learnt from their own labels scores below `least`, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels, text_col=text_col))
    place = documents.columns.index(text_col)

    def run(batches):
        scores = _scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(as_bytes(batch.column(place))) < least))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learnt from the other four fifths' labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5). Repeated rows score
    alike; extra columns are ignored; an empty table gives an empty result.
    """
    scored = score(documents, train(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
