"""Lexical search and exact clustering against plain Python versions. All rows are made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from metroflow.llm import lexical_search, sharded_clusters

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    found = []
    for item, text in items:
        scored = []
        for doc, words in held:
            longness = 10 + 90 * len(words) * n_docs // length if length else 1
            score = 0
            for term in set(terms(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for _, w in held) + 1)))
                score += weight * (10**9 * words.count(term) // (1000 * words.count(term) + 8 * longness))
            if score > 0:
                scored.append((-score, doc))
        found += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(found)


def test_search_equals_plain_scores(spark, monkeypatch):
    draw = random.Random(5)
    words = ["Ba", "do-ki", "ça", "x9", "lu", "ÉTÉ", "été", "ma_ne", "po", "7"]
    texts = [None, "", " .,\n", "Ba", "x" * 9_000, " ".join(draw.choices(words, k=5_000))]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    docs = list(enumerate(texts + texts[6:20]))
    items = [(0, "ba DO"), (1, None), (2, "nothing known"), (3, "ÉTÉ été ça x9"), (4, " ".join(words)), (None, "lu po")]
    rows = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(3)
    asked = spark.createDataFrame([(t, i) for i, t in items], "text string, item_id long")
    expected = plain_search(docs, [(-1 if i is None else i, t) for i, t in items], 7)
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 8)
    for cells in (30, 1 << 22):  # several tiles of items, and one
        monkeypatch.setattr(lexical_search, "ITEM_CELLS", cells)
        found = lexical_search.ranked_documents(rows, asked, 7).fillna(-1, "item_id").collect()
        assert sorted(map(tuple, found)) == expected


def test_search_of_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ba"), (1, "ba")], "item_id int, text string")
    assert lexical_search.ranked_documents(none, items).count() == 0
    docs = spark.createDataFrame([(None, "ba"), (4, "ba"), (4, "ba"), (5, "do")], "doc_id long, text string")
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    found = lexical_search.ranked_documents(docs, items)
    assert sorted((r.item_id, r["rank"], r.doc_id or 0) for r in found.collect()) == sorted([(1, 1, 0), (1, 2, 4), (1, 3, 4)] * 2)


def test_products_stay_exact_beyond_53_bits():
    weights = np.full((1, 40_000), 999_983.0)
    impacts = np.full((40_000, 1), 999_979.0)
    assert lexical_search.product(weights, impacts, 999_983)[0, 0] == 40_000 * 999_983 * 999_979


def plain_clusters(rows, k, rounds, scale):
    points = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centers = [list(v) for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(near(v)[1], []).append(v)
        for j, members in groups.items():
            centers[j] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in points), centers


@pytest.mark.parametrize("count", [120, 3])
def test_clusters_equal_plain_rounds(spark, monkeypatch, count):
    monkeypatch.setattr(sharded_clusters, "BLOCK_PAIRS", 50)
    monkeypatch.setattr(sharded_clusters, "SHARD_COLUMNS", 3)
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(count, 8)).astype(np.float32))]
    rows += [(0, rows[0][1]), (1, rows[2][1])]  # a repeated row and a repeated id
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    members, centroids = sharded_clusters.clustered(table.repartition(3), clusters=5, rounds=3, dims=8)
    expected, centers = plain_clusters(rows, 5, 3, 64)
    assert sorted(map(tuple, members.collect())) == expected
    assert [r.cells for r in centroids.orderBy("cluster").collect()] == centers


def test_cluster_report_adds_up(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist(), None) for i, v in enumerate(draw.normal(size=(50, 64)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sharded_clusters.cluster_report(table).collect()
    assert len(found) == 50 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
    _, centers = plain_clusters([r[:2] for r in rows], 16, 3, 64)
    assert {(r.cluster, r.centroid_sha256) for r in found} <= {
        (i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centers)}
    assert sharded_clusters.cluster_report(table.limit(0)).count() == 0
