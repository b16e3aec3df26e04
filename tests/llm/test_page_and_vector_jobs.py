"""Page and embedding jobs against plain Python versions, on small made-up rows."""

import base64
import hashlib
from collections import defaultdict

import numpy as np

from metroflow.llm import hamming_search, vector_graph, warc_chunks

VECTORS = "vec_id long, embedding array<float>, label int"


def test_pages_survive_the_archive(spark):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "long " * 5000, "<p>é</p>\r\n\r\nWARC/1.1\r\n", "x"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n ?" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    chunks = warc_chunks.payload_chunks(pages, chunk_bytes=1000)
    assert chunks.where("record_id = '3'").count() == 25
    back = defaultdict(bytes)
    last = {}
    for row in sorted(warc_chunks.read_archives(warc_chunks.write_archives(chunks), chunk_bytes=700).collect(),
                      key=lambda r: (r.record_id, r.chunk_no)):
        back[int(row.record_id)] += row.data or b""
        assert row.record_type == "revisit" or row.payload_digest == base64.b32encode(
            hashlib.sha1(back[int(row.record_id)]).digest()).decode()
        last[int(row.record_id)] = row
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = min(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert last[i].refers_to == (None if first == i else str(first)) and last[i].payload_bytes == len(data)
        assert back[i] == (data if first == i else b"")
        assert last[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert warc_chunks.archived_pages(pages.where("false")).count() == 0


def vectors(spark, copies=40):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(300, 16))
    rows = np.vstack([base, base[:copies] + draw.normal(size=(copies, 16)) * 0.1, base[:1] + draw.normal(size=(60, 16)) * 0.08])
    rows = rows.astype(np.float32)
    listed = [(i, [float(x) for x in v], i % 2 if i >= 340 else i % 300 % 3) for i, v in enumerate(rows)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, [1.0], 1)]
    return rows.astype(float), [x[2] for x in listed], spark.createDataFrame(listed + odd, VECTORS)


def test_vector_links_equal_brute_force(spark):
    rows, labels, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    found = {r.vec_id: r for r in vector_graph.near_vectors(table).collect()}
    assert len(found) == len(rows) + 5 and links.sum() > 2 * len(rows)
    assert all(found[i].n_links == links[i].sum() - 1 for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1005))
    assert vector_graph.near_vectors(table.where("false")).count() == 0


def test_links_across_many_clusters_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 200)
    draw = np.random.default_rng(0)
    first, turn = draw.normal(size=(2, 2000, 16))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    turn -= (turn * first).sum(axis=1, keepdims=True) * first
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    second = 0.981 * first + np.sqrt(1 - 0.981**2) * turn
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(np.vstack([first, second]))], VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_vectors(table).collect()}
    assert found == {i: (1, i % 2000) for i in range(4000)}


def test_search_finds_most_true_neighbours(spark):
    rows, _, table = vectors(spark)
    found = defaultdict(list)
    for row in hamming_search.nearest_vectors(table, table.where("vec_id % 7 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row)
    hits = total = 0
    for query in range(0, len(rows), 7):
        values = rows @ rows[query]
        values[query] = -np.inf
        got = found[query]
        assert [r.rank for r in got] == list(range(1, 11)) and query not in {r.vec_id for r in got}
        assert np.allclose([r.score for r in got], values[[r.vec_id for r in got]])
        hits += len({r.vec_id for r in got} & set(np.argsort(-values)[:10].tolist()))
        total += 10
    assert hits >= 0.9 * total
    few = table.where("vec_id < 4")
    assert hamming_search.nearest_vectors(few, few, 10).count() == 12
    assert hamming_search.nearest_vectors(few.where("false"), few, 10).count() == 0


def test_each_vector_length_is_compared_by_itself(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [2.0, 4.1], 1), (4, [1.0, 2.0, 0.0], 1), (5, [1.0, 2.0, 0.1], 1),
            (6, [1.0, 2.0], None), (7, [3.0], 1), (8, [1.0, 2.0], 2)]
    table = spark.createDataFrame(rows, VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_graph.near_vectors(table).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), 4: (1, 4, True), 5: (1, 4, False),
                     6: (0, 6, True), 7: (0, 7, True), 8: (0, 8, True)}
    near = hamming_search.nearest_vectors(table, table.where("vec_id in (3, 4, 7)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in near] == [(3, 1), (3, 2), (3, 6), (4, 5)]  # ties to smaller ids


def test_large_groups_are_connected_by_the_search_alone(monkeypatch):
    monkeypatch.setattr(vector_graph, "AUDITED", 0)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(8, 24)).repeat(100, axis=0)
    rows = vector_graph.unit(centres + draw.normal(size=(800, 24)) * 0.07)
    neighbours, ids = vector_graph.robust_prune(rows @ rows.T), np.arange(800)
    assert (vector_graph.audited_groups(rows, neighbours, ids, 0.98) == vector_graph.roots(rows @ rows.T >= 0.98, ids)).all()
