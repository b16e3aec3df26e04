"""Repeated passages against a plain search of all strings. All texts are made up for the tests."""

import hashlib
import random

import pytest

from metroflow.llm import repeated_passages


def plain_cut(rows, length):
    """{row number: (kept bytes, removed ranges)} by looking up every string."""
    seen, out = set(), {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, rows[i][1] or ""))
    for i in order:
        text = (rows[i][1] or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(string)
        spans, last = [], 0
        for at, flag in enumerate([*gone, 0]):
            if flag and not last:
                spans.append([at, at])
            if last and not flag:
                spans[-1][1] = at
            last = flag
        out[i] = (bytes(b for b, flag in zip(text, gone) if not flag), [tuple(s) for s in spans])
    return out


def texts_with_copies(draw):
    words = ["ba", "do", "ki", "lu", "ça", "ne", "po", "über", "ti,", "x"]
    new = lambda n: " ".join("".join(draw.choices(words, k=3)) for _ in range(n))
    passage, copy = new(20), new(60)
    edited = copy.split(" ")
    edited[30] = "changed"
    texts = [new(draw.randint(1, 80)) for _ in range(60)]
    texts += [new(draw.randint(0, 9)) + passage[draw.randint(0, 9):] + new(draw.randint(0, 9)) for _ in range(25)]
    return texts + [copy, copy, " ".join(edited), passage * 3, None, "", "y" * 99, "y" * 100, "y" * 350, "ab" * 300]


@pytest.mark.parametrize("length", [100, 24])
def test_equals_plain_search(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 700)  # longer texts are cut into pieces
    draw = random.Random(length)
    texts = texts_with_copies(draw)
    draw.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").repartition(5)
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(table, length).collect()}
    assert len(found) == len(rows)
    for i, (kept, spans) in plain_cut(rows, length).items():
        r = found[rows[i][0]]
        assert (bytes(r.kept), [tuple(s) for s in r.spans], r.n_bytes) == (kept, spans, len((rows[i][1] or "").encode()))


def test_repeated_and_null_ids(spark):
    draw = random.Random(1)
    texts = texts_with_copies(draw)[60:90]
    rows = [(draw.choice([None, 1, 2, 3]), t) for t in texts] + [(2, texts[0]), (2, texts[0])]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = repeated_passages.passage_digests(table).collect()
    digest = lambda kept: hashlib.sha256(kept).hexdigest()
    expected = [(rows[i][0] or 0, len(spans), digest(kept)) for i, (kept, spans) in plain_cut(rows, 100).items()]
    assert sorted((r.doc_id or 0, r.n_spans, r.kept_sha256) for r in found) == sorted(expected)
    assert repeated_passages.passage_digests(table.limit(0)).count() == 0
