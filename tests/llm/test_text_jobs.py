"""Text jobs against plain Python versions. All texts here are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from metroflow.llm import (
    backoff_scores, byte_bpe, language_profiles, line_runs, shingle_join, source_mix, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_lines long, score double"


def documents(spark, texts, sources=None):
    """Rows with extra columns that bear the names of results."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), -1, -1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["ba", "do", "ki", "lu", "ma", "ne", "po", "ra", "Su", "ti,", "ça", "über"]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    long = " ".join(draw.choices(words, k=30_000))
    return [None, "", " \n\t ", "one", "x" * 20_000, long, *plain, *plain[:3], plain[0]]


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_the_vocabulary_librarys(spark, texts):
    texts = [*texts, "It's we'll  \n\n x²½ 12 345 🙂🙂  a  b", " " * 3000, "'re'l'll"]
    known = byte_bpe.read_ranks(ranks_path())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    rows = byte_bpe.encode(documents(spark, texts), ranks_path()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.n_tokens == len(row.ids)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_appends_and_edits_encode_like_the_whole_text():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(ranks_path()))
    whole = lambda text: [t for p in byte_bpe.split_pieces(text) for t in encoder.encode_piece(p.encode())]
    draw = random.Random(9)
    text = byte_bpe.EncodedText(encoder, "It'")
    for part in ["r", "e  ", " ", "fine", "ly, don't", "\n\n", "x"]:
        text.append(part)
        assert text.ids() == whole(text.text)
    for _ in range(60):
        start = draw.randint(0, len(text.text))
        text.replace(start, min(len(text.text), start + draw.randint(0, 4)), draw.choice(["", " ", "'s", "tion", "é", "  a"]))
        assert text.ids() == whole(text.text)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, keep_first):
    texts = [f"own line {i}\n  Shared LINE \n\nshared line\nfew {i % 5}" for i in range(12)] + [None, "", "\n\n", "few 0"]
    rows = {r.doc_id: r for r in line_runs.drop_shared_lines(documents(spark, texts), keep_first=keep_first).collect()}
    assert len(rows) == len(texts)
    assert rows[3].text == "own line 3\n\nfew 3" and (rows[3].n_lines, rows[3].n_dropped) == (5, 2)
    assert rows[0].text == (texts[0] if keep_first else "own line 0\n\nfew 0")
    assert (rows[12].text, rows[12].n_lines, rows[14].text, rows[14].n_lines) == ("", 1, "\n\n", 3)


def test_near_copies_equal_brute_force(spark, texts):
    draw = random.Random(2)
    base = [f"w{draw.randint(0, 400)}" for _ in range(150)]
    near = []
    for _ in range(40):  # some above and some below the border
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(150)] = f"v{draw.randint(0, 400)}"
        near.append(" ".join(copy))
    texts = [*texts, *near, near[0].upper()]
    sets = []
    for text in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {i: {j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in range(len(sets))}
    for small in (1000, 8):  # the second deals groups out in blocks
        rows = {r.doc_id: r for r in shingle_join.near_copies(documents(spark, texts), small=small).collect()}
        assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in links.items()}
        for i, row in rows.items():
            reached, new = {i}, {i}
            while new:
                new = {k for j in new for k in links[j]} - reached
                reached |= new
            assert row.component_id == min(reached) and row.kept == (i == min(reached))


def test_runs_repeat_until_links_are_found(spark):
    draw = random.Random(5)
    first = [[f"w{draw.randint(0, 10**6)}" for _ in range(100)] for _ in range(200)]
    second = [[*x[:50], "other", *x[51:]] for x in first]
    docs = documents(spark, [" ".join(x) for x in first + second])
    rows = shingle_join.near_copies(docs, runs=1, small=4).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in rows} == {i: (1, i % 200) for i in range(400)}


def test_full_buckets_keep_every_document(spark):
    hashes = bytes(4 * shingle_join.POSITIONS)
    rows = spark.createDataFrame([(i, i * 7919, hashes, 200) for i in range(200)], "rep long, node long, hashes binary, size long")
    assert shingle_join._split(rows, 1, range(1), 0.8).select("rep").distinct().count() == 200


def test_large_buckets_are_dealt_out_in_proportion_to_their_size(spark):
    for size in (2_000, 20_000):
        bucket = spark.range(size).selectExpr("5L AS node", "id AS rep", f"{size}L AS size")
        pieces = shingle_join._led_blocks(bucket, 500)
        assert size <= pieces.count() <= 1.2 * size
        assert pieces.groupBy("piece").count().selectExpr("max(count)").first()[0] < 700


def test_one_large_group_of_near_copies(spark):
    """Made-up pages that differ from their template in two words each."""
    draw = random.Random(8)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(300):
        page = list(base)
        page[draw.randrange(200)], page[draw.randrange(200)] = f"a{i}", f"b{i}"
        texts.append(" ".join(page))
    rows = shingle_join.near_copies(documents(spark, texts), small=40).collect()
    grams = [{tuple(w[j:j + 5]) for j in range(196)} for w in (t.split() for t in texts)]
    for r in rows:
        links = sum(len(grams[r.doc_id] & g) >= 0.8 * len(grams[r.doc_id] | g) for g in grams) - 1
        assert (r.n_links, r.component_id) == (links, 0)


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None), (4, "")], "doc_id long, text string")
    kept = shingle_join.without_near_copies(rows).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "None"]


def test_mix_meets_every_budget(spark):
    texts = ["w " * (i % 7 + 1) for i in range(200)] + [None, " \t"]
    sources = {i: ("a" if i < 150 else "b" if i < 190 else None) for i in range(202)}
    docs = documents(spark, texts, sources)
    rows = source_mix.mix_amounts(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for row in rows:
        source = sources[row.doc_id]
        taken[source] += row.taken
        size[source] += row.size
        target[source] = row.target
        assert row.taken <= 3 * row.size
    total = sum(size.values())
    # Weights 1, 2 and 3; the null source is small and stops at three times its size.
    assert target[None] == 3 * size[None] and math.isclose(target["b"], 2 * target["a"])
    assert math.isclose(sum(target.values()), total)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(rows) == sorted(source_mix.mix_amounts(docs.repartition(5)).collect())
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_single_word_scores_and_pair_probabilities(spark, texts):
    rows = {r.doc_id: r for r in backoff_scores.backoff_scores(documents(spark, texts), strength=3.0).collect()}
    split = lambda t: [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [0]
    words, pairs = Counter(), Counter()
    for i, text in enumerate(texts):
        if zlib.crc32(str(i).encode()) % 5 != 1:
            words.update(split(text))
            pairs.update(zip([0, *split(text)], split(text)))
    total, known = sum(words.values()), len(words)
    single = lambda w: (words[w] + 0.5) / (total + 0.5 * (known + 1))
    for i, text in enumerate(texts):
        tokens, row = split(text), rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(words[w] > 0 for w in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10(single(w)) for w in tokens), rel_tol=1e-9)
        both = sum(math.log10((pairs[a, b] + 3 * single(b)) / (words[a] + 3)) for a, b in zip([0, *tokens], tokens))
        assert math.isclose(row.score, both, rel_tol=1e-9)


def test_held_out_languages_are_told_apart(spark):
    draw = random.Random(1)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["ção", "que", "os"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)] + [(200, None, "aa"), (201, " 12 !", "bb"), (202, "the thing", None)]
    found = {r.doc_id: r for r in language_profiles.predicted_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, text, lang in rows if i < 200)
    assert found[200].lang_pred == found[201].lang_pred == "und" and found[202].lang_pred == "aa"


def test_held_out_toxicity(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["ba", "do", "ki", "lu", "ma", "ne", "po", "ra"], k=3))
    rows, marks = [], []
    for i in range(600):  # made-up insults mark the toxic texts
        toxic = i % 6 == 0
        rows.append((i, " ".join([word() for _ in range(30)] + ["grobnik!", "Schlumpfert"] * toxic)))
        if i % 2 == 0:
            marks.append((i, int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(marks + [(1001, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert [i for i, r in found.items() if r.predicted] == [i for i, _ in rows if i < 600 and i % 6 == 0]
    assert toxicity.without_toxic(docs, labels).count() == len(rows) - 100


@pytest.mark.parametrize("job", [
    line_runs.shared_line_digests, shingle_join.near_copy_links, source_mix.mix_amounts, source_mix.mixed_documents,
    backoff_scores.backoff_scores, language_profiles.predicted_languages, lambda d: byte_bpe.token_digests(d, ranks_path()),
    lambda d: toxicity.toxicity_scores(d, d.selectExpr("doc_id", "1 AS toxic"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, ["x"]).where("false")).count() == 0


def test_counts_of_very_frequent_words_are_whole():
    keys = [np.array([3, 9], np.uint64), np.array([9], np.uint64)]
    found, totals = backoff_scores.corpus_counts(keys, [np.array([1, 4_000_000_000], np.uint32), np.array([4_000_000_000], np.uint32)])
    assert [x.tolist() for x in found] == [[1, 8_000_000_000], [8_000_000_000]] and totals.tolist() == [1, 8_000_000_000]
