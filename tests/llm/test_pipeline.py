"""The whole way from raw documents to tokens. All texts are made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["ba", "do", "ki", "lu", "ma", "ne", "po", "ra"], k=3))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        if i % 5 == 0:
            words += ["grobnik!", "Schlumpfert"]  # made-up insults
        rows.append((i, " ".join(words) + "\nread more here" * (i % 5 == 1), "en", "a", 0, "kept"))
    rows += [(900, rows[3][1], "en", "a", 0, "kept"), (901, rows[3][1] + " tail", "en", "a", 0, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int, doc string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(i, 0, 1) for i in range(5, 300, 10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, left, scratch).write.parquet(f"{scratch}/{name}")
        left = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = left.collect()
        if name != "encoding":
            assert left.columns == docs.columns
            assert {(r.n_lines, r.doc) for r in seen[name]} == {(0, "kept")}  # columns that bear the stages' own names
    clean = {i for i in range(400) if i % 5} | {900, 901}
    assert {r.doc_id for r in seen["toxicity"]} == clean
    assert [r.doc_id for r in seen["line_dedup"] if "read more" in r.text] == [1]
    assert {r.doc_id for r in seen["near_copies"]} == clean - {900, 901}
    assert sorted(r.doc_id for r in seen["source_mix"]) == sorted(clean - {900, 901})  # one source: every document once
    assert {r.doc_id for r in seen["encoding"]} == clean - {900, 901} and all(len(r.ids) == r.n_tokens > 0 for r in seen["encoding"])
