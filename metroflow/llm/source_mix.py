"""Mixes sources to target weights with exact word budgets, in DataFrame operations only.

Every document gets a random key from a hash of its id. Documents are range-sorted by source and key,
running word totals are summed up across the ranges, and each source is cut at its exact budget. The cut
is one key per source, so it is applied to the documents without moving their texts. A source whose
budget exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.groups import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, group: str | None, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the earlier rows of the group, in `order`, not the row itself.

    The rows are range-sorted over all partitions by group and order. Each range is summed on its own;
    the ranges' totals, a few rows per group, give each range its start. No group meets in one task.
    """
    by = [] if group is None else [F.col(group)]
    ranged = stored(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range", *by).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("_range").alias("_at"), *(b.alias("_of") for b in by),
                           F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    same = F.col("_range") == F.col("_at")
    if group is not None:
        same &= F.col(group).eqNullSafe(F.col("_of"))
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, same)
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_at", "_of", "_total", "_start"))


def source_cuts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(sizes, cuts): a row (id, source, key, size) per document, and a row per source with its budget.

    Sources in code point order, null last, weigh `weights`, repeating; together they share as many words
    as there are. No source gets more than `most_epochs` times its size; what is over goes to the others
    by weight until none is above. `cuts` has source, source_size, target, epochs (whole repeats of the
    source), cut_key and cut_words: documents with a smaller key join once more, the one at the key
    gives that many words.
    """
    sizes = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), word_count(F.col(text_col)).alias("size")), "sizes")
    sources = running_totals(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one")),
                             None, [F.col("source").asc_nulls_last()], "one", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place"), F.lit(len(weights))) + 1).cast("int"))
    sources = stored(sources.select("source", "source_size", weight.alias("weight"),
                                    (most_epochs * F.col("source_size")).alias("most")), "sources")
    all_words, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share = (all_words or 0) / (all_weights or 1)  # words per unit of weight
    while True:
        full = F.col("most") <= share * F.col("weight")
        capped, free = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = (all_words - (capped or 0)) / free if free else share
        if level <= share * (1 + 1e-12):
            break
        share = level
    budget = F.round("target").cast("long")
    sources = (sources.withColumn("target", F.least(F.col("most").cast("double"), share * F.col("weight")))
               .withColumn("epochs", F.coalesce(F.floor(budget / F.col("source_size")), F.lit(0)))
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))
    # Repeated ids share a key: they are cut together, each giving the same number of words.
    keyed = sizes.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    before = running_totals(keyed, "source", [F.col("key")], "words", "before")
    rest = sources.select(F.col("source").alias("_source"), "rest")
    cut = (before.join(rest, F.col("source").eqNullSafe(F.col("_source")))
           .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
           .select("_source", F.col("key").alias("cut_key"),
                   F.ceil((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words")))
    cuts = sources.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_words")
    return sizes, stored(cuts, "cuts")


def mix_amounts(documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target and taken (repeats counted). Empty and null texts have no
    words and give none; an empty table gives an empty result.
    """
    sizes, cuts = source_cuts(documents)
    cuts = cuts.withColumnRenamed("source", "_source")
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("epochs") + last).alias("taken"))


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 7) -> DataFrame:
    """The mix itself: the documents' columns, a row for each time that a document is taken.

    A source's last document is cut after the words that its budget still holds.
    """
    _, cuts = source_cuts(documents, id_col, text_col, source_col, seed=seed)
    cuts = cuts.select(F.struct("*").alias("_cut"))
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    joined = documents.join(cuts, F.col(source_col).eqNullSafe(F.col("_cut.source")))
    words = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    start = F.concat_ws("", F.slice(words, F.lit(1), F.greatest(F.lit(1), F.col("_cut.cut_words")).cast("int")))
    full = F.array_repeat(F.col(text_col), (F.col("_cut.epochs") + F.when(
        key < F.col("_cut.cut_key"), 1).otherwise(0)).cast("int"))
    copies = F.when(key == F.col("_cut.cut_key"), F.concat(full, F.array(start))).otherwise(full)
    return joined.withColumn("_copy", F.explode(copies)).withColumn(text_col, F.col("_copy")).select(documents.columns)
