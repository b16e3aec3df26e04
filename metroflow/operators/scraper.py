"""Jobs over the stored scraper arrival log and the network's segment dimension.

The segment dimension comes from the fixed network table (a few hundred rows), so it joins the
arrival log as a size-checked broadcast: the log is never shuffled to match it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.common import broadcast_if_small
from metroflow.functions.columns import SERVICE_HOURS, parse_wall_time, run_time_seconds

HOUR_COLUMNS = [f"h{h:02d}" for h in SERVICE_HOURS]
MATRIX_KEY = ["date", "line", "station", "prev_station", "direction"]
# Direction words: down/up on most lines, outer/inner loop on line 2.
DOWN, UP, OUTER, INNER = "하행", "상행", "외선", "내선"
LOOP_LINE = 2


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, with the table's row count on each row (one scan)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count"),
                 F.col("_rows").cast("long").alias("row_count"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(rows))


def _top_k(df: DataFrame, key: F.Column, order: list, n: int, below: bool) -> DataFrame:
    """Exact top-n by `order`, where `key` is the leading sort value.

    A large n makes Spark's ordered take merge n rows from every partition in one task, so the
    rows are first cut at an approximate quantile of `key` chosen to keep a margin above n; the
    cut is verified by a count and dropped if it kept too few rows.
    """
    total = df.count()
    if n >= total:
        return df.orderBy(*order)
    share = min(1.0, 1.5 * n / total + 1000.0 / total)
    q = share if below else 1.0 - share
    cut = df.select(key.cast("double").alias("_k")).approxQuantile("_k", [q], 0.001)[0]
    kept = df.filter(key.cast("double") <= cut) if below else df.filter(key.cast("double") >= cut)
    if kept.count() < n:
        kept = df
    return kept.orderBy(*order).limit(n)


def latest_rows(arrivals: DataFrame, n: int = 100_000) -> DataFrame:
    """The `n` most recent rows by poll time, then log id."""
    order = [F.col("call_time").desc(), F.col("log_id").desc()]
    return _top_k(arrivals, F.unix_micros(F.col("call_time").cast("timestamp")), order, n, below=False)


def sample_rows(arrivals: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly; the draw depends only on the seed and log ids.

    Each row gets a seeded 64-bit hash of its id; the `n` smallest hashes win. The result does not
    depend on partitioning because the hash is a pure function of (seed, log_id).
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("log_id"))
    keyed = arrivals.withColumn("_draw", key)
    return _top_k(keyed, F.col("_draw"), [F.col("_draw"), F.col("log_id")], n, below=True).drop("_draw")


def line_sequences(network: DataFrame) -> DataFrame:
    """Consecutive station pairs of each line by seq: (line, prev row, next row) with run time."""
    w = Window.partitionBy("line").orderBy("seq")
    return (
        network.select("line", "seq", "station", "run_time")
        .withColumn("a_station", F.lag("station").over(w))
        .withColumn("a_seq", F.lag("seq").over(w))
        .filter(F.col("a_station").isNotNull())
        .select(
            "line",
            F.col("a_station"), F.col("a_seq"),
            F.col("station").alias("b_station"), F.col("seq").alias("b_seq"),
            run_time_seconds(F.col("run_time")).alias("b_seconds"),
        )
    )


def network_segments(network: DataFrame) -> DataFrame:
    """Directed segments (station, prev_station, line, direction) with the scheduled run time.

    The later row of a consecutive pair is reached going down (outer on line 2); the earlier row
    going up (inner on line 2). Both directions use the later row's run time; 0 means no schedule.
    """
    pairs = line_sequences(network)
    loop = F.col("line") == LOOP_LINE
    sched = F.when(F.col("b_seconds") > 0, F.col("b_seconds"))
    down = pairs.select(
        F.col("b_station").alias("station"), F.col("a_station").alias("prev_station"), "line",
        F.when(loop, F.lit(OUTER)).otherwise(F.lit(DOWN)).alias("direction"),
        sched.alias("schedule"),
    )
    up = pairs.select(
        F.col("a_station").alias("station"), F.col("b_station").alias("prev_station"), "line",
        F.when(loop, F.lit(INNER)).otherwise(F.lit(UP)).alias("direction"),
        sched.alias("schedule"),
    )
    return down.unionByName(up)


def scraper_segment_matrix(arrivals: DataFrame, network: DataFrame) -> DataFrame:
    """Per (date, line, segment, direction): mean seconds-to-arrival for each service hour h05..h23.

    An arrival matches every network segment with its station and previous station, whatever its
    own line or direction. Hour columns are conditional means in one aggregate (no pivot pass).
    """
    segs = broadcast_if_small(network_segments(network).select("station", "prev_station", "line", "direction").distinct())
    rows = arrivals.select(
        F.to_date("call_time").alias("date"),
        F.hour(parse_wall_time(F.col("recptn_dt"))).alias("hour"),
        "statn_nm", "arvl_msg3", "barvl_dt",
    ).filter(F.col("barvl_dt").isNotNull() & F.col("hour").between(5, 23))
    matched = rows.join(
        segs, (rows["statn_nm"] == segs["station"]) & (rows["arvl_msg3"] == segs["prev_station"])
    )
    return matched.groupBy(*MATRIX_KEY).agg(*[
        F.avg(F.when(F.col("hour") == h, F.col("barvl_dt"))).alias(name)
        for h, name in zip(SERVICE_HOURS, HOUR_COLUMNS)
    ])


def repair_outliers(arrivals: DataFrame, network: DataFrame, tolerance: int = 60) -> DataFrame:
    """Replace durations at least `tolerance` seconds from the scheduled run time by the schedule."""
    sched = broadcast_if_small(
        network_segments(network).groupBy("station", "prev_station", "direction", "line")
        .agg(F.min("schedule").alias("schedule"))
    )
    cond = (
        (arrivals["statn_nm"] == sched["station"]) & (arrivals["arvl_msg3"] == sched["prev_station"])
        & (arrivals["updn_line"] == sched["direction"]) & (arrivals["subway_id"] == sched["line"] + 1000)
    )
    joined = arrivals.select("log_id", "statn_nm", "arvl_msg3", "updn_line", "subway_id", "barvl_dt").join(
        sched, cond, "left"
    )
    # The schedule table is unique on the join key, so each log row keeps exactly one output row.
    dur, sch = F.col("barvl_dt"), F.col("schedule")
    return joined.select(
        "log_id",
        dur.cast("int").alias("duration"),
        sch.cast("int").alias("schedule"),
        F.when(dur.isNotNull() & sch.isNotNull() & (F.abs(dur - sch) >= tolerance), sch)
        .otherwise(dur).cast("int").alias("repaired"),
    )


def backfill_by_shift(matrix: DataFrame,
                      keep_from=_dt.date(2024, 5, 1),
                      shifts=((_dt.date(2024, 5, 1), _dt.date(2024, 5, 31), 42),
                              (_dt.date(2024, 5, 4), _dt.date(2024, 5, 14), 14))) -> DataFrame:
    """Lengthen a short history: keep rows from `keep_from` and copy date ranges whole weeks back."""
    cols = [c for c in matrix.columns if c != "date"]
    parts = [matrix.filter(F.col("date") >= F.lit(keep_from)).select(
        "date", *cols, F.col("date").alias("source_date"))]
    for first, last, days in shifts:
        parts.append(
            matrix.filter(F.col("date").between(F.lit(first), F.lit(last))).select(
                F.date_sub("date", days).alias("date"), *cols, F.col("date").alias("source_date"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_catalog(network: DataFrame) -> DataFrame:
    """(line, seq, station) of every network row in line order; the loop's repeated end row is kept."""
    return network.select(F.col("line").cast("int").alias("line"), F.col("seq").cast("int").alias("seq"),
                          "station").orderBy("line", "seq")


def impute_by_schedule(matrix: DataFrame, network: DataFrame) -> DataFrame:
    """Fill empty hour cells of the duration matrix with the segment's scheduled run time.

    Segments without a schedule keep their nulls. The schedule is the network dimension, joined
    as a size-checked broadcast.
    """
    sched = broadcast_if_small(
        network_segments(network).groupBy("station", "prev_station", "line", "direction")
        .agg(F.min("schedule").alias("_sched")))
    joined = matrix.join(sched, ["station", "prev_station", "line", "direction"], "left")
    return joined.select(
        *[c for c in matrix.columns if c not in HOUR_COLUMNS],
        *[F.coalesce(F.col(h), F.col("_sched").cast("double")).alias(h) for h in HOUR_COLUMNS],
    )
