"""Collector snapshots: one landed JSON object per poll, holding the arrival records of that poll.

Bodies are parsed with a declared schema in which every record field is text, so numbers sent as JSON
numbers or as strings both arrive unchanged and are converted later with explicit rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflow.functions.columns import folder_date, parse_wall_time

# The 12 arrival fields the collector keeps from each realtime arrival item, in feed order.
RECORD_FIELDS = [
    "subwayId", "statnNm", "statnId", "updnLine", "trainLineNm", "barvlDt",
    "btrainNo", "bstatnNm", "arvlMsg2", "arvlMsg3", "arvlCd", "recptnDt",
]
# Output names of the same fields in the raw arrival table.
RECORD_COLUMNS = [
    "subway_id", "statn_nm", "statn_id", "updn_line", "train_line_nm", "barvl_dt",
    "btrain_no", "bstatn_nm", "arvl_msg2", "arvl_msg3", "arvl_cd", "recptn_dt",
]
CORRUPT = "_corrupt_record"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
BODY_SCHEMA = T.StructType([
    T.StructField("collection_time", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("record_count", T.StringType()),
    T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
    T.StructField(CORRUPT, T.StringType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def parse_bodies(snapshots: DataFrame) -> DataFrame:
    """Add `payload` (the parsed body) and `parsed` (false when the body is not a JSON object)."""
    payload = F.from_json(
        "body", BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )
    return (
        snapshots.withColumn("payload", payload)
        .withColumn(
            "parsed",
            F.col("body").isNotNull() & F.col("payload").isNotNull()
            & F.col(f"payload.{CORRUPT}").isNull(),
        )
    )


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose body does not parse, set aside with their id and key for inspection."""
    return (
        parse_bodies(snapshots)
        .filter(~F.col("parsed"))
        .select("snapshot_id", "object_key", "landed_at", "body",
                F.lit("unparseable_body").alias("reason"))
    )


def feed_records(snapshots: DataFrame) -> DataFrame:
    """One row per element of `data` of every parsed body, with its 0-based position.

    Columns: snapshot_id, object_key, landed_at, landing_date, item_index, collection_time (text),
    source, record_count (text) and the 12 record fields under their feed names.
    """
    parsed = parse_bodies(snapshots).filter(F.col("parsed"))
    exploded = parsed.select(
        "snapshot_id", "object_key", "landed_at",
        F.col("payload.collection_time").alias("collection_time"),
        F.col("payload.source").alias("source"),
        F.col("payload.record_count").alias("record_count"),
        F.posexplode("payload.data").alias("item_index", "rec"),
    )
    return exploded.select(
        "snapshot_id", "object_key", "landed_at",
        folder_date(F.col("object_key")).alias("landing_date"),
        F.col("item_index").cast("int").alias("item_index"),
        "collection_time", "source", "record_count",
        *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS],
    )


def raw_arrivals(records: DataFrame) -> DataFrame:
    """The append-only raw arrival table: record fields as sent, typed envelope columns."""
    return records.select(
        "snapshot_id",
        "item_index",
        parse_wall_time(F.col("collection_time")).alias("collection_time"),
        "source",
        F.col("record_count").try_cast("int").alias("record_count"),
        "landing_date",
        *[F.col(f).alias(c) for f, c in zip(RECORD_FIELDS, RECORD_COLUMNS)],
    )


def normalize_responses(responses: DataFrame, source: str = "arrival_api") -> DataFrame:
    """Upstream responses (response_id, received_at, body) as the collector's envelopes.

    An envelope has collection_time, source, record_count and data: each arrival item cut to the 12 record
    fields, missing ones null. A response without an arrival list gives an envelope without records. Bodies
    that do not parse are left out.
    """
    schema = T.StructType([T.StructField("realtimeArrivalList", T.ArrayType(RECORD_SCHEMA)),
                           T.StructField(CORRUPT, T.StringType())])
    parsed = responses.withColumn("_body", F.from_json("body", schema, {"columnNameOfCorruptRecord": CORRUPT}))
    data = F.coalesce("_body.realtimeArrivalList", F.array().cast(T.ArrayType(RECORD_SCHEMA)))
    time = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss")
    return parsed.filter(F.col("_body").isNotNull() & F.col(f"_body.{CORRUPT}").isNull()).select(
        "response_id", "received_at", time.alias("collection_time"), F.lit(source).alias("source"),
        F.size(data).alias("record_count"), data.alias("data"))


def land_envelopes(envelopes: DataFrame, path: str) -> None:
    """Append envelopes as JSON lines below zero-padded `year=/month=/day=` folders of their receipt."""
    body = F.to_json(F.struct("collection_time", "source", "record_count", "data"), {"ignoreNullFields": "false"})
    parts = [F.date_format("received_at", f).alias(c) for c, f in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))]
    envelopes.select(body.alias("value"), *parts).write.mode("append").partitionBy("year", "month", "day").text(path)


def landed_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Landed envelopes with their landing_date; none if nothing has landed."""
    lines = spark.read.schema("value string, year int, month int, day int").text(path)
    body = F.from_json("value", T.StructType(BODY_SCHEMA.fields[:-1])).alias("body")
    return lines.select(F.make_date("year", "month", "day").alias("landing_date"), body).select(
        "landing_date", "body.collection_time", "body.source",
        F.col("body.record_count").cast("int").alias("record_count"), "body.data")
