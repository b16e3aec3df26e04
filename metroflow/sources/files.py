"""File exports and imports: per-segment CSV matrices, date-partitioned tables."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflow.operators.scraper import HOUR_COLUMNS

# Segment files are named group_('<station>', '<prev_station>').csv.
SEGMENT_FILE_NAME = r"^group_\('(.*)', '(.*)'\)\.csv$"


def export_segment_csv(matrix: DataFrame, path: str) -> None:
    """Write the matrix as CSV with a header and no BOM, one folder per line, direction and station pair."""
    segment = ["line", "direction", "station", "prev_station"]
    (
        matrix.hint("rebalance", *segment).write
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*segment)
        .csv(path)
    )


def segment_file_schema() -> T.StructType:
    """Positional schema of a segment file: date, then hour columns 5..23."""
    return T.StructType(
        [T.StructField("date", T.StringType())]
        + [T.StructField(h, T.DoubleType()) for h in HOUR_COLUMNS]
    )


def read_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every per-segment matrix file of `folder`; the segment comes from the file name.

    Columns are taken by position, so a byte-order mark in the header does not matter. Files whose
    name is not group_('<station>', '<prev_station>').csv contribute nothing.
    """
    raw = (
        spark.read.schema(segment_file_schema())
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
        .select("*", F.col("_metadata.file_name").alias("_file"))
    )
    name = F.try_url_decode(F.regexp_replace(F.col("_file"), r"\+", "%2B"))
    return raw.select(
        F.regexp_extract(name, SEGMENT_FILE_NAME, 1).alias("station"),
        F.regexp_extract(name, SEGMENT_FILE_NAME, 2).alias("prev_station"),
        F.try_to_date(F.regexp_replace("date", "^﻿", ""), "yyyy-MM-dd").alias("date"),
        *HOUR_COLUMNS,
        name.rlike(SEGMENT_FILE_NAME).alias("_ok"),
    ).filter(F.col("_ok")).drop("_ok")


def read_network_csv(spark: SparkSession, path: str, encoding: str = "x-windows-949") -> DataFrame:
    """Read a station-file export (line, seq, station, run_time, ...) written in CP949.

    Every column is read as text so codes keep their leading zeros; `line` and `seq` are cast.
    Java's plain `cp949` charset mangles some syllables, so the Windows variant is the default.
    Spark only accepts charsets outside the Unicode/Latin-1 set with `spark.sql.legacy.javaCharsets`
    enabled, so this reader turns that session setting on.
    """
    allow_java_charsets(spark, encoding)
    raw = (
        spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    out = raw
    for c in ("line", "seq"):
        if c in raw.columns:
            out = out.withColumn(c, F.col(c).try_cast("int"))
    if "station_id" in raw.columns:
        out = out.withColumn("station_id", F.col("station_id").try_cast("long"))
    return out


STANDARD_CHARSETS = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def allow_java_charsets(spark: SparkSession, encoding: str) -> None:
    """Enable Java charsets (such as CP949) for CSV reads and writes in this session when needed."""
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_daily_csv(spark: SparkSession, root: str, pattern: str = "train*.csv") -> DataFrame:
    """Stack the scraper's per-date CSV folders (`<root>/<yyyy-MM-dd>/train*.csv`) by column name.

    Daily files do not share one header, so each file's own first line names its columns and the
    values are matched by name (a column a file lacks is null). The folder date becomes
    `folder_date`. Values may be quoted and then hold commas and doubled quotes, but no line breaks;
    every value is text, and an empty one is null.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(root)
        .select(F.regexp_replace("value", "^\ufeff", "").alias("value"),
                F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_id"))
    )
    firsts = lines.filter(F.col("_block") == 0).groupBy("_path").agg(F.min("_id").alias("_hid"))
    headers = lines.join(firsts, (lines["_path"] == firsts["_path"]) & (lines["_id"] == firsts["_hid"]), "left_semi") \
        .select(F.col("_path").alias("_hpath"), F.col("_id").alias("_hid"), F.col("value").alias("_header"))
    body = lines.join(headers, lines["_path"] == headers["_hpath"]).filter((F.col("_id") != F.col("_hid")) & (F.length("value") > 0))
    # One schema per distinct header; there are as many as the files had formats.
    formats = {r._header: next(csv.reader([r._header])) for r in headers.select("_header").distinct().collect()}
    names = sorted({n for columns in formats.values() for n in columns})
    parsed = body.select("_path", *[
        F.when(F.col("_header") == header, F.from_csv(
            "value", ", ".join(f"c{i} string" for i in range(len(columns))), {"quote": '"', "escape": '"'})).alias(f"_format{k}")
        for k, (header, columns) in enumerate(formats.items())])
    places = {n: [F.col(f"_format{k}.c{columns.index(n)}") for k, columns in enumerate(formats.values()) if n in columns] for n in names}
    return parsed.select(
        *[F.coalesce(*places[n]).alias(n) for n in names],
        F.try_to_date(F.regexp_extract("_path", r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1), "yyyy-MM-dd").alias("folder_date"),
    )
