"""Idempotent micro-batch sinks for update-mode aggregates.

Each micro-batch writes its updated rows to `<path>/batch=<id>`, replacing that folder if the batch
is re-run after a failure, so a restart never double-counts. Readers take, per key, the row of the
highest batch id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def versioned_writer(path: str):
    """A foreachBatch function that stores each batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def all_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row with its `batch`.

    Before the first batch there is no folder, and so no rows. Any other failure to read is raised.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())]))
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "batch")


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current state: for every key, the row from the most recent batch that updated it."""
    values = [c for c in schema.fieldNames() if c not in keys and c != "batch"]
    latest = all_versions(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
