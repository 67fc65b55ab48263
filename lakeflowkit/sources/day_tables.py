"""Parquet tables with one folder per day, each of which is replaced as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflowkit.sources import storage


def write_days(rows: DataFrame, emptied: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what their days held; the days in ``emptied`` hold nothing from then on.

    Other days stay as they are. A folder cannot be replaced by no file, so an emptied day gets
    a file with one row of nulls, which :func:`read_days` leaves out. Writing again after a stop
    gives the same table.
    """
    rows.unionByName(emptied.select("day"), allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_days(spark: SparkSession, path: str, schema: str, always: str) -> DataFrame:
    """The rows of all days. ``always`` names a column that no real row has null."""
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(always).isNotNull())
