"""Load API responses into ``user_data`` as they land, as a restartable stream.

Responses are read from Parquet files landing below a folder. Each response key
``(request_id, attempt)`` is kept once across all batches: streaming ``dropDuplicates`` keeps
the keys seen so far in the checkpointed state, with no watermark, so a copy that lands
hours or days after the first is still recognised. Bodies are parsed and flattened by the
same expressions as the batch load, and rows go to Spark's file sink, whose commit log makes
every batch exactly-once across stops and restarts. The target table is a catalog table
over the sink's folder (created if absent); readers see committed files only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeflowkit.functions.api_schema import DECLARED, NESTED_PRESET, USER_DATA_DDL
from lakeflowkit.operators import api as ops
from lakeflowkit.plans.api import user_rows
from lakeflowkit.sources import catalog

RESPONSE_SCHEMA = ("request_id bigint, attempt int, fetched_at timestamp, "
                   "received_at timestamp, status int, body string, error string")


@dataclass
class StreamLoad:
    table: str
    rows_path: str
    errors_path: str
    blank_url_path: str
    queries: list[StreamingQuery]

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()


def start_api_load(spark: SparkSession, requests: DataFrame, source: str, database: str,
                   location: str, checkpoint: str, table: str = "user_data",
                   nested: bool = False, available_now: bool = True,
                   processing_time: str | None = None) -> StreamLoad:
    """Start the rows and the errors streams for responses landing below ``source``.

    ``requests`` (``request_id, url``) is read as a table: blank-URL errors are written for
    it once per start (replacing the previous ones), and the URLs of failed responses are
    looked up in it.

    Every response key ever seen is remembered, so a copy is recognised however late it lands.
    """
    catalog.ensure_database(spark, database, location)
    rows_path = f"{location}/{table}"
    errors_path = f"{location}/{table}_errors"
    blank_path = f"{location}/{table}_blank_url_errors"
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({USER_DATA_DDL}) "
              f"USING parquet LOCATION '{rows_path}'")
    ops.blank_url_errors(requests).write.mode("overwrite").parquet(blank_path)

    responses = spark.readStream.schema(RESPONSE_SCHEMA).parquet(source)
    once = ops.distinct_responses(responses)
    checked = ops.check_bodies(once, NESTED_PRESET if nested else DECLARED)
    rows = user_rows(checked, nested=nested)
    errors = ops.response_errors(requests, once).unionByName(
        ops.body_errors(requests, checked))

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        if available_now:
            w = w.trigger(availableNow=True)
        elif processing_time:
            w = w.trigger(processingTime=processing_time)
        return w.start()

    return StreamLoad(f"{database}.{table}", rows_path, errors_path, blank_path,
                      [start(rows, rows_path, "rows"), start(errors, errors_path, "errors")])


def read_stream_errors(spark: SparkSession, load: StreamLoad) -> DataFrame:
    """All error rows of a streaming load: failed responses plus blank-URL requests."""
    parts = [spark.read.parquet(load.blank_url_path)]
    try:
        parts.append(spark.read.parquet(load.errors_path))
    except Exception:  # no batch has run yet
        pass
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
