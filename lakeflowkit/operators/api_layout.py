"""What the API's answers hold beside the declared layout.

Each body is parsed once, where it is read, and only what the layout lacks leaves the task, so
the bodies are never shuffled.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from lakeflowkit.functions.api import is_success
from lakeflowkit.functions.api_schema import CORRUPT_COLUMN, DECLARED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOUND = ("request_id bigint, attempt int, fetched_at timestamp, path string, json_type string, "
          "declared_type string, occurrences bigint")


def declared_types(layout: DataType, path: str = "") -> dict[str, str]:
    """The JSON type of every path of a layout; an array's elements are at ``[]``."""
    if isinstance(layout, StructType):
        inside = {} if not path else {path: "object"}
        for f in layout.fields:
            if f.name != CORRUPT_COLUMN:
                inside |= declared_types(f.dataType, f"{path}.{f.name}" if path else f.name)
        return inside
    if isinstance(layout, ArrayType):
        return {path: "array"} | declared_types(layout.elementType, f"{path}[]")
    return {path: "string" if isinstance(layout, StringType) else "integer"}


def _values(body: dict) -> Iterator[tuple[str, str]]:
    """The path and JSON type of every value inside a parsed body."""
    todo: list[tuple[str, object]] = list(body.items())
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            kind = "object"
            todo += [(f"{path}.{k}", v) for k, v in value.items()]
        elif isinstance(value, list):
            kind = "array"
            todo += [(f"{path}[]", v) for v in value]
        else:
            kind = {str: "string", bool: "boolean", int: "integer", float: "number"}.get(type(value), "null")
        yield path, kind


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _object(body: str) -> dict:
    """The body as an object; none if it is no JSON object."""
    try:
        parsed = json.loads(body, parse_constant=_refuse, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return {}
    return parsed if isinstance(parsed, dict) else {}


def layout_drift(responses: DataFrame, layout: StructType = DECLARED) -> DataFrame:
    """One row per path and JSON type that successful answers hold and ``layout`` lacks.

    ``declared_type`` is null for an undeclared path. A null at a declared path is no drift. A
    response that landed twice counts once.
    """
    declared = declared_types(layout)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, body in enumerate(batch.column("body").to_pylist()):
                for (path, kind), n in Counter(_values(_object(body))).items():
                    if kind != declared.get(path) and (kind != "null" or path not in declared):
                        at.append(row)
                        found.append((path.encode("utf-8", "replace").decode(), kind, declared.get(path), n))
            keys = batch.select(["request_id", "attempt", "fetched_at"]).take(pa.array(at, pa.int64()))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())],
                ["request_id", "attempt", "fetched_at", "path", "json_type", "declared_type", "occurrences"])

    answers = responses.where(is_success("status") & F.col("body").isNotNull()).select(
        "request_id", "attempt", "fetched_at", "body")
    once = answers.mapInArrow(look, _FOUND).dropDuplicates(["request_id", "attempt", "path", "json_type"])
    return once.groupBy("path", "json_type", "declared_type").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.min("fetched_at").alias("first_seen"))
