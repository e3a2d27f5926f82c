"""Discover and profile the JSON paths in API responses without a predefined schema."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.responses import decode

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def _normalize_json_values(json_column: str) -> Column:
    """Replace numbers with 0 and string values with "0" in valid JSON, so that most bodies share the same shape."""
    prefix_pattern = rf'(?:[^"\d-]++|"{_STRING_CONTENT}"\s*+:)*+'
    value_pattern = rf'(?:("){_STRING_CONTENT}(")|[\d-][\d.eE+-]*+)'
    return F.regexp_replace(
        json_column, rf"\G({prefix_pattern}){value_pattern}", r"$1$2\0$3"
    )


def _extract_typed_paths(shape: str) -> list[dict[str, str]]:
    """Return the distinct path and value type pairs in a normalized JSON document."""
    typed_paths = set()
    stack = [("$", json.loads(shape))]
    while stack:
        path, value = stack.pop()
        typed_paths.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    # An escaped key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
    return [
        {"path": path.encode(errors="replace").decode(), "json_type": json_type}
        for path, json_type in typed_paths
    ]


def _extract_typed_paths_batch(shapes: pd.Series) -> pd.Series:
    return shapes.map(_extract_typed_paths)


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Report the document count and the first and last run for each JSON path and type in the responses.

    Bodies are grouped by shape in the JVM, so the Python UDF traverses each distinct shape only once.
    """
    shapes = (
        decode(responses)
        .where(F.isnull("failure"))
        .groupBy(_normalize_json_values("body").alias("shape"))
        .agg(
            F.count("*").alias("documents"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    typed_paths_udf = F.pandas_udf(
        _extract_typed_paths_batch, "array<struct<path: string, json_type: string>>"
    )
    return (
        shapes.select("*", F.inline(typed_paths_udf("shape")))
        .groupBy("path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_run").alias("first_run_id"),
            F.max("last_run").alias("last_run_id"),
        )
    )
