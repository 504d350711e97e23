"""Detect schema drift in the lookup service's free-form JSON payloads."""

import json
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidemark.operators.lookups import explode_responses
from tidemark.scratch import materialize_to_parquet
from tidemark.tasks import Batches, map_batches

# Parse objects as tuples of pairs to preserve duplicate keys, and integers as floats to avoid the int digit limit.
_read_json = partial(json.loads, object_pairs_hook=tuple, parse_int=float)
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def detect_payload_drift(requests: DataFrame) -> DataFrame:
    """Count the payloads containing each ``path`` and ``json_type`` per collector run, and flag schema changes.

    A path is a JSON Pointer with ``*`` for any array element. ``change`` is ``new_path`` in the first run containing
    the path, and ``new_type`` when a later run introduces another type for it. Tasks pre-aggregate before the shuffle,
    and each window partition has one row per run and type.
    """
    payloads = explode_responses(requests, keep=["run_at"]).select(
        "run_at", "raw_payload"
    )
    counts = materialize_to_parquet(
        map_batches(
            payloads,
            _count_path_types,
            "run_at timestamp_ntz, path string, json_type string, n long",
        )
        .groupBy("run_at", "path", "json_type")
        .agg(F.sum("n").alias("n_payloads"))
    )
    totals = counts.filter("path = ''").select(
        "run_at", col("n_payloads").alias("run_payloads")
    )
    path_first_seen = F.min("run_at").over(Window.partitionBy("path"))
    type_first_seen = F.min("run_at").over(Window.partitionBy("path", "json_type"))
    change = when(col("run_at") == path_first_seen, "new_path").when(
        col("run_at") == type_first_seen, "new_type"
    )
    return (
        counts.filter("path != ''").join(totals, "run_at").withColumn("change", change)
    )


def extract_path_types(payload: str) -> set[tuple[str, str]]:
    """Return the path and type of every value in a JSON document. The root has the empty path."""
    path_types = set()
    stack = [("", _read_json(payload))]
    while stack:
        path, value = stack.pop()
        path_types.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            stack += (
                (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", child)
                for key, child in value
            )
        elif isinstance(value, list):
            stack += ((f"{path}/*", child) for child in value)
    return path_types


def _count_path_types(batches: Batches) -> Batches:
    for batch in batches:
        rows = zip(
            batch["run_at"].to_pylist(), batch["raw_payload"].to_pylist(), strict=True
        )
        if counts := Counter(
            (run_at, *field)
            for run_at, payload in rows
            for field in extract_path_types(payload)
        ):
            columns = [*map(list, zip(*counts, strict=True)), list(counts.values())]
            yield pa.record_batch(columns, ["run_at", "path", "json_type", "n"])
