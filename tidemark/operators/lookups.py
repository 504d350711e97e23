"""Build lookup service requests, parse responses and compute health metrics from the request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    format_number,
    format_string,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    url_encode,
    when,
)

from tidemark.functions import json_text
from tidemark.operators.columns import with_columns_once
from tidemark.operators.joins import null_safe_anti_join
from tidemark.operators.ordering import with_row_number

KEYS_PER_REQUEST = 100
OUTAGE_SUCCESS_RATE_THRESHOLD = 0.85

SCOPE = ("tenant_id", "lookup_type")
SCOPED_KEY = (*SCOPE, "lookup_key")

# Outage alert template. Placeholders: successful, lost and total request counts, then the loss rate.
OUTAGE_TEMPLATE = (
    "#### External integration partial outage detected:\n"
    "- Successful responses: *%s*\n"
    "- Lost requests: *%s*\n"
    "- Total requests: *%s*\n"
    "- Loss rate: *%s%%*"
)


def build_request_batches(
    pending: DataFrame, keys_per_request: int = KEYS_PER_REQUEST
) -> DataFrame:
    """Batch keys into ``ids`` arrays per tenant and lookup type. Only the last batch of each may be partial.

    Every row contributes one key, including nulls and duplicates. No task has to hold all of a tenant's rows.
    """
    numbered = with_row_number(
        pending.select(*SCOPED_KEY), ["lookup_key"], within=SCOPE
    )
    # collect_list drops nulls, so wrap each key in a struct to preserve them.
    keys = sort_array(collect_list(struct("lookup_key")))["lookup_key"]
    batch_no = floor((col("rn") - 1) / keys_per_request)
    return numbered.groupBy(*SCOPE, batch_no.alias("batch_no")).agg(keys.alias("ids"))


def build_post_body() -> Column:
    """Build the JSON request body for a row's ``ids``. This exact string is both signed and sent."""
    return json_text.to_compact_json(
        struct(col("tenant_id").alias("tenant"), "lookup_type", "ids")
    )


def build_query_parameters() -> Column:
    """Build the query parameter map for a row's ``lookup_key``, omitting null values."""
    parameters = map_from_arrays(
        lit(["tenant", "lookup_type", "id"]), array(*SCOPED_KEY)
    )
    return map_filter(parameters, lambda name, value: value.isNotNull())


def sorted_values(parameters: Column) -> Column:
    """Build the string to sign for a GET request: its parameter values, concatenated in name order."""
    return array_join(sort_array(map_entries(parameters))["value"], "")


def build_query_string(parameters: Column) -> Column:
    """Encode a parameter map as a URL query string."""
    pairs = transform(
        map_entries(parameters),
        lambda pair: concat(
            url_encode(pair["key"]), lit("="), url_encode(pair["value"])
        ),
    )
    return array_join(pairs, "&")


def is_successful() -> Column:
    """Return whether any attempt of a logged request got HTTP 200, regardless of the body. Never null."""
    return coalesce(array_contains("statuses", 200), lit(False))


def get_request_outcomes(requests: DataFrame) -> DataFrame:
    """Return each logged request's key count, success flag, attempt count and, if successful, response body."""
    return requests.select(
        "request_id",
        size("ids").alias("n_ids"),
        is_successful().alias("ok"),
        size("statuses").alias("attempts"),
        when(is_successful(), col("body")).alias("body"),
    )


def with_requested_id(answers: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the ``requested_id`` of the JSON node in ``answer``, or null if it is not a string."""
    extracted = with_columns_once(
        answers,
        _key=json_text.extract_fields(col("answer"), "requested_id")["requested_id"],
    )
    return extracted.withColumn(output_col, json_text.as_string(col("_key"))).drop(
        "_key"
    )


def explode_responses(
    requests: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Explode successful responses into one row per element, as compact ASCII JSON in ``raw_payload``.

    Responses that are not valid JSON arrays and elements without a string ``requested_id`` are dropped. The request
    columns listed in ``keep`` come first.

    Use a ``merge`` hint when joining the result. Spark estimates its size from the compressed log and would
    otherwise broadcast far too much data.
    """
    elements = json_text.elements(col("reply"))
    exploded = with_columns_once(
        requests.filter(is_successful()), reply=json_text.parse(col("body"))
    ).select(
        *keep,
        *SCOPE,
        "finished_at",
        posexplode(elements).alias("element_pos", "answer"),
    )
    return (
        with_requested_id(exploded, "lookup_key")
        .filter(col("lookup_key").isNotNull())
        .withColumn("compact", json_text.as_json(col("answer")))
        .select(
            *keep,
            "element_pos",
            *SCOPED_KEY,
            json_text.escape_non_ascii(col("compact")).alias("raw_payload"),
            col("finished_at").alias("ingested_at"),
        )
    )


def is_outage(
    successful: Column, total: Column, threshold: float = OUTAGE_SUCCESS_RATE_THRESHOLD
) -> Column:
    """Return whether the success rate is at or below ``threshold``. False if there were no requests."""
    return coalesce(try_divide(successful, total) <= threshold, lit(False))


def count_requests(
    requests: DataFrame,
    group_cols: Sequence[str],
    threshold: float = OUTAGE_SUCCESS_RATE_THRESHOLD,
) -> DataFrame:
    """Count total and successful requests per group and add an ``outage`` flag. Supports streaming DataFrames."""
    total = F.count("*")
    successful = count_if(is_successful())
    return requests.groupBy(*group_cols).agg(
        total.alias("total_requests"),
        successful.alias("successful_requests"),
        F.max("finished_at").alias("last_finished_at"),
        is_outage(successful, total, threshold).alias("outage"),
    )


def detect_run_outages(
    requests: DataFrame, threshold: float = OUTAGE_SUCCESS_RATE_THRESHOLD
) -> DataFrame:
    """Return request counts per collector run, with an alert ``message`` for runs flagged as outages."""
    total = col("total_requests")
    successful = col("successful_requests")
    failed = total - successful
    # format_number rounds half to even, whereas format_string would round half up.
    formatted_counts = [
        format_number(count, 0) for count in (successful, failed, total)
    ]
    message = format_string(
        OUTAGE_TEMPLATE, *formatted_counts, format_number(failed / total * 100, 2)
    )
    return count_requests(requests, ["run_at"], threshold).select(
        "run_at",
        total,
        successful,
        failed.alias("lost_requests"),
        (successful / total * 100).alias("success_pct"),
        "outage",
        when(col("outage"), message).alias("message"),
    )


def compute_scope_health(
    requests: DataFrame, threshold: float = OUTAGE_SUCCESS_RATE_THRESHOLD
) -> DataFrame:
    """Count failures, retries and lost keys per tenant and lookup type."""
    is_failed = ~is_successful()
    num_attempts = size("statuses")
    num_keys = size("ids")
    return requests.groupBy(*SCOPE).agg(
        F.count("*").alias("total_requests"),
        count_if(is_failed).alias("lost_requests"),
        count_if(num_attempts > 1).alias("retried_requests"),
        F.sum(num_attempts).alias("attempts"),
        F.sum(num_keys).alias("keys_sent"),
        F.sum(when(is_failed, num_keys).otherwise(0)).alias("keys_lost"),
        is_outage(count_if(is_successful()), F.count("*"), threshold).alias("outage"),
    )


def find_unanswered_keys(requests: DataFrame) -> DataFrame:
    """Find requested keys that never returned a result for their tenant and lookup type, with the reason."""
    keys = explode(array_distinct(array_compact("ids")))
    requested_keys = (
        requests.select(
            *SCOPE, "finished_at", is_successful().alias("ok"), keys.alias("lookup_key")
        )
        .groupBy(*SCOPED_KEY)
        .agg(
            F.count("*").alias("n_requests"),
            F.max("finished_at").alias("last_tried_at"),
            when(bool_or("ok"), "no_answer")
            .otherwise("request_failed")
            .alias("reason"),
        )
    )
    return null_safe_anti_join(
        requested_keys, explode_responses(requests).hint("merge"), SCOPED_KEY
    )
