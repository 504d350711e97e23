"""Parse work-item tracker responses in any supported envelope and item schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tidemark.functions import json_text
from tidemark.functions.text import strip, strip_to_null, truncate_to_integer
from tidemark.functions.times import iso_offset_minutes, iso_wall_time, to_utc
from tidemark.operators.columns import with_columns_once

POLL_COLUMNS = ("poll_id", "workspace_id", "captured_at")
WRITTEN_TIME_COLUMNS = ("time_text", "wall_time", "offset_minutes")

# Candidate JSON keys for a response's item array and for each item field, in order of preference.
ENVELOPES = ("items", "data", "results")
FIELD_NAMES = {
    "id": ("id", "gid"),
    "name": ("title", "name"),
    "url": ("url", "permalink_url"),
    "time": ("updated_at", "modified_at"),
    "attributes": ("attributes", "custom_fields"),
}
# Candidate attribute names for each output column, in order of preference.
ATTRIBUTE_NAMES = {
    "topic": ("topic", "stream", "category", "method"),
    "status": ("status", "workflow_status", "state"),
    "rollout_flag": ("rollout_enabled", "feature_flag"),
}


def _unwrap_envelopes(polls: DataFrame) -> DataFrame:
    """Add each response's ``envelope`` name, and the JSON node of its item array as ``listing``."""
    response = col("reply")
    envelope_fields = col("wrapped")
    parsed = with_columns_once(polls, reply=json_text.parse(col("body")))
    candidates = {
        "array": response,
        **{name: envelope_fields[name] for name in ENVELOPES},
    }
    envelope_matches = [
        when(json_text.is_array(node), name) for name, node in candidates.items()
    ]
    return with_columns_once(
        parsed, wrapped=json_text.extract_fields(response, *ENVELOPES)
    ).withColumns(
        {
            "envelope": coalesce(
                when(response.isNull(), "invalid"), *envelope_matches, lit("none")
            ),
            "listing": coalesce(
                *(when(json_text.is_array(node), node) for node in candidates.values())
            ),
        }
    )


def audit_polls(polls: DataFrame) -> DataFrame:
    """Return each poll's envelope, array length and number of elements that are items (JSON objects)."""
    items = F.filter("elements", json_text.is_object)
    return with_columns_once(
        _unwrap_envelopes(polls), elements=json_text.elements(col("listing"))
    ).select(
        *POLL_COLUMNS,
        "envelope",
        zeroifnull(array_size("elements")).cast("bigint").alias("n_elements"),
        zeroifnull(array_size(items)).cast("bigint").alias("n_items"),
    )


def read_items(polls: DataFrame) -> DataFrame:
    """Parse polls into one typed row per item, plus one row per response that is not valid JSON.

    Invalid rows have a ``reason`` and their original text in ``json``; see ``filter_valid_items`` and
    ``rejected``. When resolving a field's aliases, null, false, zero and empty values are skipped.
    """
    item = col("item")
    is_bad_body = col("envelope") == "invalid"
    exploded = (
        _unwrap_envelopes(polls)
        .select(
            *POLL_COLUMNS,
            "envelope",
            "listing",
            when(is_bad_body, col("body")).alias("bad_body"),
        )
        .select(
            "*",
            posexplode_outer(json_text.elements(col("listing"))).alias(
                "item_pos", "item"
            ),
        )
        .filter(json_text.is_object(item) | is_bad_body)
    )
    field_aliases = [name for names in FIELD_NAMES.values() for name in names]
    resolved = with_columns_once(
        exploded, given=json_text.extract_fields(item, *field_aliases)
    ).withColumns(
        {
            field: json_text.first_non_empty(*(col("given")[name] for name in names))
            for field, names in FIELD_NAMES.items()
        }
    )
    time_text = json_text.as_string(col("time"))
    typed = with_columns_once(
        resolved.withColumn("id_text", json_text.as_text(col("id"))),
        item_id=truncate_to_integer(col("id_text")),
        wall_time=iso_wall_time(time_text),
        offset_minutes=iso_offset_minutes(time_text),
        lack=when(col("id").isNull(), "no_id").when(col("time").isNull(), "no_time"),
    ).withColumn("updated_at", to_utc(col("wall_time"), col("offset_minutes")))
    parse_error = when(col("updated_at").isNull(), "bad_time").when(
        col("item_id").isNull(), "bad_id"
    )
    reason = coalesce(when(is_bad_body, "bad_body"), "lack", parse_error)
    return typed.select(
        *POLL_COLUMNS,
        "item_pos",
        "item_id",
        coalesce(json_text.as_text(col("name")), lit("")).alias("item_name"),
        coalesce(json_text.as_text(col("url")), lit("")).alias("item_url"),
        "updated_at",
        time_text.alias("time_text"),
        "wall_time",
        "offset_minutes",
        "attributes",
        reason.alias("reason"),
        when(reason.isNotNull(), coalesce("bad_body", json_text.as_json(item))).alias(
            "json"
        ),
    )


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Return the items with a valid id and timestamp."""
    return items.filter(col("reason").isNull()).drop("reason", "json")


def rejected(items: DataFrame) -> DataFrame:
    """Return the invalid responses and items with their rejection reason and original text."""
    return items.filter(col("reason").isNotNull()).select(
        "poll_id", "item_pos", "workspace_id", "captured_at", "reason", "json"
    )


def attribute_from_map(entries: Column, candidates: Sequence[str]) -> Column:
    """Return the JSON node of the first candidate with a non-null value, using the last entry for duplicate names."""

    def get_last_match(candidate: str) -> Column:
        matches = F.filter(entries, lambda entry: entry["name"] == candidate)
        return try_element_at(matches, lit(-1))["node"]

    return coalesce(*map(get_last_match, candidates))


def attribute_from_list(entries: Column, candidates: Sequence[str]) -> Column:
    """Return the JSON node of the first entry whose name matches any candidate, even if its value is null."""
    return get(F.filter(entries, lambda entry: entry["name"].isin(*candidates)), 0)[
        "node"
    ]


def _map_entries(attributes: Column) -> Column:
    """Convert a JSON object of attributes to ``(name, node)`` entries with lowercase names."""
    entries = json_text.entries(attributes)
    return transform(
        entries, lambda entry: entry.withField("name", lower(entry["name"]))
    )


def _list_entries(attributes: Column) -> Column:
    """Convert a JSON array of custom fields to ``(name, node)`` entries with trimmed, lowercase names."""

    def build_entry(field: Column) -> Column:
        enum_name = json_text.extract_fields(field["enum_value"], "name")["name"]
        value = coalesce(
            field["display_value"],
            json_text.first_non_empty(field["text_value"]),
            enum_name,
        )
        return struct(
            lower(strip(json_text.as_string(field["name"]))).alias("name"),
            value.alias("node"),
        )

    fields = transform(
        json_text.elements(attributes),
        lambda node: json_text.extract_fields(
            node, "name", "display_value", "text_value", "enum_value"
        ),
    )
    return transform(fields, build_entry)


def normalize_status(status: Column) -> Column:
    """Trim a status and map any value starting with ``reject`` (case-insensitive) to ``Rejected``."""
    return regexp_replace(strip_to_null(status), r"(?is)\Areject.*", "Rejected")


def normalize_flag(flag: Column) -> Column:
    """Trim and lowercase a flag."""
    return lower(strip_to_null(flag))


def with_attributes(items: DataFrame) -> DataFrame:
    """Replace the raw ``attributes`` of ``read_items`` with ``topic``, ``status`` and ``rollout_flag``."""
    attributes = col("attributes")
    entries = col("entries")
    with_entries = with_columns_once(
        items, entries=coalesce(_map_entries(attributes), _list_entries(attributes))
    )

    def find_node(candidates: Sequence[str]) -> Column:
        from_map = when(
            json_text.is_object(attributes), attribute_from_map(entries, candidates)
        )
        return from_map.otherwise(attribute_from_list(entries, candidates))

    resolved = with_columns_once(
        with_entries,
        **{name: find_node(names) for name, names in ATTRIBUTE_NAMES.items()},
    )
    topic, status, flag = (json_text.as_text(col(name)) for name in ATTRIBUTE_NAMES)
    return resolved.drop("attributes", "entries").withColumns(
        {
            "topic": strip_to_null(topic),
            "status": normalize_status(status),
            "rollout_flag": normalize_flag(flag),
        }
    )


def extract_item_versions(polls: DataFrame) -> DataFrame:
    """Extract the valid items and their attributes from ``polls`` for the status history."""
    return with_attributes(filter_valid_items(read_items(polls))).drop(
        *WRITTEN_TIME_COLUMNS
    )
