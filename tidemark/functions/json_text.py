"""Parse and serialize JSON with an unknown schema entirely in the JVM.

Each of Spark's parsers loses information that the feeds depend on. ``from_json`` cannot distinguish ``0`` from
``"0"`` and normalizes ``1.50`` to ``1.5``; variants sort object fields; both ignore text after the first value.
To avoid this, ``parse`` prefixes every string with a marker space and quotes the numbers that would be
reformatted before calling ``from_json``.

The result is a *node*, a string column whose first character identifies the JSON type:

    JSON     "0"     0      1.50      true      [...]      {...}
    node    ' 0'    '0'    '1.50'    'true'    '[...]'    '{...}'

Inside a document, JSON null and a missing field both map to SQL null. Use the functions in this module to
inspect a node, and ``as_text`` or ``as_json`` to convert it back to a regular value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    encode,
    from_json,
    get,
    greatest,
    lit,
    lower,
    map_entries,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.binding import let

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Matches the end of a number with a fraction or exponent, negative zero, or a digit run too long for the parser.
_REFORMATTED_NUMBER = r"[0-9-](?:(?:[.eE][+-]?+[0-9]++|(?<=-)0)\s*+[,\]}]|[0-9]{100})"
# Spark's parser rejects this nesting depth, and field names of 50,000 UTF-16 units. Neither limit is configurable.
_NESTING_DEPTH_LIMIT = 1_000
_OVERSIZED_FIELD_NAME = r'"[^"]{25000,}+"\s*+:'
# Matches a marked string (groups 1 and 2 exclude the marker) or a quoted number (group 3 excludes the quotes).
_MARKED_OR_QUOTED = rf'("){_STRING_MARKER}([^"\\]*+(?:\\.[^"\\]*+)*+")|"([^"]*+)"'
_ZERO = r"\A-?0(?:\.0++)?(?:[eE].*+)?\z"


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote: a marker after an opening quote, harmless whitespace after a closing one.

    Escaped quotes, and escaped backslashes that could be mistaken for the start of one, are first rewritten
    as Unicode escapes.
    """
    unicode_escaped = text
    for char in ("\\", '"'):
        unicode_escaped = replace(
            unicode_escaped, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}")
        )
    without_escaped_quotes = when(text.contains('\\"'), unicode_escaped).otherwise(text)
    return replace(without_escaped_quotes, lit('"'), lit(f'"{_STRING_MARKER}'))


def _quote_numbers(marked_json: Column) -> Column:
    """Quote numbers outside strings. A number used as a field name stays unquoted so that parsing still fails."""
    return regexp_replace(
        marked_json, rf'\G((?:[^"0-9-]++|"[^"]*+")*+)({_NUMBER})(?!\s*+:)', '$1"$2"'
    )


def _exceeds_parser_limits(marked_json: Column) -> Column:
    """Whether a text's brackets balance, and it is nested too deeply or has too long a name for Spark's reader."""
    brackets = regexp_extract_all(
        regexp_replace(marked_json, '"[^"]*+"', ""), lit(r"[\[\]{}]"), 0
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    def exceeds_limits(acc: Column) -> Column:
        return (acc[0] == 0) & (
            (acc[1] >= _NESTING_DEPTH_LIMIT) | marked_json.rlike(_OVERSIZED_FIELD_NAME)
        )

    return aggregate(brackets, lit([0, 0]), update_depth, exceeds_limits)


def parse(text: Column) -> Column:
    """Parse a JSON document into a node, or return null if any part of ``text`` is invalid JSON.

    A document with 1,000 nesting levels or a 50,000-character field name fails the job, since it may be valid
    but cannot be parsed.
    """
    # The parser only reaches the unmarked "end" sentinel if exactly one well-formed value precedes it.
    marked_json = concat(lit("["), _mark_strings(text), lit(',"end"]'))
    needs_quotes = concat(text, lit(",")).rlike(_REFORMATTED_NUMBER)
    prepared_json = when(needs_quotes, _quote_numbers(marked_json)).otherwise(
        marked_json
    )
    limit_error = raise_error(
        "A JSON document is nested too deeply, or has too long a member name, to be read"
    )
    return let(
        from_json(prepared_json, "array<string>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            get(parsed, 1) == "end", coalesce(get(parsed, 0), lit("null"))
        ).when(_exceeds_parser_limits(_mark_strings(text)), limit_error),
    )


def is_object(node: Column) -> Column:
    """Check whether the node is a JSON object. A string containing a serialized object does not count."""
    return node.startswith("{")


def is_array(node: Column) -> Column:
    """Check whether the node is a JSON array. A string containing a serialized array does not count."""
    return node.startswith("[")


def elements(node: Column) -> Column:
    """Return an array's elements as nodes, in order, or null for other types."""
    return from_json(when(is_array(node), node), "array<string>", _STRICT_JSON_OPTIONS)


def extract_fields(node: Column, *field_names: str) -> Column:
    """Extract an object's ``field_names`` into a struct of nodes, or return null for other types."""
    marked_schema, output_schema = (
        StructType([StructField(prefix + name, StringType()) for name in field_names])
        for prefix in (_STRING_MARKER, "")
    )
    return from_json(
        when(is_object(node), node), marked_schema, _STRICT_JSON_OPTIONS
    ).cast(output_schema)


def entries(node: Column) -> Column:
    """Return an object's fields as ``(name, node)`` structs in document order, or null for other types."""
    pairs = map_entries(
        from_json(
            when(is_object(node), node), "map<string,string>", _STRICT_JSON_OPTIONS
        )
    )
    return transform(
        pairs,
        lambda pair: struct(
            as_string(pair["key"]).alias("name"), pair["value"].alias("node")
        ),
    )


def first_non_empty(*nodes: Column) -> Column:
    """Return the first node that is not null, ``false``, zero, or an empty string, array or object."""

    def is_empty(node: Column) -> Column:
        is_zero = (node.startswith("0") | node.startswith("-0")) & node.rlike(_ZERO)
        return node.isin(_STRING_MARKER, "false", "[]", "{}") | is_zero

    return coalesce(*(when(~is_empty(node), node) for node in nodes))


def as_string(node: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return when(node.startswith(_STRING_MARKER), substr(node, lit(2)))


def as_json(node: Column) -> Column:
    """Serialize a non-string node as compact JSON, preserving field order and number formatting."""
    return regexp_replace(node, _MARKED_OR_QUOTED, "$1$2$3")


def as_text(node: Column) -> Column:
    """Return the value of a JSON string, or compact JSON for other types."""
    return coalesce(as_string(node), as_json(node))


def to_compact_json(value: Column) -> Column:
    """Serialize a struct or array as compact JSON in printable ASCII, including null fields."""
    return escape_non_ascii(to_json(value, {"ignoreNullFields": "false"}))


def escape_non_ascii(json_str: Column) -> Column:
    r"""Rewrite compact JSON to contain only printable ASCII and lowercase ``\uXXXX`` escapes."""

    def escape_token(token: Column) -> Column:
        code_units = lower(F.hex(encode(token, "UTF-16BE")))
        return (
            when(token.startswith("\\u"), lower(token))
            .when(
                F.ascii(token) > ord("~"),
                regexp_replace(code_units, "(....)", r"\\u$1"),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(json_str, lit(r"\\u....|\\.|[ -\[\]-~]++|[^ -~]++"), 0)
    return when(
        json_str.rlike(r"[^ -~]|\\u"), array_join(transform(tokens, escape_token), "")
    ).otherwise(json_str)
