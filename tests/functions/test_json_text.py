"""JSON nodes against Python's parser. The documents, broken ones included, are made up for the tests."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from tests import brute_force
from tests.odd_rows import BROKEN_BODIES
from tests.support import evaluate
from tidemark.functions import json_text

TEXT = st.text(
    st.characters(exclude_categories=["Cs"]) | st.sampled_from('s"\\/u0:,-'), max_size=6
)
SCALAR = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXT
)
VALUE = st.recursive(
    SCALAR, lambda inner: st.lists(inner) | st.dictionaries(TEXT, inner), max_leaves=8
)
TOKENS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    '"',
    '"a"',
    "\\",
    "0",
    "1",
    "-",
    ".",
    "e",
    " ",
    "null",
    '"end"',
]
few_jobs = settings(max_examples=20, deadline=None, database=None, derandomize=True)


def rewritten(text):
    return json_text.escape_non_ascii(json_text.as_json(json_text.parse(text)))


@few_jobs
@given(st.lists(VALUE, min_size=10, max_size=30))
def test_any_layout_of_a_document_gives_the_same_compact_text(values):
    layouts = ({"indent": 2, "ensure_ascii": False}, {"ensure_ascii": True})
    texts = [json.dumps([value], **layout) for value in values for layout in layouts]
    assert evaluate(rewritten, texts) == [
        json.dumps(json.loads(text), separators=(",", ":")) for text in texts
    ]


def test_validity_agrees_with_a_strict_parser_on_every_short_token_sequence():
    texts = [""]
    for _ in range(3):
        texts = [text + token for text in texts for token in ["", *TOKENS]]
    texts = [
        *BROKEN_BODIES,
        *(form % text for text in set(texts) for form in ("%s", "[%s]", "{%s}")),
    ]
    verdicts = evaluate(lambda text: json_text.parse(text).isNotNull(), texts)
    expected = [brute_force.parse(text) is not brute_force.INVALID for text in texts]
    assert [
        text
        for text, found, wanted in zip(texts, verdicts, expected, strict=True)
        if found != wanted
    ] == []


def test_numbers_and_member_order_stay_as_written():
    text = '{"z":1.50,"a":[-0,1E+2,12345678901234567890.123456789],"n":"1.50","z":null}'
    assert evaluate(rewritten, [text]) == [text]


def test_strings_are_not_mistaken_for_what_they_spell():
    def filled(text):
        nodes = json_text.elements(json_text.parse(text))
        return transform(
            nodes, lambda node: json_text.as_text(json_text.first_filled(node))
        )

    assert evaluate(
        filled, ['[0, 0.0, false, [], {}, "", null, "0", "false", "[]", 0.1]']
    ) == [[None] * 7 + ["0", "false", "[]", "0.1"]]


def test_very_long_and_cut_texts_are_read_whole():
    text = json.dumps(
        ['é"\\' * 100_000, "1e" * 200_000, *range(100_000)], separators=(",", ":")
    )
    assert evaluate(rewritten, [text, text[:500_000]]) == [text, None]


def test_a_number_of_any_length_is_kept():
    text = f'[{{"a":1}},{"7" * 1_100}]'
    assert evaluate(rewritten, [text, "[" * 1_100]) == [text, None]


@pytest.mark.parametrize(
    "text",
    ["[" * 1_000 + "]" * 1_000, json.dumps([{"n" * 60_000: 1}])],
    ids=["deep", "named"],
)
def test_a_valid_text_that_cannot_be_read_is_never_taken_for_invalid(text):
    with pytest.raises(Exception, match="nested too deeply"):
        evaluate(rewritten, [text])
