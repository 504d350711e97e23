"""Tests for whitespace trimming, numeric parsing and HTML escaping."""

import html
import sys
from decimal import Decimal

from tests.support import evaluate_column_function
from tidemark.functions import text


def check(column_fn, cases):
    assert (
        dict(zip(cases, evaluate_column_function(column_fn, cases), strict=True))
        == cases
    )


def test_strip_matches_python_whitespace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    check(
        text.strip,
        {
            f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
            chr(0x200B): chr(0x200B),
            None: None,
        },
    )


def test_is_blank_matches_null_and_whitespace():
    check(text.is_blank, {None: True, "": True, "\t\xa0": True, " a": False})


def test_parse_integer_accepts_only_ascii_int64_values():
    invalid_cases = dict.fromkeys(["", "1.0", " 1", "1\n", "١", "9223372036854775808"])
    check(
        text.parse_integer,
        {"+007": 7, "-9223372036854775808": -(2**63), **invalid_cases},
    )


def test_truncate_to_integer_does_not_lose_precision():
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        "125e-2": 1,
        ".5": 0,
        "5.": 5,
        "0e999999999999": 0,
    }
    precision_cases = {
        "9007199254740993.9": 2**53 + 1,
        "0." + "9" * 60: 0,
        "9223372036854775807.9": 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["abc", ".", "e5", "1 ", "1e19", "1e999999999999", "NaN", "0x10"]
    )
    check(text.truncate_to_integer, valid_cases | precision_cases | invalid_cases)


def test_parse_amount_accepts_at_most_two_decimal_places():
    max_amount = "9" * 18 + ".99"
    invalid_cases = dict.fromkeys(["1.234", "+1", "1.", "1,5", "9" * 19])
    check(
        text.parse_amount,
        {"-2.5": Decimal("-2.50"), max_amount: Decimal(max_amount), **invalid_cases},
    )


def test_html_escaping():
    markup = """<a href="x">R&amp;D's</a>"""
    check(text.escape_html, {markup: html.escape(markup)})
