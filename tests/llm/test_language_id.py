"""Tests for language profiles: held-out predictions, vector arithmetic, and undetermined languages."""

import numpy as np
import pyarrow as pa

from tests.llm.samples import (
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, records
from tidemark.llm.language_id import LanguageProfiles, sum_trigram_vectors


def profile(text):
    return sum_trigram_vectors(pa.array([text]), np.zeros(1, int), 1024)[0]


def test_profile_sums_order_sensitive_trigram_vectors_over_full_text():
    assert set(profile("a")) == {-1, 1}
    assert (profile("Ab, 12 CÉ") == profile("ab") + profile("cé")).all()
    assert abs(np.corrcoef(profile("abc"), profile("cba"))[0, 1]) < 0.15
    assert (
        profile("abcdef, " * 200_000 + "xyz")
        == 200_000 * profile("abcdef") + profile("xyz")
    ).all()


def test_handles_edge_case_rows_and_ties():
    labelled_rows = [
        ("b", "same text"),
        ("a", "same text"),
        ("zh", "語言文字"),
        ("xx", generate_text(1, 500)),
        ("mute", "12"),
    ]
    model = LanguageProfiles.learn(
        make_df_with_conflicting_columns(
            "lang string, text string", [*labelled_rows, (None, "zzz"), ("xx", None)]
        )
    )
    assert model.languages == ("a", "b", "xx", "zh")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, "SAME text"),
        (4, "SAME text"),
        (None, "語言"),
        (5, generate_text(2, 9)),
    ]
    predictions = model.predict(
        make_df_with_conflicting_columns(TEXT_SCHEMA, rows)
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "a"),
        (4, "a"),
        (None, "zh"),
        (5, "xx"),
    ]
    assert_rows_equal([row[:2] for row in predictions], expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_empty_training_set_predicts_undetermined():
    model = LanguageProfiles.learn(make_df("lang string, text string", []))
    assert_rows_equal(
        model.predict(make_df(TEXT_SCHEMA, [(1, "text")])), [(1, "und", 0.0)]
    )
    assert model.predict(make_df(TEXT_SCHEMA, [])).collect() == []
