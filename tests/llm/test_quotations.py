"""Tests for quotation parsing and reply linking. All messages are synthetic."""

from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support import assert_rows_equal, make_df
from tidemark.llm.quotations import group_into_conversations, link_replies, parse

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Where is the key to the shed? I looked under the mat."


def test_parse_strips_quotations_and_attributions_but_preserves_code_blocks():
    text = "Ann wrote:\n\n> Bo wrote:\n> > inner\n>> too\n> outer\nAs I wrote:\n```\n> prompt\n```\n> more\nbye"
    unquoted_text, passages = parse(text)
    assert unquoted_text == "As I wrote:\n```\n> prompt\n```\n\nbye"
    assert sorted((level, n_chars) for level, _, n_chars in passages if level) == [
        (1, 4),
        (1, 5),
        (2, 9),
    ]


def test_replies_are_linked_to_quoted_messages():
    messages = [
        (1, 0, "a", QUESTION),
        (1, 1, "b", "Quite another matter: lunch."),
        (
            1,
            2,
            "c",
            "Ann wrote:\n> WHERE is the key\n> to the shed!\n\nIt hangs by the door.",
        ),
        (1, 3, "a", f"> > {QUESTION}\n> It hangs by the door.\nFound it, thank you."),
        (
            1,
            4,
            "d",
            "> > I looked under the mat.\n> A message that was lost.\nNot there.",
        ),
        (1, 5, "e", "> Words that only come later.\nOdd."),
        (1, 6, "e", "Words that only come later."),
        (2, 9, "a", f"> {QUESTION}\nWrong thread."),
        (None, None, None, None),
        (None, 1, "a", "The very same turn."),
        (None, 1, "b", "> The very same turn.\nThe very same turn."),
    ]
    linked_df = link_replies(
        make_df_with_conflicting_columns(SCHEMA, [*messages, messages[2]])
    )
    assert_rows_equal(
        linked_df.select(
            "conv_id", "position", "turn", "reply_to", "root", "depth", "text"
        ),
        [
            (1, 0, 0, None, 0, 0, QUESTION),
            (1, 1, 2, 0, 0, 1, "It hangs by the door."),
            (1, 2, 4, 0, 0, 1, "Not there."),
            (1, 3, 3, 2, 0, 2, "Found it, thank you."),
            (1, 4, 1, None, 1, 0, "Quite another matter: lunch."),
            (1, 5, 5, None, 5, 0, "Odd."),
            (1, 6, 6, None, 6, 0, "Words that only come later."),
            (2, 0, 9, None, 9, 0, "Wrong thread."),
            (None, 0, None, None, None, 0, ""),
            (None, 1, 1, None, 1, 0, "The very same turn."),
            (None, 2, 1, None, 1, 0, "The very same turn."),
        ],
    )


def test_short_quotation_is_not_linked_even_with_duplicate_rows():
    messages = [(1, 0, "a", "Yes, do."), *[(1, 1, "b", "> Yes, do.\nDone.")] * 3]
    linked_df = link_replies(make_df(SCHEMA, messages))
    assert_rows_equal(
        linked_df.select("turn", "reply_to", "quote_level"),
        [(0, None, 0), (1, None, 1)],
    )


def test_long_reply_chain_is_split_into_parts_without_data_loss():
    texts = [generate_text(turn, 20_000 if turn == 3 else 12) for turn in range(21)]
    messages = [
        (7, turn, "user", f"> {texts[turn - 1]}\n{text}" if turn else text)
        for turn, text in enumerate(texts)
    ]
    linked_df = link_replies(make_df(SCHEMA, messages))
    assert_rows_equal(
        linked_df.select("turn", "depth", "root"),
        [(turn, turn, 0) for turn in range(21)],
    )
    parts = (
        group_into_conversations(linked_df, messages_per_part=8)
        .orderBy("part")
        .collect()
    )
    assert [[message.content for message in part.messages] for part in parts] == [
        texts[:8],
        texts[8:16],
        texts[16:],
    ]


def test_empty_input_returns_no_rows():
    assert group_into_conversations(link_replies(make_df(SCHEMA, []))).collect() == []
