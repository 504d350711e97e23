"""Small test corpora. All texts are synthetic."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import get_dataset_dir, make_df, records

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÉA Ça no-break\x1c İ ΟΔΟΣ é ́ it's #2 \x00 😀<|endoftext|> a<|startoftext|>b c",
    "語言" * 900,
    "ab " * 900,
    "\x00" * 300,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "size",
    "words",
    "count",
    "draw",
    "content",
    "spans",
    "ids",
    "node",
    "root",
    "part",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra so ti vu ßa ze qui".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced by placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


@cache
def sample_documents() -> list[dict]:
    return records(get_dataset_dir("sf0.001"), "documents")


def make_df_with_conflicting_columns(schema: str, rows: list) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that conflict with the operators' column names."""
    return (
        make_df(schema, rows)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def make_docs_with_edge_case_ids(texts_by_id: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame, adding a duplicate row, an empty text reusing the last ID, and a null-ID row."""
    rows = list(texts_by_id.items())
    return make_df_with_conflicting_columns(
        TEXT_SCHEMA, [*rows, rows[-1], (rows[-1][0], ""), (None, rows[-1][1])]
    )
