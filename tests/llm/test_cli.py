"""CLI tests for every operator, using a few synthetic rows and a fake password."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import generate_text
from tests.llm.test_tokens import WORD_LEVEL, get_reference_token_ids
from tests.support import assert_rows_equal, make_df
from tidemark.llm.cli import main
from tidemark.llm.token_files import TokenFiles

LONG = generate_text(1, 80)
SHORT = "password=hunter22"
VOCABULARY_ARG = f"--vocabulary {os.environ['TOKENIZER_DIR']}/{WORD_LEVEL}"


@pytest.fixture
def run(spark, folder, set_conf):
    set_conf(
        {"spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")}
    )
    rows = [
        (0, LONG, "xx", "a", [1.0, 0.0]),
        (1, LONG, "xx", "a", [1.0, 0.1]),
        (2, SHORT, "en", "b", [0.0, 1.0]),
    ]
    docs_df = make_df(
        "doc_id long, text string, lang string, source string, embedding array<float>",
        rows,
    )
    extra_column_exprs = (
        "doc_id AS vec_id",
        "0 AS label",
        "7 AS conv_id",
        "doc_id AS turn",
        "'user' AS role",
    )
    docs_df.selectExpr("*", *extra_column_exprs).write.parquet(f"{folder}/in")

    def run_operator(command):
        main([*command.split(), f"{folder}/in", f"{folder}/out"])
        return f"{folder}/out"

    return run_operator


@pytest.mark.parametrize(
    ("command", "shown", "expected"),
    [
        ("link-quotations", "messages.turn", [[0, 1, 2]]),
        ("filter-quality", "doc_id", [0, 1]),
        ("identify-language", "lang_pred", ["xx", "xx", "en"]),
        ("drop-near-copies", "doc_id", [0, 2]),
        ("cut-repeats --min-bytes 50", "CAST(kept AS string)", [LONG, "", SHORT]),
        ("group-embeddings", "component_id", [0, 0, 2]),
        ("redact-secrets --replacement ***", "text", [LONG, LONG, "password=***"]),
        ("mix-sources --weight b 1 --max-epochs 2", "doc_id", [2, 2]),
        (
            f"encode {VOCABULARY_ARG}",
            "ids",
            [
                get_reference_token_ids(LONG),
                get_reference_token_ids(LONG),
                get_reference_token_ids(SHORT),
            ],
        ),
    ],
)
def test_operator_writes_expected_output(spark, run, command, shown, expected):
    assert_rows_equal(
        spark.read.parquet(run(command)).selectExpr(shown),
        [(value,) for value in expected],
    )


def test_writes_sequences_and_rejects_existing_output_path(spark, run):
    token_files = TokenFiles(
        spark, run(f"write-sequences {VOCABULARY_ARG} --end-id 2 --length 16 --files 1")
    )
    assert token_files.documents().filter("doc_id = 2").first().ids == [
        *get_reference_token_ids(SHORT),
        2,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("redact-secrets")
