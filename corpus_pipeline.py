"""Five-stage pipeline that turns raw documents into a tokenized training mix, materializing each stage's output."""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tidemark.llm import bpe
from tidemark.llm.corpus import read_corpus
from tidemark.llm.minhash import NearDuplicates
from tidemark.llm.plans import TRAINING_MIX, VOCABULARY_FILE
from tidemark.llm.quality import QualityRules
from tidemark.llm.secret_scan import SecretScanner
from tidemark.llm.tokenizer import Vocabulary
from tidemark.scratch import materialize_with_cleanup
from tidemark.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, are repetitive or fail the checks for their language.

    Null and empty texts count as too short. If the language is null, only character-based checks apply.
    Duplicate rows are either all kept or all dropped.
    """
    return QualityRules().apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Among rows that share an ID, the one whose text sorts last is kept. Documents with no words or a null ID are
    never treated as duplicates.
    """
    return NearDuplicates(shingle_words=5, threshold=0.8).apply(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and ``n_chars`` is null for null text."""
    return (
        SecretScanner().redact(docs).withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``.

    A null source is treated as its own source, null text counts as zero words, and duplicate rows count separately.
    """
    return TRAINING_MIX.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return ``doc_id``, ``ids`` and ``n_tokens``.

    Duplicate rows are preserved. Null text produces no token IDs.
    """
    encoded_df = bpe.encode(docs, Vocabulary.from_file(VOCABULARY_FILE))
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Texts are not truncated, and every stage except the last passes extra columns through. Empty input produces
    empty output.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
