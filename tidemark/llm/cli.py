"""Run one corpus operator from the command line, from a Parquet table into a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidemark.llm import bpe
from tidemark.llm.language_id import LanguageProfiles
from tidemark.llm.minhash import NearDuplicates
from tidemark.llm.mixing import Mix
from tidemark.llm.quality import QualityRules
from tidemark.llm.quotations import group_into_conversations, link_replies
from tidemark.llm.repeats import MIN_REPEAT_BYTES, remove_repeats
from tidemark.llm.secret_scan import SecretScanner
from tidemark.llm.similar_vectors import SimilarVectors
from tidemark.llm.token_files import SequenceLayout, TokenFiles
from tidemark.llm.tokenizer import Vocabulary
from tidemark.scratch import scratch_scope
from tidemark.session import build_session
from tidemark.sources.datasets import ensure_min_partitions

Command = Callable[[DataFrame, argparse.Namespace], None]


def link_quotations(messages: DataFrame, args: argparse.Namespace) -> None:
    """Turn threads into conversations in reply order, without their quotations."""
    group_into_conversations(link_replies(messages)).write.parquet(args.output)


def filter_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that are short, repetitive or unlike their language."""
    QualityRules(min_words=args.min_words, max_distance=args.max_distance).apply(
        docs
    ).write.parquet(args.output)


def identify_language(docs: DataFrame, args: argparse.Namespace) -> None:
    """Predict each document's language."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    LanguageProfiles.learn(labelled).predict(docs).write.parquet(args.output)


def drop_near_copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group of near copies."""
    NearDuplicates(shingle_words=args.shingle_words).apply(docs).write.parquet(
        args.output
    )


def cut_repeats(docs: DataFrame, args: argparse.Namespace) -> None:
    """Cut long strings out of the texts wherever they have occurred before."""
    remove_repeats(docs, args.min_bytes).write.parquet(args.output)


def group_embeddings(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Group the close embeddings of each label, and choose one of each group."""
    SimilarVectors(args.min_cosine).classes(vectors).write.parquet(args.output)


def redact_secrets(docs: DataFrame, args: argparse.Namespace) -> None:
    """Replace the keys, tokens and passwords in the texts."""
    SecretScanner(replacement=args.replacement).redact(docs).write.parquet(args.output)


def mix_sources(docs: DataFrame, args: argparse.Namespace) -> None:
    """Sample and repeat documents until their sources have the given weights."""
    weights = {source: float(weight) for source, weight in args.weight}
    Mix(weights, args.share, args.max_epochs, args.seed).apply(
        docs, args.new_ids
    ).write.parquet(args.output)


def encode(docs: DataFrame, args: argparse.Namespace) -> None:
    """Give each document's token ids."""
    bpe.encode(docs, args.vocabulary).write.parquet(args.output)


def write_sequences(docs: DataFrame, args: argparse.Namespace) -> None:
    """Encode the documents into Arrow files of equal-length sequences."""
    layout = SequenceLayout(args.end_id, args.pad_id, args.length)
    TokenFiles(docs.sparkSession, args.output).write(
        docs, args.vocabulary, layout, args.files
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser with one sub-command per operator."""
    parser = argparse.ArgumentParser(prog="tidemark.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="OPERATOR")

    def command(function: Command) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        sub.set_defaults(command=function)
        sub.add_argument("input", help="a Parquet file or folder")
        sub.add_argument("output", help="a new folder for the result")
        return sub.add_argument

    vocabulary = {
        "type": lambda path: Vocabulary.from_file(path, "."),
        "required": True,
        "metavar": "JSON_FILE",
    }

    command(link_quotations)

    option = command(filter_quality)
    option("--min-words", type=int, default=QualityRules.min_words)
    option("--max-distance", type=float, default=QualityRules.max_distance)

    command(identify_language)(
        "--labelled",
        help="the table of text and lang to learn from; the input by default",
    )
    command(drop_near_copies)(
        "--shingle-words", type=int, default=NearDuplicates.shingle_words
    )
    command(cut_repeats)("--min-bytes", type=int, default=MIN_REPEAT_BYTES)
    command(group_embeddings)(
        "--min-cosine", type=float, default=SimilarVectors.min_cosine
    )
    command(redact_secrets)("--replacement", default=SecretScanner.replacement)

    option = command(mix_sources)
    option(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    option(
        "--share",
        type=float,
        default=Mix.share,
        help="the budget, as a multiple of all words",
    )
    option(
        "--max-epochs",
        type=int,
        default=Mix.max_epochs,
        help="how often a document may be taken",
    )
    option("--seed", type=int, default=Mix.seed)
    option(
        "--new-ids",
        action="store_true",
        help="give each copy a random id, as write-sequences needs for repeats",
    )

    command(encode)("--vocabulary", **vocabulary)

    option = command(write_sequences)
    option("--vocabulary", **vocabulary)
    option(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    option("--pad-id", type=int, default=SequenceLayout.pad_id)
    option(
        "--length",
        type=int,
        default=SequenceLayout.length,
        help="the number of ids in a sequence",
    )
    option(
        "--files",
        type=int,
        help="how many files to write; one per shuffle partition by default",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator that ``argv`` names, and remove its working tables afterwards."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"tidemark {args.command.__name__}")
    with scratch_scope(spark):
        args.command(ensure_min_partitions(spark.read.parquet(args.input)), args)
