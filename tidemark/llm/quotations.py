"""Reconstruct conversations from message threads by linking quotations to their original messages.

Lines are grouped by ``>`` quote level, and paragraphs are split into sentences. Each sentence is identified by a hash
of its normalized words, so a quotation still matches after rewrapping, trimming, or changes in case or punctuation.
Joining each hash to the first message in the thread that wrote that sentence identifies each message's parent.

Messages are linked and ordered using only their keys and hashes, and their texts are joined back once at the end.
No thread, however large, has to fit in a single partition.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tidemark.llm.arrays import split_batches_by_size
from tidemark.operators.joins import null_safe_join
from tidemark.operators.ordering import with_row_number
from tidemark.scratch import materialize_to_parquet
from tidemark.tasks import Batches, map_batches

_QUOTE_PREFIX = re.compile(r"(?:[ \t]{0,3}>)+ ?")
_FENCE = re.compile(r" {0,3}(?:```|~~~)")
# Endings of the attribution line that email clients put before a quotation, in English, French, Spanish and German.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|escribió|schrieb[^:]{0,100})\s?:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?](?:\s|$)|[。！？]")
_WORD = re.compile(r"\w+")
_PASSAGES_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "passage": pa.int64(), "chars": pa.int64()})
)


def link_replies(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Link and order messages with ``conv_id``, ``turn``, ``role`` and ``text``.

    A message's parent is the earlier message in its thread that it quotes most at its outermost quote level, falling
    back to the next level. At least ``min_chars`` characters must match, and ties go to the later message.

    Returns each message with quotations and attribution lines removed from ``text``, plus ``reply_to`` (the parent's
    turn), ``root`` (the first turn of the reply chain), its ``depth`` in the chain and its maximum ``quote_level``.
    ``position`` numbers a thread's messages from 0, chain by chain, with replies after their parents. Without
    quotations this is the turn order.

    Duplicate rows are removed, and a null text is treated as empty. Messages with a null ``conv_id`` form one thread.
    Null turns sort first. Messages that share a turn are ordered by content hash and are never linked to each other.
    Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    messages = messages.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    message_key = struct(
        "turn", xxhash64("text", col("role").isNull(), "role").alias("content")
    )
    keyed = messages.select("conv_id", message_key.alias("message"), "role", "text")
    schema = f"{keyed.schema.toNullable().toDDL()}, passages array<struct<level: int, passage: long, chars: long>>"
    parsed = materialize_to_parquet(
        map_batches(keyed, _parse_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    deduplicated = parsed.groupBy("conv_id", "message").agg(F.min("row").alias("row"))
    reply_chains = _resolve_roots(_find_parents(parsed, min_chars))
    linked = null_safe_join(
        deduplicated, reply_chains, ["conv_id", "message"], "left"
    ).withColumns({"root": coalesce("root", "message"), "depth": zeroifnull("depth")})
    ordered = with_row_number(
        linked, ["root", "depth", "parent", "message"], within=["conv_id"]
    )
    quote_level = zeroifnull(array_max("passages.level")).alias("quote_level")
    return ordered.join(
        parsed.select("row", "role", "text", quote_level), "row"
    ).select(
        "conv_id",
        (col("rn") - 1).alias("position"),
        "message.turn",
        "role",
        "text",
        col("parent.turn").alias("reply_to"),
        col("root.turn").alias("root"),
        "depth",
        "quote_level",
    )


def group_into_conversations(
    linked: DataFrame, messages_per_part: int = 64
) -> DataFrame:
    """Group ``link_replies`` output into ``conv_id``, ``part`` and ordered ``messages``, splitting long threads."""
    message = struct(
        "position", "turn", "reply_to", "role", col("text").alias("content")
    )
    part = floor(col("position") / messages_per_part).alias("part")
    return linked.groupBy("conv_id", part).agg(
        sort_array(collect_list(message)).alias("messages")
    )


def parse(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted text, and the quote level (0 if unquoted), hash and length of each distinct sentence."""
    lines = _remove_attributions(list(_parse_quote_levels(text)))
    sentence_lengths = Counter()
    for (level, has_words), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        normalized = unicodedata.normalize(
            "NFKC", " ".join(line for _, line in paragraph)
        ).casefold()
        for sentence in _SENTENCE_END.split(normalized) if has_words else ():
            if words := " ".join(_WORD.findall(sentence)):
                sentence_lengths[level, xxh3_64_intdigest(words.encode()) >> 1] += len(
                    words
                )
    unquoted_blocks = (
        "\n".join(line for _, line in block)
        for level, block in groupby(lines, lambda line: line[0])
        if level == 0
    )
    unquoted_text = "\n\n".join(
        block.strip("\r\n") for block in unquoted_blocks if block.strip()
    )
    return unquoted_text, [
        (*sentence_key, n_chars) for sentence_key, n_chars in sentence_lengths.items()
    ]


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content. Inside an unquoted fenced code block, ``>`` is not a quote marker."""
    in_code_block = False
    for line in text.split("\n"):
        in_code_block ^= bool(_FENCE.match(line))
        prefix_match = None if in_code_block else _QUOTE_PREFIX.match(line)
        yield (
            (prefix_match[0].count(">"), line[prefix_match.end() :])
            if prefix_match
            else (0, line)
        )


def _remove_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (next_level > level and _ATTRIBUTION.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _parse_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        unquoted_texts, passages = zip(
            *map(parse, batch["text"].to_pylist()), strict=True
        )
        batch = batch.drop_columns("text").append_column(
            "text", pa.array(unquoted_texts, pa.string())
        )
        yield batch.append_column("passages", pa.array(passages, _PASSAGES_TYPE))


def _find_parents(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Find each message's parent. Matches are summed per ``row`` so that duplicate rows are not double-counted."""
    passages = parsed.select("conv_id", "message", "row", inline("passages"))
    originals = (
        passages.filter("level = 0")
        .groupBy("conv_id", "passage")
        .agg(F.min("message").alias("parent"))
    )
    is_earlier = struct(col("parent.turn")) < struct(col("message.turn"))
    return (
        null_safe_join(passages.filter("level > 0"), originals, ["conv_id", "passage"])
        .filter(is_earlier)
        .groupBy("conv_id", "message", "row", "level", "parent")
        .agg(F.sum("chars").alias("chars"))
        .filter(col("chars") >= min_chars)
        .groupBy("conv_id", "message")
        .agg(F.max(struct(-col("level"), "chars", "parent"))["parent"].alias("parent"))
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer jumping, doubling the distance covered in each iteration."""
    frontier = parents.withColumns(
        {"root": col("parent"), "depth": lit(1).cast("long"), "is_done": lit(False)}
    )
    frontier = materialize_to_parquet(frontier)
    resolved = frontier.filter("is_done")
    while not (unresolved := frontier.filter("NOT is_done")).isEmpty():
        ancestors = unresolved.union(resolved).select(
            "conv_id",
            col("message").alias("root"),
            struct("root", "depth", "is_done").alias("above"),
        )
        updates = {
            "root": coalesce("above.root", "root"),
            "depth": col("depth") + coalesce("above.depth", lit(0)),
            "is_done": coalesce("above.is_done", lit(True)),
        }
        frontier = materialize_to_parquet(
            null_safe_join(unresolved, ancestors, ["conv_id", "root"], "left")
            .withColumns(updates)
            .drop("above")
        )
        resolved = resolved.union(frontier.filter("is_done"))
    return resolved.drop("is_done")
