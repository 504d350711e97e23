"""Quality filtering by repetition counts and by histogram divergence from per-language reference distributions.

Each document gets one histogram over character classes and one over its language's most common words. The reference
distributions are learned from the corpus itself. A document is rejected when its Jensen-Shannon distances from the
references exceed what sampling noise explains at its length. Only the DataFrame API is used, and the texts are
scanned twice and never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode_outer,
    flatten,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidemark.functions.binding import let
from tidemark.llm.corpus import WORD_PATTERN, split_words
from tidemark.operators.joins import null_safe_join
from tidemark.scratch import materialize_to_parquet

_SYMBOLS = "#*$%&|<>"
# Explicitly counted character classes. Counts for whitespace, non-capital letters and all other characters are derived.
_COUNTED_CHAR_CLASSES = (_SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:、。，", "!?")
_UNCOUNTED_CHARS_PATTERN = r"[\p{Ll}\x20\x09-\x0D\p{Lo}\p{Lm}\p{M}]+"
_HISTOGRAMS = ("char", "word")
_BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Proportions are summed as integer millionths so that the references do not depend on row order.
_MILLION = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Quality filter for documents with ``doc_id``, ``text`` and ``lang``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of its words are in repeated trigrams. Each histogram's divergence (its squared distance) is reduced by
    ``noise_allowance`` times the expected sampling noise at the document's length. The sum of the two excess
    divergences must not exceed ``max_distance`` squared.

    A language with fewer than ``min_reference_docs`` documents that pass the base rules has no reference, so only
    the base rules apply to it. Documents with a null language share a character reference and skip the word
    histogram check. A null text is treated as empty. Every row is evaluated individually and in full, even with a
    null or duplicate id. Empty input gives empty output. Other columns are ignored, regardless of name.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_distance: float = 0.24
    noise_allowance: float = 2.0
    min_reference_docs: int = 10

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and both distances (null if skipped)."""
        results = self._verdicts(docs, struct("doc_id"))
        return results.select(
            "row.doc_id", *_BASE_COLUMNS, "kept", "char_distance", "word_distance"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the rules, unchanged."""
        return self._verdicts(docs, struct("*")).filter("kept").select("row.*")

    def _verdicts(self, docs: DataFrame, payload: Column) -> DataFrame:
        """Compute each document's metrics and ``kept`` flag. ``payload`` is passed through to avoid joining it back."""
        docs = docs.select(payload.alias("row"), "text", "lang")
        metrics = materialize_to_parquet(
            self._measure(
                null_safe_join(docs, self._common_words(docs), ["lang"], "left")
            )
        )
        # Low-quality documents bias the initial references, so refit them on the documents kept in the first pass.
        first_pass = self._compare(
            metrics, self._references(metrics.filter(~col("base_failed")))
        )
        return self._compare(
            metrics,
            self._references(first_pass.filter(~col("base_failed")), col("kept")),
        )

    def _common_words(self, docs: DataFrame) -> DataFrame:
        """Return each language's top words by document frequency. Tasks shuffle only their local top-k for ranking."""
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "word")
        )
        top_words = (
            docs.select(
                "lang",
                explode_outer(array_distinct(split_words(col("text")))).alias("word"),
            )
            .groupBy("lang", "word")
            .agg(F.count("word").alias("count"))
            .filter("count > 0")
            .withColumn("rank", rank)
            .filter(col("rank") <= self.common_words)
        )
        vocabulary = sort_array(collect_list(struct("rank", "word")))["word"]
        escaped = transform(
            vocabulary, lambda word: regexp_replace(word, r"\p{Punct}", r"\\$0")
        )
        pattern = format_string(" (%s)(?= )", array_join(escaped, "|"))
        return materialize_to_parquet(
            top_words.groupBy("lang").agg(
                vocabulary.alias("common"), pattern.alias("pattern")
            )
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        text = coalesce("text", lit(""))
        words = col("words")
        special_chars = col("marked")
        tokenized = docs.withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(
                    split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
                # Few characters are left after this, so counting each class among them is cheap.
                "marked": regexp_replace(text, _UNCOUNTED_CHARS_PATTERN, ""),
            }
        ).withColumn("windows", _sorted_trigram_hashes(words))
        class_counts = [
            length(regexp_replace(special_chars, f"[^{char_class}]+", ""))
            for char_class in _COUNTED_CHAR_CLASSES
        ]
        doc_counts = tokenized.select(
            "row",
            "lang",
            length(text).alias("n_chars"),
            length(special_chars).alias("n_marked"),
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            (size("lines") - size(array_distinct("lines")))
            .cast("long")
            .alias("n_dup_lines"),
            _count_words_in_repeated_trigrams(words, col("windows"))
            .cast("long")
            .alias("n_repeat_words"),
            array(*class_counts).alias("classes"),
            _count_occurrences(
                words, coalesce("common", array()), col("pattern")
            ).alias("occurrences"),
        )
        n_words = col("n_words")
        word_chars = col("word_chars")
        n_special_chars = col("n_marked")
        derived_counts = [
            col("n_chars") - word_chars,
            word_chars - n_special_chars,
            n_special_chars - _array_sum(col("classes")),
        ]
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return doc_counts.withColumns(
            {
                "n_symbols": col("classes")[0].cast("long"),
                "base_failed": (n_words < self.min_words) | is_repetitive,
                "char_counts": concat("classes", array(*derived_counts)),
                "word_counts": concat(
                    "occurrences", array(n_words - _array_sum(col("occurrences")))
                ),
            }
        ).select("row", "lang", *_BASE_COLUMNS, "char_counts", "word_counts")

    def _references(
        self, metrics: DataFrame, is_trusted: Column | None = None
    ) -> DataFrame:
        """Sum the histograms of trusted documents per language, weighting each document equally."""
        weight = (
            lit(_MILLION) if is_trusted is None else is_trusted.cast("int") * _MILLION
        )
        histograms = array(
            *(_normalize_counts(col(f"{kind}_counts")) for kind in _HISTOGRAMS)
        )
        bins = (
            metrics.select(
                "lang",
                weight.alias("weight"),
                posexplode(histograms).alias("histogram", "shares"),
            )
            .select(
                "lang",
                "weight",
                "histogram",
                posexplode("shares").alias("bin", "share"),
            )
            .groupBy("lang", "histogram", "bin")
            .agg(
                F.sum((col("share") * col("weight")).cast("long")).alias("mass"),
                F.count("*").alias("n_docs"),
            )
            .filter(col("n_docs") >= self.min_reference_docs)
        )
        references = (
            sort_array(
                collect_list(when(col("histogram") == index, struct("bin", "mass")))
            )["mass"]
            for index in range(len(_HISTOGRAMS))
        )
        return materialize_to_parquet(
            bins.groupBy("lang")
            .agg(*references)
            .toDF("lang", *(f"{k}_reference" for k in _HISTOGRAMS))
        )

    def _compare(self, metrics: DataFrame, references: DataFrame) -> DataFrame:
        def compute_distance(kind: str) -> Column:
            return jensen_shannon_distance(
                col(f"{kind}_counts"), col(f"{kind}_reference")
            )

        def compute_excess_divergence(kind: str) -> Column:
            counts = col(f"{kind}_counts")
            noise = try_divide(size(counts) - 1, 8 * math.log(2) * _array_sum(counts))
            return greatest(
                col(f"{kind}_distance") ** 2 - self.noise_allowance * noise, lit(0.0)
            )

        is_outlier = (
            compute_excess_divergence("char") + compute_excess_divergence("word")
            > self.max_distance**2
        )
        return (
            null_safe_join(metrics, references, ["lang"], "left")
            .withColumn("char_distance", compute_distance("char"))
            .withColumn(
                "word_distance", when(col("lang").isNotNull(), compute_distance("word"))
            )
            .withColumn("kept", ~col("base_failed") & ~is_outlier)
        )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two count arrays, or null if either is null or all zero."""

    def sum_kl_terms(p: Column, q: Column) -> Column:
        return sum(
            when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))
            for prob in (p, q)
        )

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(
                    _normalize_counts(left), _normalize_counts(right), sum_kl_terms
                )
            )
        )
        / 2
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _count_occurrences(words: Column, vocabulary: Column, pattern: Column) -> Column:
    """Count how often each ``vocabulary`` word occurs in ``words``. ``pattern`` must match any vocabulary word."""
    extracted = regexp_extract_all(concat_ws(" ", lit(""), words, lit("")), pattern, 1)
    return let(
        extracted,
        lambda matches: transform(
            vocabulary, lambda word: size(matches) - size(array_remove(matches, word))
        ),
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return sorted trigrams as longs (hash in high bits, position in low bits). Longs sort far faster than structs."""

    def encode_trigram(word: Column, position: Column) -> Column:
        return shiftleft(
            xxhash64(word, words[position + 1], words[position + 2]), 32
        ).bitwiseOR(position)

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram)
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: (key(x) == key(get(sorted_array, i - 1)))
        | (key(x) == key(get(sorted_array, i + 1))),
    )


def _count_words_in_repeated_trigrams(words: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def decode_trigram(trigram: Column) -> Column:
        positions = [
            trigram.bitwiseAND(0xFFFFFFFF).cast("int") + offset for offset in range(3)
        ]
        return struct(
            concat_ws(" ", *(words[i] for i in positions)).alias("words"),
            array(*positions).alias("at"),
        )

    candidates = transform(
        _filter_adjacent_duplicates(
            trigram_hashes, lambda trigram: shiftright(trigram, 32)
        ),
        decode_trigram,
    )
    repeated = let(
        sort_array(candidates),
        lambda sorted_candidates: _filter_adjacent_duplicates(
            sorted_candidates, lambda trigram: trigram["words"]
        ),
    )
    return size(array_distinct(flatten(repeated["at"])))
