"""Sample sources to target mixture weights using hash-threshold histograms.

Each document gets a sampling hash (``draw``) from its id. A source contributes all of its documents once per full
epoch in its target, plus one more copy of those whose hash is below its threshold. The threshold is found by radix
selection: word counts are summed by source and leading hash digit, and only the bucket in which the budget runs out
is split by the next digit. Documents are never sorted or shuffled, and only the DataFrame API is used.

Hashes do not depend on the budget, so mixtures are nested: a smaller one is a subset of every larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemark.llm.corpus import split_words
from tidemark.operators.joins import null_safe_join
from tidemark.scratch import materialize_to_parquet

_DIGIT_BITS = 13
_DIGITS = 3


@dataclass(frozen=True)
class Mix:
    """Samples a weighted mixture of documents with ``doc_id``, ``source`` and ``text``.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin to the sources
    in code point order, nulls last. The total budget is ``share`` times the corpus word count. Each source is capped
    at ``max_epochs`` times its own word count, and any shortfall is redistributed among the others by weight.

    A null source is treated like any other, and a null text has no words. Duplicate rows are counted separately.
    Rows that share an id get the same hash, and rows with a null id are hashed by text. A source with no words
    contributes nothing, and empty input gives empty output. Other columns are ignored, regardless of name.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor its budget may be negative"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` for each row, with sizes in words.

        A source's sampled word count differs from its target by at most half the size of the document at its threshold.
        """
        sizes = self._sizes(docs)
        quotas = self._quotas(sizes, [self.share])
        return null_safe_join(sizes, quotas, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _compute_copy_count()).alias("taken"),
            "source",
            _compute_copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame, new_ids: bool = False) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` unchanged and repeated by its copy count.

        With ``new_ids``, each copy gets a hash as its ``doc_id``. Token files store each id once and in order,
        so this lets them preserve repeats and interleave the sources.
        """
        hashed_docs = docs.select(struct("*").alias("row"), "source", self._draw())
        with_thresholds = null_safe_join(
            hashed_docs, self.thresholds(docs, [self.share]), ["source"]
        )
        copies = with_thresholds.select(
            "row",
            posexplode(array_repeat(lit(0), _compute_copy_count())).alias(
                "copy", "unused"
            ),
        )
        if new_ids:
            copy_id = xxhash64(lit(self.seed), "copy", "row.doc_id", "row.text")
            copies = copies.withColumn("row", col("row").withField("doc_id", copy_id))
        return copies.select("row.*")

    def thresholds(self, docs: DataFrame, shares: Sequence[float]) -> DataFrame:
        """Return ``source, share, source_size, target, epochs, threshold`` for several nested budgets at once."""
        return self._quotas(self._sizes(docs), shares)

    def _draw(self) -> Column:
        doc_hash = xxhash64(
            lit(self.seed), "doc_id", when(col("doc_id").isNull(), col("text"))
        )
        return shiftrightunsigned(doc_hash, 64 - _DIGITS * _DIGIT_BITS).alias("draw")

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = F.size(split_words(col("text"))).cast("long")
        return materialize_to_parquet(
            docs.select("doc_id", "source", word_count.alias("size"), self._draw())
        )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            weight_cases = (
                when(col("source").eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            )
            return coalesce(*weight_cases, lit(0.0))
        source_index = (
            row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
        )
        return lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]

    def _quotas(self, sizes: DataFrame, shares: Sequence[float]) -> DataFrame:
        sources = (
            sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("weight", self._weight())
            .withColumn("share", explode(lit(sorted(set(map(float, shares))))))
        )
        targets = materialize_to_parquet(
            _compute_capped_targets(sources, self.max_epochs)
        )
        quotas = null_safe_join(
            targets,
            _find_sampling_thresholds(sizes, targets),
            ["source", "share"],
            "left",
        )
        return materialize_to_parquet(quotas.drop("rest").fillna(0, ["threshold"]))


def _compute_copy_count() -> Column:
    return (col("epochs") + (col("draw") < col("threshold")).cast("int")).cast("int")


def _compute_capped_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Compute each source's target as full ``epochs`` plus a remainder in words (``rest``).

    Uses water-filling: sources reach their caps in order of cap per unit weight. Assuming that exactly the sources
    before a given one are capped gives a candidate level, in words per unit weight, for the others. The true level
    is the maximum candidate. Each window partition holds only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * max_epochs
    share_window = Window.partitionBy("share")
    saturation_window = share_window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    allocated_words = F.sum(cap).over(saturation_window) - cap
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = try_divide(
        col("share") * F.sum(size).over(share_window) - allocated_words,
        remaining_weight,
    )
    target_words = F.round("target").cast("long")
    return (
        sources.withColumn("level", coalesce(level, lit(0.0)))
        .withColumn(
            "target",
            least(cap.cast("double"), weight * F.max("level").over(share_window)),
        )
        .withColumn("rest", target_words % greatest(size, lit(1)))
        .withColumn(
            "epochs",
            ((target_words - col("rest")) / greatest(size, lit(1))).cast("long"),
        )
        .select("source", "share", "source_size", "target", "epochs", "rest")
    )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold at which each source's sampled word count is closest to its remainder (``rest``)."""
    keys = ["source", "share"]
    remainder = col("rest")
    bucket_words = col("words")
    boundaries = targets.filter(remainder > 0).select(
        *keys, "rest", lit(0).cast("long").alias("prefix")
    )
    for shift in reversed(range(0, _DIGITS * _DIGIT_BITS, _DIGIT_BITS)):
        prefixed = sizes.withColumn("prefix", shiftright("draw", shift + _DIGIT_BITS))
        histogram = (
            null_safe_join(prefixed, boundaries, ["source", "prefix"])
            .groupBy(*keys, "rest", shiftright("draw", shift).alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        words_before = (
            F.sum(bucket_words).over(Window.partitionBy(*keys).orderBy("prefix"))
            - bucket_words
        )
        boundaries = materialize_to_parquet(
            histogram.withColumn("rest", remainder - words_before).filter(
                (remainder >= 0) & (remainder < bucket_words)
            )
        )
    return boundaries.select(
        *keys,
        (col("prefix") + (2 * remainder > bucket_words).cast("int")).alias("threshold")
    )
