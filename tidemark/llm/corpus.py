"""Corpus table loading, and the conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, struct

from tidemark.sources.datasets import ensure_min_partitions

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with enough partitions to use all cores."""
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def split_words(text: Column) -> Column:
    """Split text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing columns from left to right.

    Ids are usually unique, so the id column is checked first to avoid shuffling wide rows when there are no duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return df.groupBy(key).agg(F.max(struct("*")).alias("row")).select("row.*")


def get_deduplicated_texts(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, cast to a 64-bit integer, with its greatest ``text``."""
    return deduplicate_by_id(docs_df.select(col("doc_id").cast("long"), "text"))
