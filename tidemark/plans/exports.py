"""Export plans. Each export is read back to show what downstream consumers receive."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.scratch import new_scratch_path
from tidemark.sources import exports
from tidemark.sources.datasets import SCHEMAS, read_table


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the digest items to CSV and read them back."""
    items = read_table(spark, data_dir, "digest_items")
    export_dir = new_scratch_path(spark, "csv-export")
    exports.export_csv(items, export_dir)
    return exports.read_csv(spark, export_dir, items.schema)


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item history to JSON Lines and read it back, leaving timestamps as serialized strings."""
    export_dir = new_scratch_path(spark, "json-export")
    exports.export_json_lines(read_table(spark, data_dir, "item_history"), export_dir)
    return exports.read_json_lines(
        spark, export_dir, SCHEMAS["item_history"].replace("timestamp_ntz", "string")
    )
