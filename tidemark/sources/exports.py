"""Export tables for downstream tools as CSV or JSON Lines directories on any file system Spark can write to."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_json, inline
from pyspark.sql.types import StructType

from tidemark.sources import files

_CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _CSV_TIMESTAMP_FORMAT,
    "timestampFormat": f"{_CSV_TIMESTAMP_FORMAT}XXX",
    "lineSep": "\n",
}
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": _JSON_TIMESTAMP_FORMAT,
    "timestampFormat": _JSON_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def _create_overwrite_writer(
    rows: DataFrame, folder: str, extension: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``folder`` contains anything other than a previous export."""
    spark = rows.sparkSession
    export_pattern = rf"_SUCCESS|_temporary|part-.*\.{extension}"
    unexpected_entries = [
        name
        for name in files.find(spark, folder, "*")
        if not re.fullmatch(export_pattern, name)
    ]
    if unexpected_entries or files.is_file(spark, folder):
        raise FileExistsError(
            f"{folder} holds something other than an earlier {extension} export"
        )
    return rows.write.mode("overwrite")


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header. Nulls and empty strings are both written as empty fields."""
    # Quote single-column output: an unquoted empty field would produce a blank line, which is skipped.
    quote_options = {"quoteAll": len(rows.columns) == 1, "emptyValue": ""}
    _create_overwrite_writer(rows, folder, "csv").options(
        **_CSV_OPTIONS, **quote_options
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``export_csv``. Fields may contain newlines, so each file is read by a single task."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(files.escape_glob(folder))


def export_json_lines(rows: DataFrame, folder: str) -> None:
    """Write JSON Lines with explicit nulls and millisecond-precision timestamps without a time zone offset."""
    _create_overwrite_writer(rows, folder, "json").options(**_JSON_OPTIONS).json(folder)


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``export_json_lines``, returning the ``schema`` fields and the raw line as ``record``."""
    lines_df = spark.read.text(files.escape_glob(folder))
    parsed_struct = from_json("value", schema, {**_JSON_OPTIONS, "mode": "FAILFAST"})
    return lines_df.select(inline(array(parsed_struct)), col("value").alias("record"))
