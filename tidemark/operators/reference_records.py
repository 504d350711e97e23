"""Reference records from spreadsheets: deduplication, id repair, comparison and profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lead,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField

from tidemark.functions.text import parse_amount, strip
from tidemark.functions.times import parse_date, quarter_start
from tidemark.operators.joins import null_safe_join
from tidemark.operators.ordering import get_latest_per_key
from tidemark.operators.sheets import FILE_ORDER, RECORD_COLUMNS
from tidemark.scratch import materialize_to_parquet

RECORD_KEY = ("folder_id", "record_id")
ROW_ORDER = (*FILE_ORDER, "row_idx")
ID_PARTS = ("record_name", "category", "actuality")


def has_invalid_id() -> Column:
    """Return whether ``record_id`` is null or has no underscore."""
    return ~coalesce(col("record_id").contains("_"), lit(False))


def repair_ids(records: DataFrame) -> DataFrame:
    """Replace each invalid id with one derived from the record's name, category and actuality."""
    joined_parts = concat_ws(
        "_", *(strip(col(part)) for part in ID_PARTS if part in records.columns)
    )
    derived_id = btrim(regexp_replace(joined_parts, "__+", "_"), lit("_"))
    return records.withColumn(
        "record_id", when(has_invalid_id(), derived_id).otherwise(col("record_id"))
    )


def deduplicate_records(records: DataFrame, repair_first: bool = False) -> DataFrame:
    """Keep the last row per folder and ``record_id``, in file and row order, and repair invalid ids.

    By default, deduplication uses the raw ids: all of a folder's rows with a null id collapse into one, and
    repaired ids may collide. With ``repair_first``, it uses the repaired ids, so the output ids are unique per folder.
    """
    if repair_first:
        return get_latest_per_key(repair_ids(records), RECORD_KEY, ROW_ORDER)
    return repair_ids(get_latest_per_key(records, RECORD_KEY, ROW_ORDER))


def build_snapshot(records: DataFrame, repair_first: bool = False) -> DataFrame:
    """Apply ``deduplicate_records`` and drop the source file and row columns."""
    return deduplicate_records(records, repair_first).drop(*ROW_ORDER)


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, or return null. Decimals are never rounded, nor partial dates filled in."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(strip(text))
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        decimal_pattern = rf"\A-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction_pattern}\z"
        return when(strip(text).rlike(decimal_pattern), strip(text).try_cast(data_type))
    return strip(text).try_cast(data_type)


def cast_columns(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast the string columns named in ``fields`` to their declared types. Unparseable cells become null."""
    return records.withColumns(
        {
            field.name: parse_cell(records[f"`{field.name}`"], field.dataType)
            for field in fields
        }
    )


def bad_cells(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Return the file, row, column and raw text of each cell that ``cast_columns`` cannot parse."""

    def build_parse_error(field: StructField) -> Column:
        text = col(f"`{field.name}`")
        error = struct(lit(field.name).alias("column_name"), text.alias("text"))
        return when(text.isNotNull() & parse_cell(text, field.dataType).isNull(), error)

    field_errors = array(
        *(
            build_parse_error(field)
            for field in fields
            if not isinstance(field.dataType, StringType)
        )
    )
    errors = array_compact(
        field_errors.cast("array<struct<column_name: string, text: string>>")
    )
    return records.select(
        "folder_id",
        "file_id",
        col("source_file").alias("file_name"),
        "row_idx",
        inline(errors),
    )


def compute_control_totals(
    validation_results: DataFrame, loaded: DataFrame, parse_errors: DataFrame
) -> DataFrame:
    """Return the validation ``reason`` and the control totals of the loaded rows for each file in a typed load."""
    totals = loaded.groupBy("file_id").agg(
        count("*").alias("loaded_rows"),
        F.sum(length("comments")).alias("comment_chars"),
        F.sum("metric_value").cast("decimal(38,2)").alias("total_value"),
        F.max("event_date").alias("last_date"),
    )
    count_cols = ["loaded_rows", "bad_cells", "comment_chars"]
    return (
        validation_results.join(totals, "file_id", "left")
        .join(
            parse_errors.groupBy("file_id").agg(count("*").alias("bad_cells")),
            "file_id",
            "left",
        )
        .select(
            "file_id", "folder_id", "reason", *count_cols, "total_value", "last_date"
        )
        .fillna(0, count_cols)
    )


def find_id_collisions(records: DataFrame) -> DataFrame:
    """Find ids that collide in the default ``build_snapshot`` output because repair runs after deduplication."""
    return (
        build_snapshot(
            records.select(
                *RECORD_KEY, *ROW_ORDER, *ID_PARTS, has_invalid_id().alias("repaired")
            )
        )
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("n_rows"), count_if("repaired").alias("n_repaired"))
        .filter(col("n_rows") > 1)
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return all rows whose raw id occurs more than once in their folder, including null ids.

    Adds ``n_copies``, the number of rows with that id.
    """
    duplicate_keys = (
        records.groupBy(*RECORD_KEY)
        .agg(count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    return null_safe_join(records, duplicate_keys, RECORD_KEY)


def with_dedup_flags(
    duplicates: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Flag whether each duplicate is the row ``kept`` in the snapshot, and whether it ``differs`` from that row."""
    position = struct(*ROW_ORDER)
    values = struct(*columns)
    last_row = F.max(struct(position.alias("place"), values.alias("values")))
    return (
        null_safe_join(
            duplicates,
            duplicates.groupBy(*RECORD_KEY).agg(last_row.alias("last")),
            RECORD_KEY,
        )
        .withColumns(
            {
                "kept": position == col("last.place"),
                "differs": values != col("last.values"),
            }
        )
        .drop("last")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return the ids that were ``added``, ``removed`` or ``changed``. Each id's rows are compared as a multiset."""
    tagged_before, tagged_after = (
        df.select("folder_id", *columns, lit(is_later).alias("is_later"))
        for df, is_later in ((before, False), (after, True))
    )
    variant_counts = (
        tagged_before.union(tagged_after)
        .groupBy("folder_id", *columns)
        .agg(
            count_if(~col("is_later")).alias("before"),
            count_if("is_later").alias("after"),
        )
    )
    change = (
        when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(bool_or(col("before") != col("after")), "changed")
    )
    return (
        variant_counts.groupBy(*RECORD_KEY)
        .agg(
            change.alias("change"),
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
        )
        .filter(col("change").isNotNull())
    )


def build_validity_periods(
    snapshots: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 validity periods, one per run of consecutive folder snapshots in which a record is unchanged.

    ``valid_to`` is the folder's next snapshot, and ``ended_by`` indicates whether the record was ``changed`` or
    ``removed`` in it. A version that reappears starts a new period. Both windows have at most one row per snapshot
    in each partition.
    """
    folder_window = Window.partitionBy("folder_id").orderBy("snapshot_dt")
    version_cols = ["folder_id", *columns]
    snapshot_dates = (
        snapshots.select("folder_id", "snapshot_dt")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(folder_window),
                "next_dt": lead("snapshot_dt").over(folder_window),
            }
        )
    )
    versions = null_safe_join(
        snapshots.select(*version_cols, "snapshot_dt"),
        materialize_to_parquet(snapshot_dates),
        ["folder_id", "snapshot_dt"],
    )
    periods = (
        versions.distinct()
        .withColumn(
            "run",
            col("number")
            - row_number().over(Window.partitionBy(*version_cols).orderBy("number")),
        )
        .groupBy(*version_cols, "run")
        .agg(
            F.min("snapshot_dt").alias("valid_from"),
            max_by("next_dt", "number").alias("valid_to"),
            count("*").alias("n_snapshots"),
        )
    )
    snapshot_keys = snapshots.select(
        *RECORD_KEY,
        col("snapshot_dt").alias("valid_to"),
        lit("changed").alias("ended_by"),
    )
    return null_safe_join(
        periods.drop("run"), snapshot_keys.distinct(), [*RECORD_KEY, "valid_to"], "left"
    ).withColumn(
        "ended_by",
        when(col("valid_to").isNotNull(), coalesce("ended_by", lit("removed"))),
    )


def profile_columns(
    records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Compute row, null, distinct and whitespace-padded counts and the maximum length per folder and column."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        records.unpivot("folder_id", list(columns), "column_name", "value")
        .groupBy("folder_id", "column_name", "value")
        .count()
        .groupBy("folder_id", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count(value).alias("n_distinct"),
            count_rows_where(value != strip(value)).alias("n_padded"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compute_quarterly_totals(records: DataFrame) -> DataFrame:
    """Sum string amounts as exact decimals per folder, quarter and currency, and count the unparseable ones."""
    quarter = quarter_start(parse_date(strip(col("event_date"))))
    return (
        records.withColumn(
            "amount", parse_amount(strip(col("metric_value"))).cast("decimal(38,2)")
        )
        .withColumn("quarter_start", quarter)
        .withColumn("quarter_number", F.quarter("quarter_start"))
        .groupBy("folder_id", "quarter_start", "quarter_number", "metric_currency")
        .agg(
            count("*").alias("n_records"),
            count_if(col("amount").isNull()).alias("n_unreadable"),
            F.sum("amount").alias("total_value"),
        )
    )
