"""Pre-load checks on source files: required columns, schema drift, invalid records and snapshot diffs.

All functions take records labelled with ``export_date`` and ``table_name``, which together identify a file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    explode,
    expr,
    get,
    isnull,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions import typed_literal
from tillhouse.functions.csv_fields import is_unparseable
from tillhouse.operators.rows import union_all
from tillhouse.quality.raw_suites import RAW_SUITES
from tillhouse.schemas import (
    BOOLEAN,
    INTEGER,
    MONEY_COLUMNS,
    NUMBER,
    RAW_SCHEMAS,
    TEXT,
    TIME,
)
from tillhouse.session import create_small_df
from tillhouse.sources.csv_records import CsvRecords
from tillhouse.sources.tables import Partitioning, StoredTable

FILE = ("export_date", "table_name")


def check_columns(records: CsvRecords) -> DataFrame:
    """Check per file that each column required by a raw suite is ``present`` and that money values parse as numbers."""
    files = (
        records.split()
        .groupBy(*FILE, "layout")
        .agg(
            *(
                expr(
                    f"count_if(NOT is_malformed AND {is_unparseable(records.field(name), NUMBER)})"
                ).alias(name)
                for name in MONEY_COLUMNS
            )
        )
    )
    required_columns = create_small_df(
        files.sparkSession,
        [(suite.table, column) for suite in RAW_SUITES for column in suite.columns],
        "table_name string, column_name string",
    )
    is_present = array_contains(records.names(), col("column_name"))
    unparseable_count = coalesce(
        *(
            when(is_present & (col("column_name") == name), col(name))
            for name in MONEY_COLUMNS
        )
    )
    return files.join(broadcast(required_columns), "table_name").select(
        *FILE,
        "column_name",
        is_present.alias("present"),
        unparseable_count.alias("n_unconvertible"),
        (is_present & (coalesce(unparseable_count, lit(0)) == 0)).alias("passed"),
    )


def detect_schema_drift(inferred_types: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped since a table's previous file, given ``infer_types`` output."""
    file_schema = sort_array(
        collect_list(struct("position", "column_name", "data_type"))
    )
    files = inferred_types.groupBy(*FILE).agg(file_schema.alias("new"))
    table_window = Window.partitionBy("table_name").orderBy("export_date")
    schema_pairs = files.withColumns(
        {
            "previous_date": lag("export_date").over(table_window),
            "old": lag("new").over(table_window),
        }
    )

    def get_column_type(schema_col: str) -> Column:
        return get(
            F.filter(
                schema_col, lambda field: field["column_name"] == col("column_name")
            ),
            0,
        )["data_type"]

    columns = schema_pairs.withColumn(
        "column_name", explode(array_union("old.column_name", "new.column_name"))
    )
    column_types = columns.withColumns(
        {"old_type": get_column_type("old"), "new_type": get_column_type("new")}
    )
    change_type = (
        when(isnull("old_type"), "added")
        .when(isnull("new_type"), "removed")
        .otherwise("retyped")
    )
    return column_types.where(~equal_null("old_type", "new_type")).select(
        "table_name",
        "export_date",
        "column_name",
        "previous_date",
        change_type.alias("change"),
        "old_type",
        "new_type",
    )


def validate_records(
    records: CsvRecords, schemas: Mapping[str, Mapping[str, str]] = RAW_SCHEMAS
) -> DataFrame:
    """Add a rejection ``reason`` to each record, null if the record is valid.

    The first matching reason is used: ``unknown_file``, ``malformed``, ``short``, or ``bad_value``
    with the leftmost unparseable field in ``column_name``.
    """
    types_by_table = {
        table: [
            [columns.get(name, TEXT) for name in names] for names in records.layouts
        ]
        for table, columns in schemas.items()
    }
    expected_types = typed_literal(types_by_table, "map<string, array<array<string>>>")[
        col("table_name")
    ][col("layout")]
    when_clauses = " ".join(
        f"WHEN '{dtype}' THEN {is_unparseable('field', dtype)}"
        for dtype in (INTEGER, NUMBER, TIME, BOOLEAN)
    )
    unparseable_flags = (
        f"zip_with(fields, expected, (field, kind) -> CASE kind {when_clauses} END)"
    )
    validated = records.split().withColumn("expected", expected_types)
    validated = validated.selectExpr(
        "*", f"int(array_position({unparseable_flags}, true)) - 1 AS bad_slot"
    )
    reason = (
        when(col("expected").isNull(), "unknown_file")
        .when(col("is_malformed"), "malformed")
        .when(col("is_short"), "short")
        .when(col("bad_slot") >= 0, "bad_value")
    )
    return validated.select(
        *records.rows.columns,
        reason.alias("reason"),
        when(reason == "bad_value", get(records.names(), "bad_slot")).alias(
            "column_name"
        ),
    )


def quarantine_records(records: CsvRecords, path: str) -> DataFrame:
    """Write each record to partition ``quarantined=0`` or ``quarantined=1`` under ``path`` and return the latter.

    A single partitioned write validates each record once; two filtered writes would parse everything twice.
    """
    header = records.names().alias("header")
    validated = validate_records(records).select(
        *FILE, "reason", "column_name", "record_text", header
    )
    partitioning = Partitioning(
        "quarantined", col("reason").isNotNull(), rebalance=False
    )
    table = StoredTable(validated.sparkSession, path, partitioning).replace(validated)
    return table.scan().where(col(partitioning.column) == 1).drop(partitioning.column)


def diff_snapshots(
    records: CsvRecords, columns: Mapping[str, str], key: str
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between consecutive full snapshots of a table.

    Compares typed values, so quoting, column order and exact duplicates do not count as changes. Each row
    is used in two comparisons, as the new side for its own export and the old side for the next, and identical
    rows are matched by aggregation. This avoids joining the snapshots, and hot keys are combined map-side.
    """
    date_window = Window.orderBy("export_date")
    export_dates = records.rows.select("export_date").distinct()
    date_pairs = export_dates.select(
        col("export_date").alias("new_date"),
        lag("export_date").over(date_window).alias("previous_date"),
    ).dropna()
    # At most two rows per calendar day, so this is safe to broadcast.
    comparison_sides = union_all(
        date_pairs.withColumns(
            {"export_date": col(date_col), "is_new": lit(date_col == "new_date")}
        )
        for date_col in ("new_date", "previous_date")
    )
    rows = records.typed(columns, "export_date").where(col(key).isNotNull())
    versions = (
        rows.join(broadcast(comparison_sides), "export_date")
        .groupBy("new_date", "previous_date", *columns)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
    )
    key_diffs = versions.groupBy("new_date", key, "previous_date").agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        bool_or(least("old_rows", "new_rows") == 0).alias("differs"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_diffs.where("differs").select(
        col("new_date").alias("export_date"),
        key,
        "previous_date",
        change_type.alias("change"),
        "old_rows",
        "new_rows",
    )
