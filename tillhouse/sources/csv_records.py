"""Parse CSV records stored as DataFrame rows, using the header of each record's source file."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

from tillhouse.errors import SchemaError
from tillhouse.functions import typed_literal, quoted, to_ddl_schema
from tillhouse.functions.csv_fields import parse_field, split_record, unescape_field
from tillhouse.schemas import TEXT

# Headers are embedded in the query plan. More distinct headers than this indicates headerless files.
MAX_HEADERS = 1_000

_BYTE_ORDER_MARK = "\ufeff"


def parse_column_names(header_line: str) -> list[str]:
    """Parse a header into normalized column names: trimmed, lowercased and with spaces replaced by ``_``."""
    fields = next(csv.reader([header_line.removeprefix(_BYTE_ORDER_MARK)]), [])
    return [field.strip().lower().replace(" ", "_") for field in fields]


def dated_schema(columns: Mapping[str, str]) -> str:
    """Return a DDL schema with ``export_date`` followed by the given columns."""
    return to_ddl_schema({"export_date": "date", **columns})


def typed_field_sql(field_index: int | str, data_type: str) -> str:
    """Return SQL that parses the value at ``field_index`` in a split record's ``fields`` as ``data_type``."""
    value_sql = parse_field(f"get(fields, {field_index})", data_type)
    return unescape_field(value_sql) if data_type == TEXT else value_sql


@dataclass(frozen=True)
class CsvRecords:
    """Unparsed CSV records and their header layouts.

    ``rows`` has ``record_text``, ``layout`` and any metadata columns, such as the export date. ``layout`` is an
    index into ``layouts``, the distinct lists of column names. There is one layout per header version,
    regardless of the number of files or records.
    """

    rows: DataFrame
    layouts: Sequence[Sequence[str]]

    @classmethod
    def from_rows(cls, df: DataFrame) -> "CsvRecords":
        """Build from a DataFrame with a ``header_line`` on every row. Only distinct headers are collected."""
        headers = [
            row.header_line
            for row in df.select("header_line").distinct().take(MAX_HEADERS + 1)
        ]
        if len(headers) > MAX_HEADERS:
            raise SchemaError(
                f"the files begin with over {MAX_HEADERS} different lines; each needs a header"
            )
        layouts = sorted({tuple(parse_column_names(header)) for header in headers})
        layout_by_header = {
            header: layouts.index(tuple(parse_column_names(header)))
            for header in headers
        }
        layout_index = typed_literal(layout_by_header, "map<string, int>")[
            col("header_line")
        ]
        return cls(df.withColumn("layout", layout_index), layouts)

    def labelled(self, **metadata) -> "CsvRecords":
        """Return the records with additional metadata columns, given as literals or expressions."""
        return CsvRecords(
            self.rows.withColumns({name: lit(v) for name, v in metadata.items()}),
            self.layouts,
        )

    def where(self, condition: Column) -> "CsvRecords":
        """Filter the records by a condition on their metadata columns."""
        return CsvRecords(self.rows.where(condition), self.layouts)

    def names(self) -> Column:
        """Return an array expression with the column names of each row's ``layout``."""
        return get(typed_literal(self.layouts, "array<array<string>>"), "layout")

    def split(self) -> DataFrame:
        """Split each record into ``fields`` and add the ``is_malformed`` and ``is_short`` flags.

        A record is malformed if it has invalid quoting or more fields than its header, and short if it has
        fewer. A short line flagged ``is_doubtful`` is a fragment of a corrupt record, so it counts as malformed instead.
        """
        column_count = self._by_layout([len(names) for names in self.layouts])
        is_doubtful = (
            "(is_doubtful IS TRUE)" if "is_doubtful" in self.rows.columns else "false"
        )
        return self.rows.selectExpr(
            "*", f"{split_record('record_text')} AS fields"
        ).selectExpr(
            "*",
            f"fields IS NULL OR size(fields) > {column_count} OR {is_doubtful} AND size(fields) < {column_count} AS is_malformed",
            f"fields IS NOT NULL AND size(fields) < {column_count} AND NOT {is_doubtful} AS is_short",
        )

    def well_formed(self) -> DataFrame:
        """Return the output of ``split`` without malformed records."""
        # Use explode instead of a filter: predicate pushdown would cause every record to be split twice.
        return self.split().withColumn(
            "fields", expr("explode(if(is_malformed, NULL, array(fields)))")
        )

    def slot(self, name: str) -> str:
        """Return SQL for the zero-based index of a column's first occurrence in a row's header, or -1 if absent."""
        return self._by_layout(
            [names.index(name) if name in names else -1 for names in self.layouts]
        )

    def field(self, name: str) -> str:
        """Return SQL for a column's raw field in the output of ``split``; null if absent from the record or header."""
        return f"get(fields, {self.slot(name)})"

    def typed(self, columns: Mapping[str, str], *metadata_columns: str) -> DataFrame:
        """Return one row per well-formed record: ``metadata_columns``, then ``columns`` parsed to the given types.

        Fields that are missing, match a null marker or cannot be parsed as their type become null.
        """
        field_exprs = (
            f"{typed_field_sql(self.slot(name), data_type)} AS {quoted(name)}"
            for name, data_type in columns.items()
        )
        return self.well_formed().selectExpr(*metadata_columns, *field_exprs)

    @staticmethod
    def _by_layout(values: Sequence[int]) -> str:
        if len(set(values)) > 1:
            return f"get(array({', '.join(map(str, values))}), layout)"
        return str(values[0] if values else -1)
