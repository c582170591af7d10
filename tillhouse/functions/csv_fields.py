"""SQL expressions for validating and parsing CSV records, missing values and typed fields.

Spark's CSV reader and casts are more lenient than the source format: they accept stray quotes, ``1d`` as
a number and ``2024`` as a timestamp. These expressions are strict. They take and return SQL strings because
wide tables need hundreds of them, and a single ``selectExpr`` builds them much faster than the Column API.
"""

from tillhouse.schemas import BOOLEAN, INTEGER, NUMBER, TEXT, TIME

NULL_MARKER = r"\N"

# Strings treated as null when they match the entire field.
MISSING_VALUE_MARKERS = (
    "",
    NULL_MARKER,
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers never backtrack, so fields of any length match in linear time and constant stack space.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^,"\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?,'

_TYPE_PATTERNS = {
    INTEGER: r"\A *+[+-]?\d++ *+\z",
    NUMBER: r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z",
    TIME: r"\A *+(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)? *+\z",
    BOOLEAN: r"\A(?i:true|false)\z",
}


def is_valid_record(record: str) -> str:
    """Check that every field in a record is either fully quoted or free of quotes and line breaks."""
    return rf"({record} RLIKE r'\A{_RECORD_PATTERN}\z')"


def split_record(record: str) -> str:
    """Split a record into fields and strip their enclosing quotes. Malformed records yield null.

    Embedded quotes stay escaped until ``unescape_field`` is applied to an individual field. Unescaping the
    entire array would require a higher-order function, which whole-stage code generation does not support.
    """
    has_special_chars = rf"""contains({record}, '"') OR contains({record}, '\n') OR contains({record}, '\r')"""
    return (
        f"CASE WHEN NOT ({has_special_chars}) THEN split({record}, ',')"
        f" WHEN {is_valid_record(record)} THEN regexp_extract_all(concat({record}, ','), r'{_FIELD_CONTENT_PATTERN}', 1) END"
    )


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field returned by ``split_record``."""
    return f"""replace({field}, '""', '"')"""


def is_missing(field: str) -> str:
    """Check whether a field is null or a missing-value marker."""
    markers = ", ".join(f"r'{marker}'" for marker in MISSING_VALUE_MARKERS)
    return f"coalesce({field} IN ({markers}), true)"


def matches_type_pattern(field: str, data_type: str) -> str:
    """Check whether a field matches a type's pattern. A match may still overflow or be an invalid date."""
    return f"({field} RLIKE r'{_TYPE_PATTERNS[data_type]}')"


def parse_field(field: str, data_type: str) -> str:
    """Parse a field as ``data_type``, yielding null if it is missing or malformed."""
    if data_type == TEXT:
        return f"if({is_missing(field)}, NULL, {field})"
    return f"if({matches_type_pattern(field, data_type)}, try_cast({field} AS {data_type}), NULL)"


def is_unparseable(field: str, data_type: str) -> str:
    """Check whether a field has a non-missing value that cannot be parsed as ``data_type``."""
    return f"({parse_field(field, data_type)} IS NULL AND NOT {is_missing(field)})"
