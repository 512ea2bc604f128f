"""SQL expressions for splitting CSV lines and parsing numeric strings."""

from __future__ import annotations

from loanloom.functions.sql import string_literal_list, text_literal

# Strings that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept hexadecimal, `Infinity` and suffixes as in `1d`, so strings are
# validated against these patterns before casting.
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = text_literal(rf"^ *{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)? *\z")
_EXPONENT_PATTERN = text_literal(
    rf"^ *(?:{_MANTISSA_PATTERN}[eE][+-]?\d++|[+-]?\.0++) *\z"
)
_PLAIN_NUMBER_PATTERN = text_literal(r"^-?\d{1,18}+(?:\.\d*+)?\z")
_PLAIN_INTEGER_PATTERN = text_literal(r"^ *[+-]?\d++(?:\.0*+)? *\z")

_CSV_FIELD_PATTERN = text_literal(r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))')
_RAW_CSV_FIELD_PATTERN = text_literal(r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)')


def count_quotes(text: str) -> str:
    return f"""(octet_length({text}) - octet_length(replace({text}, '"', '')))"""


def split_csv_line(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields.

    Fields cannot contain newlines, so a line with quotes is first rewritten as newline-delimited.
    """
    newline_delimited = (
        rf"substr(regexp_replace(',' || {line}, {_CSV_FIELD_PATTERN}, '\n$1$2'), 2)"
    )
    unquoted = rf"""split(replace({newline_delimited}, '""', '"'), '\n')"""
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def split_csv_record(record: str) -> str:
    """Split a CSV record like `split_csv_line`, allowing newlines in quoted fields."""
    is_quoted = """length(raw) > 1 AND startswith(raw, '"') AND endswith(raw, '"')"""
    unquoted = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    raw_fields = f"regexp_extract_all(',' || {record}, {_RAW_CSV_FIELD_PATTERN})"
    return f"transform({raw_fields}, raw -> if({is_quoted}, {unquoted}, raw))"


def is_missing(cell: str) -> str:
    """Check whether a CSV cell is null, empty or a missing-value token."""
    return f"({cell} IS NULL OR {cell} IN ({string_literal_list(MISSING_TOKENS)}))"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. Overflow yields infinity."""
    return f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN double({text}) END"


def cast_cell(cell: str, sql_type: str) -> str:
    """Cast a CSV cell to its declared type, or null if it is missing, invalid or out of range."""
    if sql_type == "string":
        return f"if({is_missing(cell)}, NULL, {cell})"
    if sql_type == "double":
        is_finite = (
            f"{cell} RLIKE {_DECIMAL_PATTERN} AND abs(double({cell})) < double('inf')"
        )
        return f"CASE WHEN {cell} RLIKE {_PLAIN_NUMBER_PATTERN} OR {is_finite} THEN double({cell}) END"
    if sql_type.startswith("decimal"):
        return f"CASE WHEN {cell} RLIKE {_DECIMAL_PATTERN} THEN try_cast({cell} AS {sql_type}) END"
    return _parse_integer(cell, sql_type)


def _parse_integer(cell: str, sql_type: str) -> str:
    """Parse an integer without casting through double, which would lose precision on long keys."""
    rounded = f"try_cast({cell} AS DECIMAL(38, 0))"
    return f"""CASE
        WHEN {cell} RLIKE {_PLAIN_INTEGER_PATTERN}
            THEN try_cast(substring_index({cell}, '.', 1) AS {sql_type})
        WHEN {cell} RLIKE {_EXPONENT_PATTERN} AND {rounded} = double({cell})
            THEN try_cast({rounded} AS {sql_type})
        END"""
