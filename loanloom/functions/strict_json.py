"""Parse the top-level fields of JSON objects with stricter validation than `from_json`.

The built-in parser is wrapped with four workarounds, all of which run inside the JVM:

- Fields are read as strings, making 5 and "5" indistinguishable, so a marker space is inserted
  after every quote. It is ignored outside strings and prefixes every string value and field name.
- The parser stops after the first value. To detect trailing content, the object is wrapped in an
  array followed by a sentinel object, whose key has no marker and so cannot come from the input.
- The parser skips some errors within a field. These are detected via its corrupt-record column.
- Field names must match case-insensitively. The few records with non-lowercase names are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from loanloom.functions.parsing import parse_double
from loanloom.functions.sql import quoted, text_literal

# True unless the input parsed into `parsed` is exactly one valid JSON object.
IS_MALFORMED = """parsed.corrupt IS NOT NULL
    OR get(parsed.objects, 0) IS NULL OR get(parsed.objects, 1).closed IS NULL"""

# Escaped backslashes and quotes become Unicode escapes first, so only delimiting quotes are marked.
_REPLACEMENTS = (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" '))

# Matches when every string is either plain lowercase or not a key (not followed by a colon).
_PLAIN_FIELD_NAMES_PATTERN = text_literal(
    r'^(?:[^"]*+" ?+(?:[a-z_0-9]*+"|[^"]*+"(?!\s*+:)))*+[^"]*+\z'
)

# Lift the parser's default limits on nesting depth, number length and string length.
NO_SIZE_LIMITS = ", ".join(
    f"'{option}', '{2**31 - 1}'"
    for option in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)

_JSON_OPTIONS = f"""map(
    {NO_SIZE_LIMITS},
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""


def with_parsed_json(
    df: DataFrame, json_column: str, field_names: Iterable[str]
) -> DataFrame:
    """Parse the named fields into a `parsed` column, keeping the last value for duplicate keys."""
    marked_json = json_column
    for old, new in _REPLACEMENTS:
        marked_json = (
            f"replace({marked_json}, {text_literal(old)}, {text_literal(new)})"
        )
    map_expr = f"if(marked RLIKE {_PLAIN_FIELD_NAMES_PATTERN}, NULL, {_parse_json('marked', 'map<string, string>')})"
    members_expr = """transform(
        map_entries(parsed.objects[0]), it -> btrim(to_json(map(lower(it.key), it.value)), '{}'))"""
    normalized_json = (
        f"if({IS_MALFORMED}, marked, '{{' || array_join({members_expr}, ',') || '}}')"
    )
    fields_ddl = ", ".join(
        f"{_marked_field_name(name)}: string" for name in field_names
    )
    struct_expr = _parse_json(normalized_json, f"struct<closed: string, {fields_ddl}>")
    return (
        df.selectExpr("*", f"{marked_json} AS marked")
        .selectExpr("*", f"{map_expr} AS parsed")
        .selectExpr(*df.columns, f"{struct_expr} AS parsed")
    )


def is_field_present(name: str) -> str:
    """Check whether the field is present and non-null."""
    return f"{_get_raw_field(name)} IS NOT NULL"


def as_text(name: str) -> str:
    """Extract the field's value if it is a JSON string, otherwise null."""
    return f"if(startswith({_get_raw_field(name)}, ' '), substr({_get_raw_field(name)}, 2), NULL)"


def as_number(name: str) -> str:
    """Extract the field as a double if it is a number, boolean or decimal string, otherwise null.

    Numbers that overflow a double become infinite, whether quoted or not. The parser renders an
    unquoted overflow as "Infinity" or "-Infinity"; the marker space keeps real strings distinct.
    """
    raw_value = _get_raw_field(name)
    return f"""CASE {raw_value} WHEN 'true' THEN 1D WHEN 'false' THEN 0D
        WHEN '"Infinity"' THEN double('inf') WHEN '"-Infinity"' THEN double('-inf')
        ELSE {parse_double(raw_value)} END"""


def _parse_json(marked_json: str, object_type: str) -> str:
    wrapped_json = f"""'{{"objects":[' || {marked_json} || ',{{"closed":""}}]}}'"""
    schema = text_literal(f"objects array<{object_type}>, corrupt string")
    return f"from_json({wrapped_json}, {schema}, {_JSON_OPTIONS})"


def _marked_field_name(name: str) -> str:
    return quoted(" " + name)


def _get_raw_field(name: str) -> str:
    return f"get(parsed.objects, 0).{_marked_field_name(name)}"
