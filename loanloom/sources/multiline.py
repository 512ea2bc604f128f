"""Read CSV files with multiline quoted fields without assigning a whole file to one task.

A line break ends a record if and only if an even number of quotes precede it in the file. Files
are therefore scanned as splittable text, and cumulative quote counts group lines into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import aggregate, with_columns_evaluated_once
from loanloom.functions.parsing import count_quotes, split_csv_record, cast_cell
from loanloom.functions.sql import quoted, text_literal
from loanloom.operators.joins import lookup_join
from loanloom.sources.catalog import Table
from loanloom.sources.delivery import ANY_FILE, file_lines
from loanloom.sources.tables import scratch_table

UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"

_BLOCK_KEYS = ["source_file", "block_start"]


def read_multiline_csv(
    spark: SparkSession, paths: str | list[str], table: Table
) -> tuple[DataFrame, DataFrame]:
    """Read all files under `paths`, returning typed records and rejected records with a `reason`.

    Fields are mapped to columns and cast as in a CSV delivery. A record with an unclosed quote at
    end of file may be very large, so only its first line and `n_lines` are reported.
    """
    records = scratch_table(
        _assemble_records(file_lines(spark, paths, lineSep="\n")([ANY_FILE])), "records"
    )
    headers = records.filter("record_no = 0 AND is_closed").selectExpr(
        "source_file", f"{split_csv_record('lower(record_text)')} AS header"
    )
    data_records = records.filter(
        "record_text != '' AND (record_no > 0 OR NOT is_closed)"
    )
    with_headers = lookup_join(data_records, headers, ["source_file"])
    validated = with_columns_evaluated_once(
        with_headers, {"fields": split_csv_record("record_text")}
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT is_closed THEN '{UNCLOSED_QUOTE}'
            WHEN size(fields) > size(header) THEN '{TOO_MANY_FIELDS}' END AS reason""",
    )
    raw_values = validated.filter("reason IS NULL").selectExpr(
        *(
            f"get(fields, int(array_position(header, {text_literal(name.lower())})) - 1) AS _{i}"
            for i, name in enumerate(table.columns)
        )
    )
    cast_exprs = (
        f"{cast_cell(f'_{i}', field.sql_type)} AS {quoted(field.name)}"
        for i, field in enumerate(table.fields)
    )
    validation_results = validated.select(
        "source_file", "record_text", "n_lines", "reason"
    )
    return raw_values.selectExpr(*cast_exprs), validation_results.filter(
        "reason IS NOT NULL"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records, numbered from 0 within each file."""
    numbered_lines = _with_record_numbers(lines)
    record_keys = ["source_file", "record_no"]
    order_by = "block_start, line_order"
    sorted_lines_expr = (
        f"sort_array(collect_list(struct({order_by}, line_text))).line_text"
    )
    closed_records = aggregate(
        numbered_lines.filter("record_no < n_closed"),
        record_keys,
        {
            "record_text": rf"array_join({sorted_lines_expr}, '\n')",
            "n_lines": "count(*)",
        },
    )
    unclosed_records = aggregate(
        numbered_lines.filter("record_no = n_closed"),
        record_keys,
        {"record_text": f"min_by(line_text, ({order_by}))", "n_lines": "count(*)"},
    )
    strip_cr_expr = r"""if(endswith(record_text, '\r'),
        left(record_text, length(record_text) - 1), record_text) AS record_text"""
    return closed_records.selectExpr(
        *record_keys, strip_cr_expr, "n_lines", "true AS is_closed"
    ).union(unclosed_records.selectExpr("*", "false"))


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's `record_no` and `n_closed`, the number of complete records in its file.

    Whether a block starts inside a quoted field depends on the preceding blocks. Record ends are
    counted per block for both cases, then the preceding blocks' quote parity selects the count.
    """
    running_window = f"""OVER (
        PARTITION BY {", ".join(_BLOCK_KEYS)} ORDER BY line_order ROWS UNBOUNDED PRECEDING)"""
    with_parity = lines.selectExpr(
        "*", f"sum({count_quotes('line_text')}) {running_window} % 2 AS parity"
    )
    preceding_ends_sql = ", ".join(
        f"count_if(parity = {in_quotes}) {running_window} - int(parity = {in_quotes})"
        for in_quotes in (0, 1)
    )
    with_end_counts = scratch_table(
        with_parity.selectExpr("*", f"array({preceding_ends_sql}) AS ends"), "lines"
    )

    agg_exprs = {
        "parity": "max_by(parity, line_order)",
        "ends": "array(count_if(parity = 0), count_if(parity = 1))",
    }
    file_window = "OVER (PARTITION BY source_file ORDER BY block_start)"
    block_states = aggregate(with_end_counts, _BLOCK_KEYS, agg_exprs).selectExpr(
        "*", f"int((sum(parity) {file_window} - parity) % 2) AS inside"
    )
    block_offsets = block_states.selectExpr(
        *_BLOCK_KEYS,
        "inside",
        f"sum(ends[inside]) {file_window} - ends[inside] AS first_record",
        "sum(ends[inside]) OVER (PARTITION BY source_file) AS n_closed",
    )
    with_offsets = lookup_join(with_end_counts, block_offsets, _BLOCK_KEYS)
    return with_offsets.selectExpr("*", "first_record + ends[inside] AS record_no")
