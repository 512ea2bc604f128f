"""Data quality checks for loan tables and deliveries: schema, key integrity and history coverage.

Key checks union the key columns of all tables and count each value's rows per table. That needs
one shuffle of partial counts and no join, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.frames import (
    aggregate,
    build_aggregate_report,
    union_all,
    fill_missing_groups,
)
from loanloom.functions.parsing import is_missing, cast_cell
from loanloom.functions.sql import int_at, string_array, string_at
from loanloom.operators.rollups import ROLLUPS
from loanloom.sources.catalog import (
    APPLICANT_KEY,
    APPLICATIONS,
    IS_LABELLED,
    LABEL,
    LOAN_TABLES,
    Table,
)
from loanloom.sources.delivery import SOURCES, Delivery
from loanloom.sources.tables import TableLoader


def check_schema_conformance(delivery: Delivery) -> DataFrame:
    """Count the missing, uncastable and overlong values of every declared column in one scan."""
    declared = [(table, field) for table in LOAN_TABLES for field in table.fields]

    def build_layout_expr(table: Table) -> str:
        offset = declared.index((table, table.fields[0]))
        return f"""transform({string_array(table.columns)}, (name, number) -> struct(
            {offset} + number AS field_no, int(array_position(header, name)) - 1 AS place))"""

    layout_cases = " ".join(
        f"WHEN '{s.file_name}' THEN {build_layout_expr(s.table)}" for s in SOURCES
    )
    records = delivery.records(SOURCES, f"CASE file_name {layout_cases} END AS layout")
    cells = records.selectExpr("fields", "inline_outer(layout)").selectExpr(
        "field_no",
        "get(fields, place) AS cell",
        f"{string_at((field.sql_type for _, field in declared), 'field_no')} AS sql_type",
        f"{int_at((field.max_length for _, field in declared), 'field_no')} AS max_length",
    )
    cast_failure_cases = " ".join(
        f"WHEN '{sql_type}' THEN ({cast_cell('cell', sql_type)}) IS NULL"
        for sql_type in sorted({field.sql_type for _, field in declared})
    )
    count_exprs = {
        "n_rows": "count(*)",
        "n_missing": "count_if(is_missing)",
        "n_unfit": f"count_if(NOT is_missing AND CASE sql_type {cast_failure_cases} END)",
        "n_too_long": "count_if(NOT is_missing AND max_length < length(cell))",
    }
    field_counts = aggregate(
        cells.selectExpr("*", f"{is_missing('cell')} AS is_missing"),
        ["field_no"],
        count_exprs,
    )
    return fill_missing_groups(
        field_counts,
        [(i, table.name, field.name) for i, (table, field) in enumerate(declared)],
        "field_no int, table_name string, column_name string",
        list(count_exprs),
    ).drop("field_no")


def _count_rows_per_key(
    loader: TableLoader,
    key: str,
    tables: Sequence[Table],
    label_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key value, including null, with a count column named after each table."""
    unioned = union_all(
        loader(table).selectExpr(
            key, f"{i} AS table_no", *({LABEL} & set(table.columns))
        )
        for i, table in enumerate(tables)
    )
    count_exprs = {
        table.name: f"count_if(table_no = {i})" for i, table in enumerate(tables)
    }
    return aggregate(unioned, [key], {**count_exprs, **(label_exprs or {})})


def _sum_where(condition: str, value_expr: str) -> str:
    return f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)"


def check_key_integrity(loader: TableLoader) -> DataFrame:
    """Return one row per declared key, counting its nulls and its duplicate or orphaned values."""
    reports = []
    for parent in (table for table in LOAN_TABLES if table.primary_key):
        key = parent.primary_key
        children = [table for table in LOAN_TABLES if key in table.foreign_keys]
        checks = [(parent, "primary", f"{parent.name} > 1")] + [
            (child, "foreign", f"{child.name} > 0 AND {parent.name} = 0")
            for child in children
        ]
        rows = [
            {
                "table_name": f"'{table.name}'",
                "column_name": f"'{key}'",
                "key_kind": f"'{kind}'",
                "n_rows": f"coalesce(sum({table.name}), 0)",
                "n_null": _sum_where(f"{key} IS NULL", table.name),
                "n_bad_keys": f"count_if({key} IS NOT NULL AND {is_violation})",
                "n_bad_rows": _sum_where(
                    f"{key} IS NOT NULL AND {is_violation}", table.name
                ),
            }
            for table, kind, is_violation in checks
        ]
        reports.append(
            build_aggregate_report(
                _count_rows_per_key(loader, key, [parent, *children]), rows
            )
        )
    return union_all(reports)


def compute_history_coverage(loader: TableLoader) -> DataFrame:
    """Report counts and default rates of applications with and without rows per history table."""
    history_tables = [rollup.table for rollup in ROLLUPS]
    label_exprs = {
        "n_labelled": f"count_if({IS_LABELLED})",
        "n_defaults": f"count_if({LABEL} = 1)",
    }
    applicants = _count_rows_per_key(
        loader, APPLICANT_KEY, [APPLICATIONS, *history_tables], label_exprs
    )

    def build_row(table: str, has_history: bool) -> dict[str, str]:
        n_rows = f"if({APPLICANT_KEY} IS NULL, 0, {table})"
        in_group = f"({n_rows} > 0) = {has_history}"
        n_labelled = _sum_where(in_group, "n_labelled")
        return {
            "history_table": f"'{table}'",
            "has_history": str(has_history),
            "n_applications": _sum_where(in_group, APPLICATIONS.name),
            "n_history_rows": _sum_where(in_group, n_rows),
            "max_history_rows": f"coalesce(max({n_rows}) FILTER (WHERE {in_group}), 0)",
            "n_labelled": n_labelled,
            "default_rate": f"try_divide({_sum_where(in_group, 'n_defaults')}, {n_labelled})",
        }

    rows = [
        build_row(table.name, has_history)
        for table in history_tables
        for has_history in (True, False)
    ]
    return build_aggregate_report(applicants.filter(f"{APPLICATIONS.name} > 0"), rows)
