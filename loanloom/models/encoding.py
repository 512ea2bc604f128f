"""Encoding of raw columns as numeric model features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from loanloom.functions.sql import double_literal, quoted, string_literal_list

NUMERIC, BINARY, INDICATOR = "num", "bin", "cat"


@dataclass(frozen=True)
class Feature:
    """A model input. Missing values are imputed with `fill_value`; others are encoded by `kind`.

    `NUMERIC` passes the value through, `BINARY` uses its index in `levels` (-1 if unseen), and
    `INDICATOR` is 1 if the value is in `levels` and 0 otherwise. High-cardinality features store
    their levels as (`level`, `code`) rows in the Parquet table at `level_table` instead.
    """

    name: str
    kind: str
    input_column: str
    fill_value: float
    levels: tuple[str, ...] = ()
    level_table: str | None = None

    def sql(self, source: str, code_column: str = "NULL") -> str:
        """Build the SQL that encodes the expression `source`. The result is never null.

        With a level table, `code_column` must be the column produced by joining it on `source`.
        """
        fill = double_literal(self.fill_value)
        if self.kind == NUMERIC:
            return f"coalesce(double({source}), {fill})"
        if not self.levels:
            unseen_code = -1 if self.kind == BINARY else 0
            return f"if({source} IS NULL, {fill}, coalesce(double({code_column}), {unseen_code}D))"
        levels = string_literal_list(self.levels)
        if self.kind == BINARY:
            code = f"array_position(array({levels}), string({source})) - 1"
        else:
            code = f"string({source}) IN ({levels})"
        return f"coalesce(double({code}), {fill})"

    def source_in(self, columns: Collection[str]) -> str:
        """Return the quoted input column, or SQL `NULL` if it is not in `columns`."""
        return quoted(self.input_column) if self.input_column in columns else "NULL"


# A feature's index in the sequence is its `feature_no`.
Encoding = Sequence[Feature]
