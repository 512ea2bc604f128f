"""Row-level derived features.

Inputs must be normalized with `normalize_numeric_columns`. Null inputs or zero divisors yield null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")


class Formula(NamedTuple):
    """An SQL template whose positional placeholders take the input columns, cast to double."""

    template: str
    inputs: tuple[str, ...]

    def sql(self) -> str:
        return self.template.format(*(f"double({name})" for name in self.inputs))


def _ratio(numerator: str, denominator: str) -> Formula:
    return Formula("try_divide({0}, {1} + 1)", (numerator, denominator))


# The sample variance is half the mean squared pairwise difference. If a score is missing, the
# three-score term is null and only one pairwise difference remains.
_SAMPLE_STDDEV_SQL = """coalesce(
    sqrt((pow({0} - {1}, 2) + pow({0} - {2}, 2) + pow({1} - {2}, 2)) / 6),
    abs(coalesce({0} - {1}, {0} - {2}, {1} - {2})) / sqrt(2))"""

SCORE_INTERACTIONS = {
    "ext_source_prod23": Formula("{0} * {1}", EXTERNAL_SCORE_COLUMNS[1:]),
    "ext_source_prod123": Formula("{0} * {1} * {2}", EXTERNAL_SCORE_COLUMNS),
    "ext_source_mean": Formula("({0} + {1} + {2}) / 3", EXTERNAL_SCORE_COLUMNS),
    "ext_source_std": Formula(_SAMPLE_STDDEV_SQL, EXTERNAL_SCORE_COLUMNS),
}

AFFORDABILITY_RATIOS = {
    "credit_income_ratio": _ratio("amt_credit", "amt_income_total"),
    "annuity_income_ratio": _ratio("amt_annuity", "amt_income_total"),
    "credit_term": _ratio("amt_annuity", "amt_credit"),
    "goods_credit_ratio": _ratio("amt_goods_price", "amt_credit"),
    "employed_to_age_ratio": _ratio("days_employed", "days_birth"),
}

DOMAIN_FEATURES = SCORE_INTERACTIONS | AFFORDABILITY_RATIOS


def with_domain_features(applications: DataFrame) -> DataFrame:
    """Add each score interaction and affordability ratio whose input columns exist."""
    available_columns = {name.lower() for name in applications.columns}
    return applications.withColumns(
        {
            name: F.expr(formula.sql())
            for name, formula in DOMAIN_FEATURES.items()
            if available_columns.issuperset(formula.inputs)
        }
    )


def with_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Add `payment_diff` (negative if underpaid) and `days_late` (null, not 0, if unpaid)."""
    delay_expr = "days_entry_payment - days_instalment"
    return payments.selectExpr(
        "*",
        "amt_payment - amt_instalment AS payment_diff",
        f"if({delay_expr} < 0, 0D, {delay_expr}) AS days_late",
    )


def with_utilisation(card_months: DataFrame) -> DataFrame:
    """Add `utilisation`, the uncapped ratio of balance to credit limit."""
    return card_months.selectExpr(
        "*", "try_divide(amt_balance, amt_credit_limit_actual + 1e-9) AS utilisation"
    )
