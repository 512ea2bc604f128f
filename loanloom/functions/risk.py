"""Convert model log-odds into probabilities, risk bands and reasons for credit officers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.sql import double_literal

BAND_NAMES = ("LOW", "MEDIUM", "HIGH")


@dataclass(frozen=True)
class RiskBands:
    """Lower probability thresholds of the risk bands, configured independently of the model."""

    medium_from: float = 0.05
    high_from: float = 0.15

    def __post_init__(self) -> None:
        if not 0 <= self.medium_from <= self.high_from <= 1:
            raise ValueError(f"band limits must ascend within 0 and 1: {self}")

    def of(self, probability: str) -> Column:
        """Map a probability column to its risk band, preserving nulls."""
        return F.expr(f"""CASE
                WHEN {probability} < {double_literal(self.medium_from)} THEN 'LOW'
                WHEN {probability} < {double_literal(self.high_from)} THEN 'MEDIUM'
                WHEN {probability} IS NOT NULL THEN 'HIGH'
            END""")


DEFAULT_BANDS = RiskBands()


def margin_to_probability(margin: str) -> Column:
    """Convert a log-odds SQL expression to a probability using the sigmoid function."""
    return F.expr(f"1 / (1 + exp(-({margin})))")


def shap_direction(shap_value: Column) -> Column:
    """Label a SHAP value as increasing or decreasing risk. Zero is labelled as decreasing."""
    return F.when(shap_value > 0, "INCREASES_RISK").otherwise("DECREASES_RISK")


def format_feature_label(feature_name: str) -> Column:
    """Strip the type prefix from a feature name and replace underscores with spaces."""
    return F.translate(F.regexp_replace(feature_name, "^(num|cat|bin)__", ""), "_", " ")


def format_signed_number(value: str) -> Column:
    """Format a number with an explicit sign and three decimal places, such as +0.125 or -0.040."""
    return F.expr(
        f"concat(if({value} < 0, '-', '+'), CAST(abs({value}) AS DECIMAL(38, 3)))"
    )
