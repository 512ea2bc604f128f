"""Early-default labels for granted loans, derived from payments on their first instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.frames import aggregate
from loanloom.functions.missing import normalize_numeric_columns
from loanloom.sources.catalog import APPLICANT_KEY, LABEL, LOAN_KEY

N_EARLY_INSTALMENTS = 3
LATE_THRESHOLD_DAYS = 3


def label_early_defaults(
    payments: DataFrame,
    loans: DataFrame,
    n_instalments: int = N_EARLY_INSTALMENTS,
    late_threshold_days: int = LATE_THRESHOLD_DAYS,
) -> DataFrame:
    """Label each loan that has payments: 1 if one of its first instalments was late, 0 if none was.

    An instalment's delay is measured to its latest payment, or to today if it is unpaid. The
    label is null if no instalment is late but at least one is still missing or unpaid.
    """
    payment_delays = normalize_numeric_columns(
        payments.filter(f"{LOAN_KEY} IS NOT NULL")
    ).selectExpr(
        LOAN_KEY,
        "if(days_instalment IS NULL, NULL, num_instalment_number) AS number",
        "greatest(coalesce(days_entry_payment, 0) - days_instalment, 0D) AS delay",
        "days_entry_payment IS NULL AS is_unpaid",
    )
    delay_exprs = (
        f"max(delay) FILTER (WHERE number = {i + 1})" for i in range(n_instalments)
    )
    agg_exprs = {
        "delays": f"array_compact(array({', '.join(delay_exprs)}))",
        "n_unpaid": f"count_if(is_unpaid AND number BETWEEN 1 AND {n_instalments})",
    }
    loan_delays = aggregate(payment_delays, [LOAN_KEY], agg_exprs).join(
        loans.select(LOAN_KEY, APPLICANT_KEY), LOAN_KEY, "left"
    )
    return loan_delays.selectExpr(
        LOAN_KEY,
        APPLICANT_KEY,
        "size(delays) AS n_instalments",
        f"size(filter(delays, delay -> delay >= {late_threshold_days})) AS n_late",
        "array_max(delays) AS max_days_late",
        f"""CASE WHEN n_late > 0 THEN 1S
            WHEN n_instalments = {n_instalments} AND n_unpaid = 0 THEN 0S END AS {LABEL}""",
    )
