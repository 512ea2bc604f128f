"""History tables aggregated to one row per applicant.

Every aggregate is partially computed before the shuffle, so even a heavily skewed applicant key
produces only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.frames import aggregate
from loanloom.functions.derived import with_payment_behaviour, with_utilisation
from loanloom.functions.missing import normalize_numeric_columns
from loanloom.sources import catalog
from loanloom.sources.catalog import APPLICANT_KEY, CREDIT_KEY, Table


@dataclass(frozen=True)
class Rollup:
    """The features of one history table as SQL aggregates. All names start with `prefix`."""

    table: Table
    prefix: str
    features: Mapping[str, str]
    derive: Callable[[DataFrame], DataFrame] | None = None

    def of(self, history: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Aggregate a batch or streaming DataFrame to one row per applicant, dropping null keys.

        The semi-join with the applicants in `only` follows the aggregation, so raw rows are never
        shuffled by applicant. If `only` is small enough to broadcast, Spark filters at the scan.
        """
        df = normalize_numeric_columns(history.filter(f"{APPLICANT_KEY} IS NOT NULL"))
        rollup = aggregate(
            self.derive(df) if self.derive else df, [APPLICANT_KEY], self.features
        )
        return rollup if only is None else rollup.join(only, APPLICANT_KEY, "left_semi")


def _sum_or_zero(column: str) -> str:
    return f"coalesce(sum({column}), 0D)"


def _count_with_status(status: str) -> str:
    return f"count_if(name_contract_status = '{status}')"


_N_ACTIVE_CREDITS = "count_if(credit_active = 'Active')"
_PAID = _sum_or_zero("amt_payment")
_OWED = _sum_or_zero("amt_instalment")

BUREAU_ROLLUP = Rollup(
    catalog.BUREAU,
    "bureau_",
    {
        "bureau_count": "count(sk_id_bureau)",
        "bureau_active_count": _N_ACTIVE_CREDITS,
        "bureau_closed_count": "count_if(credit_active = 'Closed')",
        "bureau_days_credit_max": "max(days_credit)",
        "bureau_days_credit_mean": "avg(days_credit)",
        "bureau_days_enddate_max": "max(days_credit_enddate)",
        "bureau_days_overdue_max": "max(credit_day_overdue)",
        "bureau_amt_credit_sum": _sum_or_zero("amt_credit_sum"),
        "bureau_amt_credit_mean": "avg(amt_credit_sum)",
        "bureau_amt_debt_sum": _sum_or_zero("amt_credit_sum_debt"),
        "bureau_amt_overdue_max": "max(amt_credit_sum_overdue)",
        "bureau_active_ratio": f"try_divide({_N_ACTIVE_CREDITS}, count(sk_id_bureau))",
    },
)

PREVIOUS_ROLLUP = Rollup(
    catalog.PREVIOUS_APPLICATIONS,
    "prev_",
    {
        "prev_count": "count(sk_id_prev)",
        "prev_approved_count": _count_with_status("Approved"),
        "prev_refused_count": _count_with_status("Refused"),
        "prev_amt_credit_mean": "avg(amt_credit)",
        "prev_amt_credit_max": "max(amt_credit)",
        "prev_days_decision_max": "max(days_decision)",
        "prev_days_decision_mean": "avg(days_decision)",
        "prev_cnt_payment_mean": "avg(cnt_payment)",
        "prev_approval_rate": f"try_divide({_count_with_status('Approved')}, count(sk_id_prev))",
    },
)

INSTALLMENT_ROLLUP = Rollup(
    catalog.INSTALLMENTS_PAYMENTS,
    "inst_",
    {
        "inst_count": "count(num_instalment_number)",
        "inst_days_late_max": "max(days_late)",
        "inst_days_late_mean": "avg(days_late)",
        "inst_days_late_sum": _sum_or_zero("days_late"),
        "inst_payment_diff_mean": "avg(payment_diff)",
        "inst_payment_diff_min": "min(payment_diff)",
        "inst_amt_payment_sum": _PAID,
        "inst_amt_instalment_sum": _OWED,
        "inst_payment_ratio": f"try_divide({_PAID}, {_OWED} + 1e-9)",
    },
    with_payment_behaviour,
)

POS_CASH_ROLLUP = Rollup(
    catalog.POS_CASH_BALANCE,
    "pos_",
    {
        "pos_count": "count(months_balance)",
        "pos_months_balance_min": "min(months_balance)",
        "pos_sk_dpd_max": "max(sk_dpd)",
        "pos_sk_dpd_mean": "avg(sk_dpd)",
        "pos_sk_dpd_def_max": "max(sk_dpd_def)",
        "pos_completed_count": _count_with_status("Completed"),
        "pos_active_count": _count_with_status("Active"),
        "pos_completed_ratio": f"try_divide({_count_with_status('Completed')}, count(months_balance))",
    },
)

CARD_ROLLUP = Rollup(
    catalog.CREDIT_CARD_BALANCE,
    "cc_",
    {
        "cc_count": "count(months_balance)",
        "cc_utilisation_max": "max(utilisation)",
        "cc_utilisation_mean": "avg(utilisation)",
        "cc_amt_balance_max": "max(amt_balance)",
        "cc_amt_balance_mean": "avg(amt_balance)",
        "cc_amt_drawings_mean": "avg(amt_drawings_current)",
        "cc_sk_dpd_max": "max(sk_dpd)",
        "cc_sk_dpd_mean": "avg(sk_dpd)",
    },
    with_utilisation,
)

ROLLUPS = (
    BUREAU_ROLLUP,
    PREVIOUS_ROLLUP,
    INSTALLMENT_ROLLUP,
    POS_CASH_ROLLUP,
    CARD_ROLLUP,
)
HISTORY_FEATURES = tuple(name for rollup in ROLLUPS for name in rollup.features)

BUREAU_BALANCE_FEATURES = {
    "bb_credit_count": "count(*)",
    "bb_count": "sum(n_months)",
    "bb_months_balance_min": "min(first_month)",
    "bb_dpd_mean": "try_divide(sum(level_sum), sum(n_levels))",
    "bb_dpd_max": "max(worst_level)",
}


def aggregate_bureau_balance(balances: DataFrame, bureau: DataFrame) -> DataFrame:
    """Aggregate monthly arrears levels by credit, then by applicant.

    The monthly rows are aggregated before the join, so it receives one row per credit. Duplicate
    bureau records are removed, so each credit counts once per applicant.
    """
    level_expr = "if(status IN ('0', '1', '2', '3', '4', '5'), int(status), NULL)"
    credit_stats = aggregate(
        balances.selectExpr(CREDIT_KEY, "months_balance", f"{level_expr} AS level"),
        [CREDIT_KEY],
        {
            "n_months": "count(months_balance)",
            "first_month": "min(months_balance)",
            "n_levels": "count(level)",
            "level_sum": "sum(level)",
            "worst_level": "max(level)",
        },
    )
    credit_applicants = (
        bureau.filter(f"{APPLICANT_KEY} IS NOT NULL")
        .select(CREDIT_KEY, APPLICANT_KEY)
        .distinct()
    )
    return aggregate(
        credit_applicants.join(credit_stats, CREDIT_KEY),
        [APPLICANT_KEY],
        BUREAU_BALANCE_FEATURES,
    )
