"""Feature engineering queries, from row-level features to the full feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import unpivot_table
from loanloom.functions.derived import (
    DOMAIN_FEATURES,
    with_domain_features,
    with_payment_behaviour,
    with_utilisation,
)
from loanloom.functions.missing import normalize_numeric_columns
from loanloom.operators import rollups
from loanloom.operators.labels import label_early_defaults
from loanloom.plans.features import write_feature_matrix
from loanloom.sources import catalog
from loanloom.sources.catalog import APPLICANT_KEY, LOAN_KEY
from loanloom.sources.storage import create_scratch_folder
from loanloom.sources.tables import read_table, make_table_loader


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the underpayment or overpayment and days late for each instalment payment."""
    payments = normalize_numeric_columns(
        read_table(spark, data_dir, catalog.INSTALLMENTS_PAYMENTS)
    )
    return with_payment_behaviour(payments).select(
        LOAN_KEY, APPLICANT_KEY, "num_instalment_number", "payment_diff", "days_late"
    )


def card_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit utilisation ratio for each card and month."""
    balances = normalize_numeric_columns(
        read_table(spark, data_dir, catalog.CREDIT_CARD_BALANCE)
    )
    return with_utilisation(balances).select(
        LOAN_KEY, APPLICANT_KEY, "months_balance", "utilisation"
    )


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute external score interactions and affordability ratios for each application."""
    applications = normalize_numeric_columns(
        read_table(spark, data_dir, catalog.APPLICATIONS)
    )
    return with_domain_features(applications).select(APPLICANT_KEY, *DOMAIN_FEATURES)


def early_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each granted loan by whether it was three days late in its first three instalments."""
    load_table = make_table_loader(spark, data_dir)
    return label_early_defaults(
        load_table(catalog.INSTALLMENTS_PAYMENTS),
        load_table(catalog.PREVIOUS_APPLICATIONS),
    )


def _compute_rollup(
    spark: SparkSession, data_dir: str, rollup: rollups.Rollup
) -> DataFrame:
    return rollup.of(read_table(spark, data_dir, rollup.table))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits at other lenders into 12 features per applicant."""
    return _compute_rollup(spark, data_dir, rollups.BUREAU_ROLLUP)


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications into 9 features per applicant."""
    return _compute_rollup(spark, data_dir, rollups.PREVIOUS_ROLLUP)


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayment behaviour into 9 features per applicant."""
    return _compute_rollup(spark, data_dir, rollups.INSTALLMENT_ROLLUP)


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point-of-sale and cash loans into 8 features per applicant."""
    return _compute_rollup(spark, data_dir, rollups.POS_CASH_ROLLUP)


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card usage into 8 features per applicant."""
    return _compute_rollup(spark, data_dir, rollups.CARD_ROLLUP)


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly arrears at other lenders into 5 features per applicant."""
    load_table = make_table_loader(spark, data_dir)
    return rollups.aggregate_bureau_balance(
        load_table(catalog.BUREAU_BALANCE), load_table(catalog.BUREAU)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix and return it unpivoted to one row per application and column."""
    matrix = write_feature_matrix(
        make_table_loader(spark, data_dir), create_scratch_folder(spark, "features")
    )
    return unpivot_table(matrix, [APPLICANT_KEY])
