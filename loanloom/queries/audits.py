"""Data quality and target leakage audits for training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import quality
from loanloom.operators.leakage import (
    label_correlations,
    leakage_findings,
    leakage_flags,
)
from loanloom.operators.matrix import feature_matrix
from loanloom.sources.tables import make_table_loader


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three primary and nine foreign keys for nulls, duplicates and orphans."""
    return quality.check_key_integrity(make_table_loader(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history table's applicant coverage, skew and uncovered-applicant default rate."""
    return quality.compute_history_coverage(make_table_loader(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature matrix's numeric columns by their correlation with the target."""
    correlations = label_correlations(
        feature_matrix(make_table_loader(spark, data_dir))
    )
    return correlations.filter("abs_corr IS NOT NULL")


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feature matrix for target leakage, as history may extend past loan origination."""
    correlations = label_correlations(
        feature_matrix(make_table_loader(spark, data_dir))
    )
    return leakage_findings(leakage_flags(correlations))
