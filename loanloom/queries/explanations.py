"""Local and global SHAP explanations of the current run's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.run import ModelRun
from loanloom.operators import explanations
from loanloom.operators.matrix import build_application_features
from loanloom.operators.sampled_importance import estimate_feature_importance
from loanloom.plans import scoring
from loanloom.sources.catalog import APPLICANT_KEY
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.tables import make_table_loader


def _load_features_and_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelRun]:
    return (
        build_application_features(make_table_loader(spark, data_dir)),
        ModelRegistry(spark, data_dir).load(),
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's exact SHAP values, in log-odds, for the features the trees use."""
    return explanations.shap_values(
        *_load_features_and_run(spark, data_dir), [APPLICANT_KEY]
    )


def local_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's top ten score drivers with their model input values."""
    explained_df = explanations.score_with_reasons(
        *_load_features_and_run(spark, data_dir), [APPLICANT_KEY]
    )
    ranked_df = explained_df.selectExpr(
        APPLICANT_KEY, "posexplode(reasons) AS (place, reason)"
    )
    return ranked_df.selectExpr(APPLICANT_KEY, "place + 1 AS driver_rank", "reason.*")


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features on the test split."""
    return scoring.build_importance_report(
        make_table_loader(spark, data_dir), ModelRegistry(spark, data_dir)
    )


def importance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance per data source, to assess which sources are worth keeping."""
    return explanations.importance_by_source(*_load_features_and_run(spark, data_dir))


def approx_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's importance over the whole portfolio using adaptive sampling."""
    return estimate_feature_importance(
        make_table_loader(spark, data_dir), ModelRegistry(spark, data_dir).load()
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each feature's SHAP value varies with the feature's value."""
    return explanations.shap_dependence(*_load_features_and_run(spark, data_dir))


def top_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants' top risk-increasing reasons per risk band."""
    explained_df = explanations.score_with_reasons(
        *_load_features_and_run(spark, data_dir), []
    )
    return explanations.reason_counts(explained_df)
