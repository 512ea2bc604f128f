"""Score the loan portfolio with saved models and evaluate their performance and fairness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_df, union_all
from loanloom.functions.risk import margin_to_probability
from loanloom.operators import fairness, metrics, model_reports
from loanloom.operators.matrix import build_application_features, feature_matrix
from loanloom.operators.scoring import score
from loanloom.operators.split import build_split_features
from loanloom.plans.scoring import score_portfolio
from loanloom.sources.catalog import LABEL
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.storage import create_scratch_folder
from loanloom.sources.tables import make_table_loader

_MIGRATION_SCHEMA = """old_band string, new_band string, n_applications bigint, mean_change double,
    n_labelled bigint, default_rate double"""


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each application's margin, default probability and risk band with the current run."""
    load_table = make_table_loader(spark, data_dir)
    registry = ModelRegistry(spark, data_dir)
    return score_portfolio(load_table, registry, create_scratch_folder(spark, "scores"))


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved run's exact ROC-AUC, Gini and average precision on validation and test."""
    run_groups = ModelRegistry(spark, data_dir).load_in_groups()
    holdout_df = build_split_features(
        make_table_loader(spark, data_dir), model_reports.HELD_OUT
    )
    return union_all(
        model_reports.evaluate_runs(holdout_df, runs) for runs in run_groups
    )


def approx_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC (+/-0.002) and average precision (+/-0.01) on labelled rows."""
    run_groups = ModelRegistry(spark, data_dir).load_in_groups()
    features = feature_matrix(make_table_loader(spark, data_dir))
    return union_all(model_reports.estimate_runs(features, runs) for runs in run_groups)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test split metrics at every score cutoff, for choosing decision thresholds."""
    run = ModelRegistry(spark, data_dir).load()
    scored_df = score(
        build_split_features(make_table_loader(spark, data_dir), ["test"]), run, [LABEL]
    )
    curve = metrics.threshold_curve(scored_df, "margin").withColumnRenamed(
        "margin", "cutoff"
    )
    return curve.withColumn("cutoff", margin_to_probability("cutoff"))


def risk_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portfolio by risk band, with predicted and observed default rates."""
    run = ModelRegistry(spark, data_dir).load()
    features = build_application_features(make_table_loader(spark, data_dir))
    return model_reports.band_report(score(features, run, [LABEL, "amt_credit"]))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC per customer segment to find where the model underperforms."""
    run = ModelRegistry(spark, data_dir).load()
    return model_reports.segment_performance(
        feature_matrix(make_table_loader(spark, data_dir)), run
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk band migration from the previous to the current run; empty unless both exist."""
    registry = ModelRegistry(spark, data_dir)
    runs = registry.load_all(registry.deployments()[-2:])
    if len(runs) < 2:
        return create_small_df(spark, [], _MIGRATION_SCHEMA)
    return model_reports.band_migration(
        build_application_features(make_table_loader(spark, data_dir)), *runs
    )


def missing_input_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model degradation when external scores, history or both are missing."""
    run = ModelRegistry(spark, data_dir).load()
    return model_reports.missing_input_impact(
        feature_matrix(make_table_loader(spark, data_dir)), run
    )


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the HIGH band's true and false positive rates for each gender and age group."""
    run = ModelRegistry(spark, data_dir).load()
    return fairness.compute_group_fairness(
        feature_matrix(make_table_loader(spark, data_dir)), run
    )


def gender_flip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's counterfactual score and risk band with only gender changed."""
    run = ModelRegistry(spark, data_dir).load()
    return fairness.score_gender_counterfactual(
        build_application_features(make_table_loader(spark, data_dir)), run
    )


def similar_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score to that of the most financially similar applicant of the other gender."""
    run = ModelRegistry(spark, data_dir).load()
    return fairness.compute_similar_profile_gaps(
        build_application_features(make_table_loader(spark, data_dir)), run
    )
