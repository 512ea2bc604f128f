"""Scoring and monitoring queries over the score request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import union_all
from loanloom.models.encoding import Encoding
from loanloom.operators import drift, responses, serving
from loanloom.operators.matrix import filter_labelled
from loanloom.plans import scoring
from loanloom.sources.catalog import APPLICATIONS, SCORE_REQUESTS
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.requests import (
    CALLER_ID,
    parse_and_validate_requests,
    filter_valid_requests,
)
from loanloom.sources.storage import create_scratch_folder
from loanloom.sources.tables import read_repartitioned, read_table


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, SCORE_REQUESTS, "request_id")


def _read_distinct_valid_requests(
    spark: SparkSession, data_dir: str, features: Encoding = ()
) -> DataFrame:
    deduplicated = _read_request_log(spark, data_dir).dropDuplicates(["request_id"])
    return filter_valid_requests(parse_and_validate_requests(deduplicated, features))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged requests as valid or rejected and list the fields that failed validation."""
    valid, rejected = scoring.validate_requests(
        _read_request_log(spark, data_dir), create_scratch_folder(spark, "requests")
    )
    outcomes = union_all(
        [valid.selectExpr("request_id", CALLER_ID, "'valid' AS outcome"), rejected]
    )
    return outcomes.select("request_id", "outcome", "failed_fields", CALLER_ID)


def align_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each valid request with the current run's model inputs and flag imputed values."""
    encoding = ModelRegistry(spark, data_dir).load_encoding()
    return responses.align_model_inputs(
        _read_distinct_valid_requests(spark, data_dir, encoding), encoding
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request and return its probability, risk band and top ten reasons."""
    scored = scoring.write_responses(
        _read_request_log(spark, data_dir),
        ModelRegistry(spark, data_dir),
        create_scratch_folder(spark, "responses"),
    )
    return responses.explode_response_reasons(scored)


def driver_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's reasons with display labels and signed values for charting."""
    run = ModelRegistry(spark, data_dir).load()
    valid = _read_distinct_valid_requests(spark, data_dir, run.used_inputs)
    return responses.build_reason_chart_data(responses.explain_requests(valid, run))


def out_of_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values outside the labelled data's range, which make scores unreliable."""
    baseline = filter_labelled(read_table(spark, data_dir, APPLICATIONS))
    return drift.find_out_of_range_values(
        _read_distinct_valid_requests(spark, data_dir), baseline
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift of each numeric request field against the labelled data."""
    baseline = filter_labelled(read_table(spark, data_dir, APPLICATIONS))
    return drift.compute_input_drift(
        _read_distinct_valid_requests(spark, data_dir), baseline
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift of request scores as a retraining signal."""
    run = ModelRegistry(spark, data_dir).load()
    valid = _read_distinct_valid_requests(spark, data_dir, run.used_inputs)
    return drift.compute_score_drift(responses.score_requests(valid, run, ["sent_at"]))


def served_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly ranking performance of served scores against observed outcomes."""
    registry = ModelRegistry(spark, data_dir)
    run_groups = (
        runs[::-1] for runs in registry.load_in_groups(registry.deployments()[::-1])
    )
    served_scores = serving.reconstruct_served_scores(
        _read_request_log(spark, data_dir), run_groups
    )
    return serving.compute_weekly_performance(
        served_scores, read_table(spark, data_dir, APPLICATIONS)
    )
