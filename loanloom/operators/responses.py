"""Responses to scoring requests, nested for callers and flattened for reports.

Requests must already be validated against the features that the model needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.missing import replace_sentinel
from loanloom.functions.risk import (
    DEFAULT_BANDS,
    RiskBands,
    shap_direction,
    format_feature_label,
    format_signed_number,
)
from loanloom.models.encoding import Encoding
from loanloom.models.run import ModelRun
from loanloom.operators.explanations import N_REASONS, score_with_reasons
from loanloom.operators.preprocessing import encode, unpivot_encoded
from loanloom.operators.scoring import score
from loanloom.sources.requests import CALLER_ID, build_request_features

DECIMAL_PLACES = 6
RUN_LABEL_LENGTH = 8

RESPONSE_SCHEMA = """request_id bigint, application_id string, default_probability double,
    risk_band string, model_run_id string, shap_explanation struct<
        top_drivers: array<struct<feature: string, shap_value: double, direction: string>>>"""


def score_requests(
    valid_requests: DataFrame,
    run: ModelRun,
    keep: Sequence[str],
    bands: RiskBands = DEFAULT_BANDS,
) -> DataFrame:
    """Score validated requests using only their payloads."""
    return score(build_request_features(valid_requests, keep), run, keep, bands)


def explain_requests(
    valid_requests: DataFrame,
    run: ModelRun,
    n_reasons: int = N_REASONS,
    bands: RiskBands = DEFAULT_BANDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score validated requests and add the top `reasons` for each, without rounding."""
    keep = ["request_id", CALLER_ID, *keep]
    features = build_request_features(valid_requests, keep)
    return score_with_reasons(features, run, keep, n_reasons, bands)


def format_responses(explained: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one rounded response per request. Risk band and directions use the unrounded values."""

    def format_reason(reason: Column) -> Column:
        return F.struct(
            reason["feature_name"].alias("feature"),
            F.round(reason["shap_value"], DECIMAL_PLACES).alias("shap_value"),
            shap_direction(reason["shap_value"]).alias("direction"),
        )

    return explained.select(
        "request_id",
        CALLER_ID,
        F.round("default_probability", DECIMAL_PLACES).alias("default_probability"),
        "risk_band",
        "model_run_id",
        F.struct(F.transform("reasons", format_reason).alias("top_drivers")).alias(
            "shap_explanation"
        ),
        *keep,
    )


def explode_response_reasons(responses: DataFrame) -> DataFrame:
    """Explode responses to one row per ranked reason."""
    explode_expr = "posexplode(shap_explanation.top_drivers) AS (place, reason)"
    return responses.selectExpr("*", explode_expr).selectExpr(
        "request_id",
        "place + 1 AS driver_rank",
        CALLER_ID,
        "default_probability",
        "risk_band",
        "model_run_id",
        "reason.feature AS feature_name",
        "reason.shap_value",
        "reason.direction",
    )


def build_reason_chart_data(explained: DataFrame) -> DataFrame:
    """Return each request's reasons as labelled chart bars, numbered by ascending SHAP value."""
    bars_expr = (
        "transform(reasons, (it, rank) -> struct(it.shap_value, rank, it.feature_name))"
    )
    requests = explained.selectExpr(
        "request_id",
        "round(default_probability * 100, 1) AS probability_percent",
        "risk_band",
        f"left(model_run_id, {RUN_LABEL_LENGTH}) AS run_label",
        f"sort_array({bars_expr}) AS bars",
    )
    return requests.selectExpr("*", "posexplode_outer(bars) AS (place, bar)").select(
        "request_id",
        F.expr("place + 1 AS bar_no"),
        format_feature_label("bar.feature_name").alias("driver_label"),
        format_signed_number("bar.shap_value").alias("value_text"),
        "probability_percent",
        "risk_band",
        "run_label",
    )


def align_model_inputs(valid_requests: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each request's encoded model inputs in long format, flagging the imputed values."""
    features = build_request_features(valid_requests, ["request_id"])
    available_cols = set(replace_sentinel(features).columns)
    null_checks = ", ".join(
        f"{feature.source_in(available_cols)} IS NULL" for feature in encoding
    )
    encoded = encode(
        features, encoding, ["request_id", f"array({null_checks}) AS gaps"]
    )
    return unpivot_encoded(encoded, encoding).selectExpr(
        "* EXCEPT (gaps)", "gaps[feature_no] AS was_missing"
    )
