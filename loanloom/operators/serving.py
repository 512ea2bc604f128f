"""Point-in-time scoring of requests and performance monitoring of the served scores."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.frames import aggregate, get_latest_per_key, union_all
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands, margin_to_probability
from loanloom.functions.sql import string_array
from loanloom.models.run import ModelRun
from loanloom.operators.matrix import filter_labelled
from loanloom.operators.metrics import ranking_metrics
from loanloom.operators.scoring import predict_routed_margins
from loanloom.sources.catalog import APPLICANT_KEY, LABEL
from loanloom.sources.requests import (
    parse_and_validate_requests,
    build_request_features,
    filter_valid_requests,
)
from loanloom.sources.storage import checkpoint_frame


def score_as_of_arrival(
    valid: DataFrame,
    runs: Sequence[ModelRun],
    bands: RiskBands = DEFAULT_BANDS,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Score each request with the latest of `runs` that had started when it was received."""
    started_flags = [f"int({_received_since_run_start(run)})" for run in runs]
    routed_df = valid.selectExpr("*", f"{' + '.join(['-1', *started_flags])} AS run_no")
    features = build_request_features(routed_df, [*keep, "run_no"])
    margins = predict_routed_margins(features, runs, "run_no", [*keep, "run_no"])
    return margins.select(
        *keep,
        F.expr("if(run_no < 0, 'no_model', 'scored') AS outcome"),
        F.expr(
            f"get({string_array(run.run_id for run in runs)}, run_no) AS model_run_id"
        ),
        margin_to_probability("margin").alias("default_probability"),
    ).withColumn("risk_band", bands.of("default_probability"))


def reconstruct_served_scores(
    requests: DataFrame, deployments: Iterable[Sequence[ModelRun]]
) -> DataFrame:
    """Recompute the score served for each valid request, deduplicated by `request_id`.

    `deployments` must yield groups of runs newest first, with the runs in each group oldest first.
    Requests received before the first run started are excluded.
    """
    remaining_df = requests.dropDuplicates(["request_id"])
    scored_dfs = []
    for runs in deployments:
        is_served = _received_since_run_start(runs[0]) if runs else "false"
        inputs = [feature for run in runs for feature in run.used_inputs]
        valid = filter_valid_requests(
            parse_and_validate_requests(remaining_df.filter(is_served), inputs)
        )
        keep = ["request_id", "sent_at", APPLICANT_KEY]
        scored_dfs.append(checkpoint_frame(score_as_of_arrival(valid, runs, keep=keep)))
        remaining_df = remaining_df.filter(f"NOT {is_served}")
    return union_all(scored_dfs)


def compute_weekly_performance(
    served_scores: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute request counts, and ranking metrics on labelled applicants, per week and run.

    Metrics use each applicant's latest request per week and run, so repeat requests count once.
    """
    group_cols = ["week_start", "model_run_id"]
    weekly_df = served_scores.selectExpr(
        "*", "trunc(date(sent_at), 'week') AS week_start"
    )
    latest_df = get_latest_per_key(
        weekly_df, [*group_cols, APPLICANT_KEY], ["sent_at", "request_id"]
    )
    labelled_df = latest_df.join(
        filter_labelled(applications).select(APPLICANT_KEY, LABEL), APPLICANT_KEY
    )
    score_col = "default_probability"
    metrics = ranking_metrics(
        labelled_df, group_cols, score_col, {"expected": score_col}
    )
    request_counts = aggregate(weekly_df, group_cols, {"n_requests": "count(*)"})
    return request_counts.join(metrics, group_cols, "left").selectExpr(
        *group_cols,
        "n_requests",
        "coalesce(n_rows, 0) AS n_judged",
        "coalesce(n_defaults, 0) AS n_defaults",
        "expected / n_rows AS mean_probability",
        "n_defaults / n_rows AS default_rate",
        "roc_auc",
        "gini",
        "avg_precision",
    )


def _received_since_run_start(run: ModelRun) -> str:
    return f"(received_at >= TIMESTAMP_NTZ '{run.started_at}')"
