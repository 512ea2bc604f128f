"""Tables maintained incrementally by streaming aggregations.

There is no watermark, so late rows are never dropped and state never expires. Each task partially
aggregates its rows before the state update, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.frames import aggregate
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands
from loanloom.operators.responses import score_requests
from loanloom.operators.rollups import Rollup
from loanloom.sources.catalog import APPLICANT_KEY
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.requests import (
    CALLER_ID,
    parse_and_validate_requests,
    filter_valid_requests,
)
from loanloom.streaming.runtime import Inbox
from loanloom.streaming.scoring import read_deduplicated_requests

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def daily_summary_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/daily_summary", "sent_day", "outcome")


def latest_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/latest_scores", CALLER_ID)


def features_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/features", APPLICANT_KEY)


def monitor_requests(
    inbox: Inbox,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> StreamingQuery:
    """Count total and late requests by send date and outcome (risk band or rejection type)."""
    run = registry.load(run_id)
    validated_df = parse_and_validate_requests(
        read_deduplicated_requests(inbox), run.used_inputs
    )
    scored_df = score_requests(
        validated_df, run, ["sent_at", "received_at", "outcome"], bands
    )
    outcomes_df = scored_df.selectExpr(
        "date(sent_at) AS sent_day",
        "if(outcome = 'valid', risk_band, outcome) AS outcome",
        "if(outcome = 'valid', default_probability, NULL) AS probability",
        f"received_at > sent_at + {LATENESS_THRESHOLD} AS is_late",
    )
    summary_df = aggregate(
        outcomes_df,
        ["sent_day", "outcome"],
        {
            "n_requests": "count(*)",
            "n_late": "count_if(is_late)",
            "mean_probability": "avg(probability)",
        },
    )
    return inbox.keep_current(
        summary_df, daily_summary_table(inbox.spark, output), output
    )


def track_latest_scores(
    inbox: Inbox,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> StreamingQuery:
    """Upsert the score of the most recently sent request for each `application_id`."""
    run = registry.load(run_id)
    valid_df = filter_valid_requests(
        parse_and_validate_requests(read_deduplicated_requests(inbox), run.used_inputs)
    )
    with_id_df = valid_df.filter(f"{CALLER_ID} IS NOT NULL")
    scored_df = score_requests(
        with_id_df, run, [CALLER_ID, "sent_at", "request_id"], bands
    )
    latest_score_expr = (
        "max(struct(sent_at, request_id, default_probability, risk_band))"
    )
    aggregated_df = aggregate(
        scored_df, [CALLER_ID], {"last": latest_score_expr, "n_requests": "count(*)"}
    )
    latest_scores_df = aggregated_df.select(CALLER_ID, "last.*", "n_requests").drop(
        "sent_at"
    )
    return inbox.keep_current(
        latest_scores_df, latest_scores_table(inbox.spark, output), output
    )


def maintain_rollup(inbox: Inbox, rollup: Rollup, output: str) -> StreamingQuery:
    """Incrementally update a history table's features, using the same aggregations as training."""
    features_df = rollup.of(inbox.rows(rollup.table))
    return inbox.keep_current(features_df, features_table(inbox.spark, output), output)
