"""Streaming jobs that score incoming requests.

Responses are appended to `<output>/responses`, and rejected requests to `<output>/rejected` with
their payload and the rejection reason.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.risk import DEFAULT_BANDS, RiskBands
from loanloom.models.run import ModelRun
from loanloom.operators.joins import salted_lookup_join
from loanloom.operators.responses import format_responses, explain_requests
from loanloom.operators.rollups import HISTORY_FEATURES
from loanloom.operators.scoring import score
from loanloom.operators.serving import score_as_of_arrival
from loanloom.sources.catalog import APPLICANT_KEY, SCORE_REQUESTS
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.registry import ModelRegistry, RunEntry
from loanloom.sources.requests import build_request_features, triaged
from loanloom.sources.storage import cached
from loanloom.streaming.runtime import Inbox, append_batch

HISTORY_SCORE_SCHEMA = "request_id bigint, has_history boolean, default_probability double, risk_band string"
ROLLOVER_SCORE_SCHEMA = """request_id bigint, outcome string, model_run_id string,
    default_probability double, risk_band string"""


def read_deduplicated_requests(inbox: Inbox) -> DataFrame:
    """Read the request stream, deduplicated by `request_id` however late a duplicate arrives."""
    return inbox.rows(SCORE_REQUESTS).dropDuplicates(["request_id"])


def answer_batch(
    batch: DataFrame,
    batch_id: int,
    runs: Sequence[ModelRun],
    answer: Callable[[DataFrame], DataFrame],
    output: str,
) -> None:
    """Idempotently write a batch's rejected requests and the responses to its valid ones."""
    with triaged(batch, [feature for run in runs for feature in run.used_inputs]) as (
        valid_df,
        rejected_df,
    ):
        append_batch(rejected_df, f"{output}/rejected", batch_id)
        append_batch(answer(valid_df), f"{output}/responses", batch_id)


def start_response_stream(
    inbox: Inbox,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> StreamingQuery:
    """Write a nested response with a score explanation for every valid request.

    The model run is loaded once at startup.
    """
    run = registry.load(run_id)

    def build_responses(valid_df: DataFrame) -> DataFrame:
        return format_responses(explain_requests(valid_df, run, bands=bands))

    write_batch = partial(
        answer_batch, runs=[run], answer=build_responses, output=output
    )
    return inbox.start(inbox.rows(SCORE_REQUESTS), write_batch, output)


def score_with_history(
    inbox: Inbox,
    registry: ModelRegistry,
    feature_store: FeatureStore,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> StreamingQuery:
    """Score each request once, filling in missing history features from a feature store."""
    run = registry.load(run_id)
    keep_columns = ["request_id", "has_history"]

    def build_responses(valid_df: DataFrame) -> DataFrame:
        history_df = feature_store.covering(valid_df).withColumn(
            "has_history", F.lit(True)
        )
        joined_df = salted_lookup_join(
            valid_df, history_df, APPLICANT_KEY, "request_id"
        ).fillna({"has_history": False})
        features_df = build_request_features(
            joined_df, keep_columns, fallbacks=HISTORY_FEATURES
        )
        return score(features_df, run, keep_columns, bands).select(
            *keep_columns, "default_probability", "risk_band"
        )

    write_batch = partial(
        answer_batch, runs=[run], answer=build_responses, output=output
    )
    return inbox.start(read_deduplicated_requests(inbox), write_batch, output)


class _ActiveRunCache:
    """Caches the model runs active for a batch, evicting those that are no longer needed."""

    def __init__(self, registry: ModelRegistry):
        self._registry = registry
        self._loaded: dict[RunEntry, ModelRun] = {}

    def serving(self, requests_df: DataFrame) -> list[ModelRun]:
        """Return the runs active at any point in the batch's `received_at` range, oldest first."""
        first_arrival, last_arrival = requests_df.selectExpr(
            "min(received_at)", "max(received_at)"
        ).first()
        if first_arrival is None:
            return []
        deployments = self._registry.deployments()
        start_times = [entry.started_at for entry in deployments]
        active_entries = deployments[
            max(bisect_right(start_times, first_arrival) - 1, 0) : bisect_right(
                start_times, last_arrival
            )
        ]
        uncached_entries = [
            entry for entry in active_entries if entry not in self._loaded
        ]
        runs_by_entry = self._loaded | dict(
            zip(uncached_entries, self._registry.load_all(uncached_entries))
        )
        self._loaded = {entry: runs_by_entry[entry] for entry in active_entries}
        return list(self._loaded.values())


def score_across_deployments(
    inbox: Inbox, registry: ModelRegistry, output: str, bands: RiskBands = DEFAULT_BANDS
) -> StreamingQuery:
    """Score each request once, with the model run that was active when it arrived.

    The registry is checked for every batch, so a newly saved run takes effect without a restart.
    """
    run_cache = _ActiveRunCache(registry)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            runs = run_cache.serving(batch)
            build_responses = partial(score_as_of_arrival, runs=runs, bands=bands)
            answer_batch(batch, batch_id, runs, build_responses, output)

    return inbox.start(read_deduplicated_requests(inbox), write_batch, output)
