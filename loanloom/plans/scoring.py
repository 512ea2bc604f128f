"""Jobs that apply a saved model to the loan portfolio, a CSV delivery or raw requests.

Each job uses the current run unless given a run ID, and raises `NoModelError` before writing
anything if the run does not exist. Rerunning a job overwrites its previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.risk import DEFAULT_BANDS, RiskBands
from loanloom.operators.explanations import (
    N_REASONS,
    N_REPORTED_FEATURES,
    global_importance,
)
from loanloom.operators.matrix import build_application_features, build_record_features
from loanloom.operators.responses import format_responses, explain_requests
from loanloom.operators.scoring import score
from loanloom.operators.split import SplitSettings, build_split_features
from loanloom.plans.ingest import set_aside_rejected
from loanloom.session import run_concurrently
from loanloom.sources.catalog import APPLICANT_KEY, LABEL
from loanloom.sources.delivery import SOURCES, Delivery, sources_of
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.requests import (
    parse_and_validate_requests,
    filter_rejected_requests,
    triaged,
    to_typed_requests,
    filter_valid_requests,
)
from loanloom.sources.storage import cached
from loanloom.sources.tables import TableLoader, overwrite_table


def score_portfolio(
    load_table: TableLoader,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> DataFrame:
    """Score every application using its full history and write to `<output>/scores`."""
    run = registry.load(run_id)
    scores = score(build_application_features(load_table), run, [APPLICANT_KEY], bands)
    return overwrite_table(scores, f"{output}/scores")


def score_delivery(
    csv_folder: str,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    bands: RiskBands = DEFAULT_BANDS,
) -> DataFrame:
    """Score a delivery's applications using only its own history and write to `<output>/scores`.

    No intermediate loan tables are written, so only the columns used by features are cast.
    """
    run = registry.load(run_id)
    delivery = Delivery.from_files(registry.spark, csv_folder)
    features, _ = run_concurrently(
        registry.spark,
        lambda: build_record_features(lambda table: delivery.typed(sources_of(table))),
        lambda: set_aside_rejected(delivery, SOURCES, output),
    )
    scores = score(features, run, [APPLICANT_KEY, LABEL], bands).drop("margin")
    return overwrite_table(scores, f"{output}/scores")


def validate_requests(requests: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write valid requests, typed, to `<output>/valid` and the rest to `<output>/rejected`."""
    with cached(parse_and_validate_requests(requests)) as parsed_df:
        valid_df = overwrite_table(
            to_typed_requests(filter_valid_requests(parsed_df)), f"{output}/valid"
        )
        return valid_df, overwrite_table(
            filter_rejected_requests(parsed_df), f"{output}/rejected"
        )


def write_responses(
    requests: DataFrame,
    registry: ModelRegistry,
    output: str,
    run_id: str | None = None,
    n_reasons: int = N_REASONS,
    bands: RiskBands = DEFAULT_BANDS,
) -> DataFrame:
    """Write responses to `<output>/responses` and invalid requests to `<output>/rejected`."""
    run = registry.load(run_id)
    with triaged(requests, run.used_inputs) as (valid_df, rejected_df):
        overwrite_table(rejected_df, f"{output}/rejected")
        explained_df = explain_requests(valid_df, run, n_reasons, bands)
        return overwrite_table(format_responses(explained_df), f"{output}/responses")


def build_importance_report(
    load_table: TableLoader,
    registry: ModelRegistry,
    run_id: str | None = None,
    n_features: int = N_REPORTED_FEATURES,
) -> DataFrame:
    """Return a run's most important features on the test split, using the run's split settings."""
    run = registry.load(run_id)
    test_df = build_split_features(load_table, ["test"], SplitSettings.of_run(run))
    return global_importance(test_df, run, n_features)
