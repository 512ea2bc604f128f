"""Tests for streaming jobs, including restarts after a batch is written but not committed."""

import os
import zlib
from datetime import timedelta

import pytest

from loanloom.frames import create_small_df
from loanloom.models.forest import sigmoid
from loanloom.operators.matrix import build_history_features
from loanloom.operators.rollups import INSTALLMENT_ROLLUP
from loanloom.sources.catalog import (
    BUREAU_BALANCE,
    INSTALLMENTS_PAYMENTS,
    SCORE_REQUESTS,
)
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.registry import ModelRegistry, NoModelError
from loanloom.streaming import scoring, summaries
from loanloom.streaming.latency import TimedResponder
from loanloom.streaming.runtime import Inbox
from tests.building import (
    MONDAY,
    make_in_memory_loader,
    request,
    rows_of,
    make_toy_run,
    values,
)


class StreamHarness:
    """Manage the input and output directories for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.inbox = Inbox(spark, str(base_dir / "in"))
        self.output = str(base_dir / "out")

    def land(self, table, *rows):
        rows_of(self.spark, table, *rows).coalesce(1).write.parquet(
            self.inbox.folder, "append"
        )

    def forget_first_commit(self):
        for filename in ("0", ".0.crc"):
            (self.folder / "out" / "checkpoint" / "commits" / filename).unlink(
                missing_ok=True
            )

    def run_with_a_stop(
        self, start_query, first_batch, second_batch, table=SCORE_REQUESTS
    ):
        self.land(table, *first_batch)
        start_query().awaitTermination()
        self.forget_first_commit()
        self.land(table, *second_batch)
        start_query().awaitTermination()

    def written(self, table_name):
        return self.spark.read.parquet(f"{self.output}/{table_name}")


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_each_input_row_is_processed_exactly_once(rig, toy_registry):
    rig.run_with_a_stop(
        lambda: scoring.start_response_stream(rig.inbox, toy_registry, rig.output),
        [request(1, {}), request(2, "{")],
        [request(1, {}), request(3, {"ext_source_2": 1})],
    )
    responses = values(rig.written("responses"), "request_id", "risk_band")
    assert responses == [(1, "MEDIUM"), (1, "MEDIUM"), (3, "LOW")]
    assert values(rig.written("rejected"), "request_id") == [(2,)]


def test_response_stream_raises_without_model(rig):
    with pytest.raises(NoModelError):
        scoring.start_response_stream(
            rig.inbox, ModelRegistry(rig.spark, rig.output), rig.output
        )


def test_history_fills_only_missing_or_invalid_features(rig, toy_registry):
    bureau_rows = [{"sk_id_curr": 7, "sk_id_bureau": bureau_id} for bureau_id in (1, 2)]
    history_df = build_history_features(
        make_in_memory_loader(rig.spark, bureau=bureau_rows)
    )
    store = FeatureStore.write(history_df, str(rig.folder / "store"))
    batch_1 = [
        request(1, {}, sk_id_curr=7),
        request(2, {"bureau_count": 0}, sk_id_curr=7),
    ]
    batch_2 = [
        request(3, {"bureau_count": "many"}, sk_id_curr=7),
        request(4, {}),
        batch_1[0],
    ]
    rig.run_with_a_stop(
        lambda: scoring.score_with_history(rig.inbox, toy_registry, store, rig.output),
        batch_1,
        batch_2,
    )
    assert values(
        rig.written("responses"), "request_id", "has_history", "risk_band"
    ) == [
        (1, True, "HIGH"),
        (2, True, "MEDIUM"),
        (3, True, "HIGH"),
        (4, False, "MEDIUM"),
    ]


def test_feature_store_prunes_partitions_for_small_batch(spark, tmp_path):
    features_df = spark.range(-500, 500).selectExpr(
        "id AS sk_id_curr", "2 * id AS bureau_count"
    )
    store = FeatureStore.write(features_df, str(tmp_path), n_buckets=16)
    required_partitions = {f"bucket={zlib.crc32(key) % 16}" for key in (b"-3", b"77")}
    # Corrupt all other partitions so the test fails if any of them is read.
    for path in tmp_path.glob("*/*/*.parquet"):
        if path.parent.name not in required_partitions:
            path.write_bytes(b"spoilt")
    batch_df = create_small_df(spark, zip([-3, 77, 77, None]), "sk_id_curr bigint")
    assert values(store.covering(batch_df)) == [(-3, -6), (77, 154)]
    assert (
        FeatureStore.write(features_df.limit(0), str(tmp_path))
        .covering(batch_df)
        .isEmpty()
    )


def test_latency_is_measured_from_arrival_to_first_response(rig, toy_registry):
    responder = TimedResponder(toy_registry, rig.output)
    for requests in (
        [request(1, {}), request(2, "{")],
        [request(1, {}), request(3, {})],
    ):
        rig.land(SCORE_REQUESTS, *requests)
        responder.start(rig.inbox).awaitTermination()
    first, second = responder.latencies().orderBy("request_id").collect()
    assert first[:4] == (
        1,
        pytest.approx(sigmoid(-1.75), 1e-12),
        "MEDIUM",
        "num__ext_source_2",
    )
    assert (
        0
        < first.arrived_ms
        < first.answered_ms
        < second.arrived_ms
        < second.answered_ms
    )
    assert first.p50_latency_ms == (first.latency_ms + second.latency_ms) / 2
    assert first.requests_per_second == 2000 / (second.answered_ms - first.arrived_ms)


def test_scoring_across_deployments_recovers_after_restart(rig):
    registry = ModelRegistry(rig.spark, str(rig.folder / "models"))
    redeployed_at = MONDAY + timedelta(hours=2)
    registry.save(
        make_toy_run(run_id="old", started_at=MONDAY),
        make_toy_run(run_id="new", started_at=redeployed_at),
    )
    rig.run_with_a_stop(
        lambda: scoring.score_across_deployments(rig.inbox, registry, rig.output),
        [request(1, {}, 3), request(2, {}, 1)],
        [request(1, {}, 3), request(3, {}, 0)],
    )
    responses = values(rig.written("responses"), "request_id", "model_run_id")
    assert responses == [(1, "new"), (2, "old"), (3, "old")]


def test_running_stream_picks_up_new_deployments(rig):
    registry = ModelRegistry(rig.spark, str(rig.folder / "models"))
    rig.land(SCORE_REQUESTS, request(1, {}))
    inbox = Inbox(rig.spark, rig.inbox.folder, poll_interval="100 milliseconds")
    query = scoring.score_across_deployments(inbox, registry, rig.output)
    try:
        query.processAllAvailable()
        registry.save(
            make_toy_run(-9, run_id="old", started_at=MONDAY + timedelta(hours=1)),
            make_toy_run(0, run_id="new", started_at=MONDAY + timedelta(hours=3)),
            make_toy_run(
                run_id="trial",
                started_at=MONDAY + timedelta(hours=2),
                experiment="sandbox",
            ),
        )
        rig.land(
            SCORE_REQUESTS, request(2, {}, 3), request(3, {}, 2.5), request(4, {}, 0.5)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(rig.written("responses").drop("batch_id", "default_probability")) == [
        (1, "no_model", None, None),
        (2, "scored", "new", "HIGH"),
        (3, "scored", "old", "LOW"),
        (4, "no_model", None, None),
    ]


def test_late_requests_are_counted_once_by_event_date(rig, toy_registry):
    on_time_request = request(1, {}, received_at=MONDAY + timedelta(hours=1))
    rig.run_with_a_stop(
        lambda: summaries.monitor_requests(rig.inbox, toy_registry, rig.output),
        [on_time_request, request(2, None, hours=24 * 30)],
        [on_time_request, request(3, {}, received_at=MONDAY + timedelta(days=40))],
    )
    assert values(summaries.daily_summary_table(rig.spark, rig.output).read()) == [
        (MONDAY.date(), "MEDIUM", 2, 1, pytest.approx(sigmoid(-1.75))),
        (MONDAY.date() + timedelta(days=30), "malformed", 1, 0, None),
    ]


def test_out_of_order_request_is_counted_without_overwriting_latest_score(
    rig, toy_registry
):
    def make_amendment(request_id, hours, external_score):
        return request(
            request_id, {"application_id": "a", "ext_source_2": external_score}, hours
        )

    rig.run_with_a_stop(
        lambda: summaries.track_latest_scores(rig.inbox, toy_registry, rig.output),
        [make_amendment(2, 5, 0.9), make_amendment(1, 5, 0.1), request(5, {})],
        [make_amendment(3, 1, 0.1), make_amendment(2, 5, 0.9), make_amendment(4, 9, 7)],
    )
    latest_df = summaries.latest_scores_table(rig.spark, rig.output).read()
    assert values(latest_df.drop("default_probability")) == [("a", 2, "LOW", 3)]


def test_streaming_features_match_batch_rollup(rig):
    payments = [
        {"sk_id_curr": applicant_id, "amt_payment": amount, "amt_instalment": 8.0}
        for applicant_id, amount in [
            (1, 2.0),
            (1, 2.0),
            (2, None),
            (None, 1.0),
            (1, 8.0),
            (3, float("nan")),
        ]
    ]
    rig.run_with_a_stop(
        lambda: summaries.maintain_rollup(rig.inbox, INSTALLMENT_ROLLUP, rig.output),
        payments[:4],
        payments[4:],
        INSTALLMENTS_PAYMENTS,
    )
    expected_df = INSTALLMENT_ROLLUP.of(
        rows_of(rig.spark, INSTALLMENTS_PAYMENTS, *payments)
    )
    assert values(summaries.features_table(rig.spark, rig.output).read()) == values(
        expected_df
    )
