"""Streaming request scoring with per-request latency measurement.

All timestamps are file modification times, so only the storage system's clock is involved. They
come from the model load marker, the request's input file and its response file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.frames import aggregate, create_small_df
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands
from loanloom.functions.sql import double_literal
from loanloom.operators.quantiles import exact_medians
from loanloom.operators.responses import (
    RESPONSE_SCHEMA,
    format_responses,
    explain_requests,
)
from loanloom.sources.catalog import SCORE_REQUESTS
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.storage import (
    checkpoint_frame,
    exists,
    get_or_create_marker_timestamp,
)
from loanloom.streaming.runtime import Inbox
from loanloom.streaming.scoring import answer_batch

_FILE_TIME = "unix_millis(_metadata.file_modification_time)"
_TIMED_SCHEMA = f"{RESPONSE_SCHEMA}, arrived_at bigint, unrounded_probability double"


class TimedResponder:
    """Scores streaming requests and measures their latency, loading the model run once.

    Times are relative to when the model was first loaded for this output folder.
    """

    def __init__(
        self,
        registry: ModelRegistry,
        output: str,
        run_id: str | None = None,
        bands: RiskBands = DEFAULT_BANDS,
    ):
        self._spark = registry.spark
        self._output = output
        self._bands = bands
        self._run = registry.load(run_id)
        self._loaded_at = get_or_create_marker_timestamp(
            self._spark, f"{output}/model_loaded"
        )

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Write responses as `start_response_stream` does, adding each request's arrival time."""

        def build_responses(valid_df: DataFrame) -> DataFrame:
            explained_df = explain_requests(
                valid_df, self._run, bands=self._bands, keep=["arrived_at"]
            )
            unrounded_df = explained_df.withColumn(
                "unrounded_probability", explained_df.default_probability
            )
            return format_responses(
                unrounded_df, keep=["arrived_at", "unrounded_probability"]
            )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            answer_batch(batch, batch_id, [self._run], build_responses, self._output)

        request_stream = inbox.rows(SCORE_REQUESTS).selectExpr(
            "*", f"{_FILE_TIME} AS arrived_at"
        )
        return inbox.start(request_stream, write_batch, self._output)

    def latencies(self) -> DataFrame:
        """Return one row per scored request with its latency, the median latency and throughput.

        Arrival times earlier than the model load time are clamped to the load time.
        """
        response_fields = (
            "unrounded_probability, risk_band, shap_explanation.top_drivers"
        )
        first_response_aggs = {
            "answer": f"min_by(struct({response_fields}), answered_at)",
            "arrived_ms": f"double(greatest(min(arrived_at) - {self._loaded_at}, 0))",
            "answered_ms": f"double(min(answered_at) - {self._loaded_at})",
        }
        latency_df = checkpoint_frame(
            aggregate(
                self._responses(), ["request_id"], first_response_aggs
            ).selectExpr(
                "request_id",
                "answer.unrounded_probability AS default_probability",
                "answer.risk_band",
                "get(answer.top_drivers, 0).feature AS top_feature",
                "arrived_ms",
                "answered_ms",
                "answered_ms - arrived_ms AS latency_ms",
            )
        )
        _, median = exact_medians(latency_df, ["latency_ms"]).get(
            "latency_ms", (0, None)
        )
        elapsed_ms_expr = "max(answered_ms) - min(arrived_ms)"
        (throughput,) = latency_df.selectExpr(
            f"try_divide(1000 * count(*), {elapsed_ms_expr})"
        ).first()
        return latency_df.selectExpr(
            "*",
            f"{double_literal(median)} AS p50_latency_ms",
            f"{double_literal(throughput)} AS requests_per_second",
        )

    def _responses(self) -> DataFrame:
        path = f"{self._output}/responses"
        if not exists(self._spark, path):
            return create_small_df(
                self._spark, [], f"{_TIMED_SCHEMA}, answered_at bigint"
            )
        responses_df = self._spark.read.schema(_TIMED_SCHEMA).parquet(path)
        return responses_df.selectExpr("*", f"{_FILE_TIME} AS answered_at")
