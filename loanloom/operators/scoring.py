"""Score batch or streaming DataFrames with saved models.

Only the features that the trees split on are encoded, in the JVM, so the optimizer prunes every
other column and aggregate from the plan. The trees are then evaluated on Arrow batches.
Scoring needs no shuffle unless a feature's category lookup table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.missing import replace_sentinel
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands, margin_to_probability
from loanloom.functions.sql import double_array
from loanloom.models.forest import Forest
from loanloom.models.run import ModelRun
from loanloom.operators.arrays import as_columns, as_list_array
from loanloom.operators.levels import FeatureSqlBuilder

# Maps a batch of shape (n_features, n_rows) to output columns for the same rows.
BatchFunction = Callable[[np.ndarray], list[pa.Array]]


@dataclass(frozen=True)
class Scenario:
    """A model run with optional SQL expressions that override its input columns."""

    run: ModelRun
    overrides: Mapping[str, str] = field(default_factory=dict)


class ModelInputs:
    """Encoded input columns for one or more models, deduplicated so each is computed once.

    The DataFrame should have the feature matrix columns, with NaN replaced by null. Absent
    columns are treated as missing values.
    """

    def __init__(self, df: DataFrame):
        self._values = FeatureSqlBuilder(replace_sentinel(df))
        self._columns: list[str] = []

    def request(self, sql: str) -> int:
        """Register a non-null double SQL expression as an input and return its column index."""
        if sql not in self._columns:
            self._columns.append(sql)
        return self._columns.index(sql)

    def bind(self, scenario: Scenario) -> Forest:
        """Register a scenario's used features and return its forest remapped to those inputs."""
        forest = scenario.run.forest
        return forest.on_columns(
            {
                idx: self.request(self._feature_sql(scenario, idx))
                for idx in forest.used_features
            }
        )

    def bind_in_order(self, run: ModelRun, feature_indices: Sequence[int]) -> Forest:
        """Set the inputs to exactly these features, in order, so each gets its own attribution."""
        self._columns = [
            self._feature_sql(Scenario(run), idx) for idx in feature_indices
        ]
        return run.forest.on_columns(
            {idx: pos for pos, idx in enumerate(feature_indices)}
        )

    def _feature_sql(self, scenario: Scenario, feature_idx: int) -> str:
        feature = scenario.run.encoding[feature_idx]
        return self._values.sql(feature, scenario.overrides.get(feature.input_column))

    def encoded(self, keep: Sequence[str]) -> DataFrame:
        """Select the `keep` columns followed by an array of the registered inputs."""
        return self._values.rows.selectExpr(
            *keep, f"{double_array(self._columns)} AS inputs"
        )

    def map(
        self, keep: Sequence[str], schema: str, batch_fn: BatchFunction
    ) -> DataFrame:
        """Apply `batch_fn` to each input batch and return the `keep` columns plus its output."""
        return _map_inputs(self.encoded(keep), schema, batch_fn)


def _map_inputs(
    encoded_df: DataFrame, schema: str, batch_fn: BatchFunction
) -> DataFrame:
    """Replace the last column, an array of inputs, with the columns returned by `batch_fn`."""
    output_schema = StructType(
        encoded_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_cols, inputs = batch.columns
            yield pa.record_batch(
                passthrough_cols + batch_fn(as_columns(inputs)), names=names
            )

    return encoded_df.mapInArrow(map_batches, output_schema)


def with_margin(encoded_df: DataFrame, forest: Forest) -> DataFrame:
    """Replace the last column, an array of the forest's features, with the predicted `margin`."""
    return _map_inputs(
        encoded_df, "margin double", lambda batch: [pa.array(forest.margins(batch))]
    )


def predict_scenario_margins(
    df: DataFrame, scenarios: Sequence[Scenario], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and `margins`, an array with the log-odds for each scenario."""
    inputs = ModelInputs(df)
    forests = [inputs.bind(scenario) for scenario in scenarios]

    def predict_batch(columns: np.ndarray) -> list[pa.Array]:
        margins = np.array([forest.margins(columns) for forest in forests], dtype=float)
        return [as_list_array(margins.T.ravel(), columns.shape[1])]

    return inputs.map(keep, "margins array<double>", predict_batch)


def predict_routed_margins(
    df: DataFrame, runs: Sequence[ModelRun], run_index_col: str, keep: Sequence[str]
) -> DataFrame:
    """Predict each row's `margin` with the run indexed by `run_index_col`; null if none matches."""
    inputs = ModelInputs(df)
    forests = [inputs.bind(Scenario(run)) for run in runs]
    routing_input_idx = inputs.request(f"double({run_index_col})")

    def predict_batch(columns: np.ndarray) -> list[pa.Array]:
        margins = np.full(columns.shape[1], np.nan)
        for run_idx, forest in enumerate(forests):
            row_mask = columns[routing_input_idx] == run_idx
            margins[row_mask] = forest.margins(columns.compress(row_mask, axis=1))
        return [pa.array(margins, mask=np.isnan(margins))]

    return inputs.map(keep, "margin double", predict_batch)


def with_score_columns(
    margins: DataFrame, run: ModelRun, bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Add `default_probability`, `risk_band` and `model_run_id` to a DataFrame with a `margin`."""
    return margins.withColumn(
        "default_probability", margin_to_probability("margin")
    ).withColumns(
        {
            "risk_band": bands.of("default_probability"),
            "model_run_id": F.lit(run.run_id),
        }
    )


def score(
    df: DataFrame, run: ModelRun, keep: Sequence[str], bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Return `keep` columns, `margin`, `default_probability`, `risk_band` and `model_run_id`."""
    inputs = ModelInputs(df)
    forest = inputs.bind(Scenario(run))
    return with_score_columns(with_margin(inputs.encoded(keep), forest), run, bands)
