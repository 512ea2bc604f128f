"""`pyspark.ml` pipeline stages for cleaning, full preprocessing and gradient boosting.

Fitted stages keep their state in params, so `PipelineModel.save` and `load` work as usual.
"""

from __future__ import annotations

from dataclasses import asdict, astuple

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from loanloom.functions.missing import replace_sentinel, replace_nan_with_null
from loanloom.functions.risk import margin_to_probability
from loanloom.functions.sql import quoted
from loanloom.learning.boosting import Booster
from loanloom.learning.objective import DEFAULT_PARAMS, BoostingParams
from loanloom.models.encoding import Feature
from loanloom.models.forest import Forest
from loanloom.operators.preprocessing import (
    MAX_MISSING_SHARE,
    NON_FEATURE_COLUMNS,
    count_missing,
    encode,
    fit_encoding,
)
from loanloom.operators.scoring import with_margin
from loanloom.sources.registry import copy_level_tables


class _PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """A stage that is saved and loaded through its params."""


class _MissingThresholdEstimator(Estimator, _PersistableStage):
    """Base estimator that excludes columns whose share of missing values exceeds a threshold."""

    maxMissingShare = Param(
        Params._dummy(), "maxMissingShare", "sparser columns are dropped"
    )

    def __init__(self, max_missing_share: float = MAX_MISSING_SHARE):
        super().__init__()
        self._set(maxMissingShare=max_missing_share)


def _filter_train_rows(dataset: DataFrame) -> DataFrame:
    return (
        dataset.filter("split_name = 'train'")
        if "split_name" in dataset.columns
        else dataset
    )


class NeverEmployedFlag(Transformer, _PersistableStage):
    """Nulls the never-employed sentinel and adds `days_employed_anom`, if the input column exists."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return replace_sentinel(dataset)


class SparseColumnFilter(_MissingThresholdEstimator):
    """Finds columns with too many nulls or NaNs, using the train split if there is one."""

    def _fit(self, dataset: DataFrame) -> SparseColumnFilterModel:
        columns = [name for name in dataset.columns if name not in NON_FEATURE_COLUMNS]
        missing_counts = count_missing(
            replace_nan_with_null(_filter_train_rows(dataset)), columns
        )
        sparse_columns = missing_counts.sparse_columns(
            self.getOrDefault(self.maxMissingShare)
        )
        return SparseColumnFilterModel()._set(sparseColumns=sparse_columns)


class SparseColumnFilterModel(Model, _PersistableStage):
    """Drops the columns that were sparse at fit time, ignoring any that are absent."""

    sparseColumns = Param(Params._dummy(), "sparseColumns", "the columns to drop")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.sparseColumns))


class Preprocessor(_MissingThresholdEstimator):
    """Fits cleaning and encoding, using only the train split if `split_name` is present."""

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        encoding = fit_encoding(
            _filter_train_rows(dataset), self.getOrDefault(self.maxMissingShare)
        )
        return PreprocessorModel()._set(
            features=[astuple(feature) for feature in encoding]
        )


class _WriterWithLevelTables(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        encoding = copy_level_tables(
            self.sparkSession, self.instance.encoding, f"{path}/levels"
        )
        model_copy = self.instance.copy()._set(
            features=[astuple(feature) for feature in encoding]
        )
        DefaultParamsWriter(model_copy).saveImpl(path)


class PreprocessorModel(Model, _PersistableStage):
    """Replaces all columns except key, label and `split_name` with an imputed `features` array."""

    features = Param(Params._dummy(), "features", "the learned features, in order")

    @property
    def encoding(self) -> list[Feature]:
        rows = self.getOrDefault(self.features)
        return [
            Feature(*values, tuple(levels), table) for *values, levels, table in rows
        ]

    def write(self) -> DefaultParamsWriter:
        return _WriterWithLevelTables(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_columns = [
            name for name in NON_FEATURE_COLUMNS if name in dataset.columns
        ]
        return encode(dataset, self.encoding, passthrough_columns)


class BoostedTrees(Estimator, _PersistableStage):
    """Fits boosted trees to encoded rows, split into train and validation by `split_name`."""

    boosting = Param(Params._dummy(), "boosting", "the fields of BoostingParams")

    def __init__(self, params: BoostingParams = DEFAULT_PARAMS):
        super().__init__()
        self._set(boosting=asdict(params))

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        (n_features,) = dataset.selectExpr("size(features)").first() or (0,)
        params = BoostingParams(**self.getOrDefault(self.boosting))
        forest = Booster(dataset, n_features).fit(params).forest
        return BoostedTreesModel()._set(
            baseMargin=forest.base_margin, nodes=forest.nodes()
        )


class BoostedTreesModel(Model, _PersistableStage):
    """Scores the `features` column, adding `margin` and `default_probability`."""

    baseMargin = Param(Params._dummy(), "baseMargin", "the margin before any tree")
    nodes = Param(Params._dummy(), "nodes", "the nodes of all trees")

    @property
    def forest(self) -> Forest:
        return Forest.from_nodes(
            self.getOrDefault(self.baseMargin), self.getOrDefault(self.nodes)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = dataset.selectExpr(
            *map(quoted, dataset.columns), "features AS inputs"
        )
        scored_df = with_margin(input_df, self.forest)
        return scored_df.withColumn(
            "default_probability", margin_to_probability("margin")
        )
