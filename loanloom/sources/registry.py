"""Model registry that stores runs as Parquet tables, queryable from any SQL engine."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_df
from loanloom.models.encoding import Encoding, Feature
from loanloom.models.forest import Forest
from loanloom.models.run import DEFAULT_EXPERIMENT, RunMetrics, ModelRun
from loanloom.session import map_concurrently
from loanloom.sources.catalog import (
    MODEL_FACTS,
    MODEL_FEATURES,
    MODEL_NODES,
    MODEL_RUNS,
    Table,
)
from loanloom.sources.storage import exists
from loanloom.sources.tables import read_table, table_path

# Models are shipped to every scoring task; this limit keeps each group to about 50 MB.
NODES_PER_GROUP = 1_000_000


class NoModelError(LookupError):
    """Raised when no saved run is available for scoring or explanation."""


class RunEntry(NamedTuple):
    """A row of the `model_runs` table."""

    run_id: str
    experiment: str
    started_at: datetime
    base_margin: float


class ModelRegistry:
    """Manages a folder's `model_runs`, `model_features`, `model_nodes` and `model_facts` tables.

    Feature level tables are stored alongside them in `model_levels/<run_id>/<feature_no>`.

    A run's row in `model_runs` is its commit marker. That row is written last, so a partially
    saved run is never loaded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, experiment: str = DEFAULT_EXPERIMENT
    ):
        self.spark = spark
        self.folder = folder
        self.experiment = experiment

    def entries(self) -> list[RunEntry]:
        """List the runs of all experiments, oldest first, breaking ties by ascending run ID."""
        if not exists(self.spark, table_path(self.folder, MODEL_RUNS)):
            return []
        rows = self._read(MODEL_RUNS).toArrow().to_pylist()
        entries = (RunEntry(**row) for row in rows)
        return sorted(entries, key=lambda entry: (entry.started_at, entry.run_id))

    def deployments(self) -> list[RunEntry]:
        """List this experiment's runs, oldest first. The last one is the current run."""
        return [
            entry for entry in self.entries() if entry.experiment == self.experiment
        ]

    def entry(self, run_id: str | None = None) -> RunEntry:
        """Return the entry for `run_id`, defaulting to the current run."""
        if run_id is None:
            matches = self.deployments()
            description = f"run of experiment {self.experiment}"
        else:
            matches = [e for e in self.entries() if e.run_id == run_id]
            description = f"run {run_id}"
        if not matches:
            raise NoModelError(
                f"there is no {description} in {self.folder}; train a model first"
            )
        return matches[-1]

    def load(self, run_id: str | None = None) -> ModelRun:
        """Load a run by ID, defaulting to the current run."""
        return self.load_all([self.entry(run_id)])[0]

    def load_encoding(self, run_id: str | None = None) -> list[Feature]:
        """Load a run's encoding without its trees."""
        entry = self.entry(run_id)
        rows = self._rows_by_run(MODEL_FEATURES, [entry])[entry.run_id]
        return _encoding_from_rows(rows, self._levels_of(entry.run_id))

    def load_all(self, entries: Sequence[RunEntry]) -> list[ModelRun]:
        """Load several runs with one scan of each table."""
        if not entries:
            return []
        features, nodes, metrics = map_concurrently(
            self.spark,
            lambda table: self._rows_by_run(table, entries),
            [MODEL_FEATURES, MODEL_NODES, MODEL_FACTS],
        )
        return [
            ModelRun(
                _encoding_from_rows(
                    features[entry.run_id], self._levels_of(entry.run_id)
                ),
                Forest.from_nodes(entry.base_margin, nodes[entry.run_id]),
                entry.run_id,
                entry.experiment,
                entry.started_at,
                _facts_from_rows(metrics[entry.run_id]),
            )
            for entry in entries
        ]

    def load_in_groups(
        self, entries: Sequence[RunEntry] | None = None
    ) -> Iterator[list[ModelRun]]:
        """Load the given runs (all by default) in order, yielding size-limited groups.

        Each group contains a single run or at most `NODES_PER_GROUP` nodes. Yields one empty
        group if there are no runs.
        """
        entries = self.entries() if entries is None else entries
        counts = (
            self._read(MODEL_NODES).groupBy("run_id").count().collect()
            if entries
            else []
        )
        node_counts = dict(counts)
        group = []
        group_size = 0
        for entry in entries:
            if group and group_size + node_counts[entry.run_id] > NODES_PER_GROUP:
                yield self.load_all(group)
                group, group_size = [], 0
            group.append(entry)
            group_size += node_counts[entry.run_id]
        yield self.load_all(group)

    def save(self, *runs: ModelRun) -> None:
        """Save new runs, each to its own table partitions, leaving existing runs unchanged."""
        conflicting_ids = {run.run_id for run in runs} & {
            entry.run_id for entry in self.entries()
        }
        if conflicting_ids:
            raise ValueError(
                f"runs are never replaced, and these exist: {sorted(conflicting_ids)}"
            )
        for run in runs:
            copy_level_tables(self.spark, run.encoding, self._levels_of(run.run_id))
        rows_by_table = {
            MODEL_FEATURES: [
                row
                for run in runs
                for row in encoding_to_rows(run.encoding, run.run_id)
            ],
            MODEL_NODES: [
                (run.run_id, *node) for run in runs for node in run.forest.nodes()
            ],
            MODEL_FACTS: [row for run in runs for row in facts_to_rows(run)],
        }
        map_concurrently(
            self.spark,
            lambda table: self._write(table, rows_by_table[table]),
            rows_by_table,
        )
        self._write(
            MODEL_RUNS,
            [
                (run.run_id, run.experiment, run.started_at, run.forest.base_margin)
                for run in runs
            ],
        )

    def _levels_of(self, run_id: str) -> str:
        return f"{self.folder}/model_levels/{quote(run_id, safe='')}"

    def _read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def _rows_by_run(
        self, table: Table, entries: Sequence[RunEntry]
    ) -> dict[str, list[tuple]]:
        rows = defaultdict(list)
        if table == MODEL_FACTS and not exists(
            self.spark, table_path(self.folder, table)
        ):
            return rows
        df = self._read(table)
        filtered = df.filter(df.run_id.isin([entry.run_id for entry in entries]))
        for run_id, *values in zip(*filtered.toArrow().to_pydict().values()):
            rows[run_id].append(tuple(values))
        return rows

    def _write(self, table: Table, rows: list[tuple]) -> None:
        if rows:
            writer = create_small_df(self.spark, rows, table.schema).coalesce(1).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                table_path(self.folder, table), mode="overwrite", partitionBy="run_id"
            )


def encoding_to_rows(encoding: Sequence[Feature], run_id: str) -> list[tuple]:
    """Convert an encoding to `model_features` rows. `levels` is null when a level table is used."""
    return [
        (
            run_id,
            feature_no,
            f.name,
            f.kind,
            f.input_column,
            f.fill_value,
            _get_inline_levels(f),
        )
        for feature_no, f in enumerate(encoding)
    ]


def copy_level_tables(
    spark: SparkSession, encoding: Encoding, folder: str
) -> list[Feature]:
    """Copy level tables to `<folder>/<feature_no>` and return an encoding that uses the copies."""

    def copy_level_table(feature: Feature, path: str) -> Feature:
        if feature.level_table in (None, path):
            return feature
        spark.read.parquet(feature.level_table).write.parquet(path, mode="overwrite")
        return replace(feature, level_table=path)

    return [
        copy_level_table(feature, f"{folder}/{feature_no}")
        for feature_no, feature in enumerate(encoding)
    ]


def facts_to_rows(run: ModelRun) -> list[tuple]:
    """Convert a run's metrics to `model_facts` rows."""
    return [
        (run.run_id, section, name, None if value is None else float(value))
        for section, metrics in run.facts.items()
        for name, value in metrics.items()
    ]


def save_encoding(spark: SparkSession, encoding: Sequence[Feature], path: str) -> None:
    """Save an encoding independently of any run, with one row per feature."""
    copy_level_tables(spark, encoding, f"{path}_levels")
    df = create_small_df(spark, encoding_to_rows(encoding, ""), MODEL_FEATURES.schema)
    df.drop("run_id").coalesce(1).write.parquet(path, mode="overwrite")


def load_encoding(spark: SparkSession, path: str) -> list[Feature]:
    """Load an encoding written by `save_encoding`."""
    columns = spark.read.parquet(path).toArrow().to_pydict()
    return _encoding_from_rows(list(zip(*columns.values())), f"{path}_levels")


def _get_inline_levels(feature: Feature) -> tuple[str, ...] | None:
    return None if feature.level_table else feature.levels


def _encoding_from_rows(rows: list[tuple], levels_dir: str) -> list[Feature]:
    return [
        (
            Feature(*values, level_table=f"{levels_dir}/{feature_no}")
            if levels is None
            else Feature(*values, tuple(levels))
        )
        for feature_no, *values, levels in sorted(rows)
    ]


def _facts_from_rows(rows: list[tuple]) -> RunMetrics:
    sections = defaultdict(dict)
    for section, name, value in rows:
        sections[section][name] = value
    return dict(sections)
