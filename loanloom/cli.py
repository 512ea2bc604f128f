"""Command-line interface. Run with `python -m loanloom <command> ...` or `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.frames import create_small_df
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands
from loanloom.learning.objective import DEFAULT_PARAMS, BoostingParams
from loanloom.learning.search import N_TRIALS
from loanloom.models.run import DEFAULT_EXPERIMENT
from loanloom.operators.explanations import N_REASONS, N_REPORTED_FEATURES
from loanloom.operators.leakage import DEFAULT_RULES, LeakageRules, leakage_findings
from loanloom.operators.quality import check_schema_conformance
from loanloom.operators.rollups import ROLLUPS
from loanloom.plans import (
    deployment,
    end_to_end,
    features,
    ingest,
    maintenance,
    merging,
    rescoring,
    scoring,
    training,
)
from loanloom.queries.index import discover_queries
from loanloom.session import build_session
from loanloom.sources.catalog import APPLICATIONS, BUREAU, LOAN_TABLES, MODEL_FACTS
from loanloom.sources.database import Database
from loanloom.sources.delivery import SOURCES, Delivery, sources_of
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.registry import ModelRegistry, NoModelError, facts_to_rows
from loanloom.sources.requests import read_requests
from loanloom.sources.tables import read_table, make_table_loader
from loanloom.streaming import ingest as streaming_ingest
from loanloom.streaming import scoring as streaming_scoring
from loanloom.streaming import summaries
from loanloom.streaming.latency import TimedResponder
from loanloom.streaming.runtime import Inbox

# A handler returns a DataFrame to display, a streaming query to await, or None.
Handler = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]

MAX_DISPLAY_ROWS = 250

_SOURCE_BY_NAME = {source.file_name: source for source in SOURCES}
_TABLE_BY_NAME = {table.name: table for table in LOAN_TABLES}
_ROLLUP_BY_TABLE = {rollup.table.name: rollup for rollup in ROLLUPS}

_ARGUMENTS = {
    "csv": {"help": "folder of delivered CSV files"},
    "tables": {"help": "folder of the loan tables"},
    "models": {"help": "folder of the model registry"},
    "requests": {"help": "file or folder of score requests"},
    "inbox": {"help": "folder in which files arrive"},
    "store": {"help": "path of the feature store"},
    "output": {"help": "folder to write to"},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "source": {"choices": _SOURCE_BY_NAME},
    "table": {"choices": _TABLE_BY_NAME},
    "history": {"choices": _ROLLUP_BY_TABLE},
    "--save": {"help": "write the result to this new path as Parquet"},
    "--experiment": {"default": DEFAULT_EXPERIMENT},
    "--run-id": {"help": "the run to use instead of the current one"},
    "--medium-from": {"type": float, "default": DEFAULT_BANDS.medium_from},
    "--high-from": {"type": float, "default": DEFAULT_BANDS.high_from},
    "--label": {"default": DEFAULT_RULES.label},
    "--high": {"type": float, "default": DEFAULT_RULES.high},
    "--critical": {"type": float, "default": DEFAULT_RULES.critical},
    "--tune": {
        "type": int,
        "nargs": "?",
        "const": N_TRIALS,
        "default": 0,
        "metavar": "TRIALS",
    },
    "--max-trees": {"type": int, "default": DEFAULT_PARAMS.max_trees},
    "--features": {"type": int, "default": N_REPORTED_FEATURES},
    "--reasons": {"type": int, "default": N_REASONS},
    "--format": {
        "default": "parquet",
        "help": "format of the input files, such as json",
    },
    "--every": {
        "help": "keep running, and look for new files this often, as in '10 seconds'"
    },
}
_RUN_ARGS = ("--experiment", "--run-id")
_RISK_BAND_ARGS = ("--medium-from", "--high-from")
_TRAINING_ARGS = ("--tune", "--max-trees")
_STREAMING_ARGS = ("--format", "--every")

_commands: list[tuple[Handler, tuple[str, ...]]] = []


def _command(*arg_names: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _commands.append((handler, arg_names))
        return handler

    return register


def _registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    return ModelRegistry(spark, args.models, args.experiment)


def _bands(args: Namespace) -> RiskBands:
    return RiskBands(args.medium_from, args.high_from)


def _settings(args: Namespace) -> training.TrainingSettings:
    return training.TrainingSettings(
        BoostingParams(max_trees=args.max_trees), n_trials=args.tune
    )


def _create_inbox(spark: SparkSession, args: Namespace) -> Inbox:
    return Inbox(spark, args.inbox, poll_interval=args.every, file_format=args.format)


@_command("csv", "output", *_TRAINING_ARGS, *_RISK_BAND_ARGS)
def run(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery, check it for leakage, train, explain, and score all applications."""
    end_to_end.run_end_to_end(
        spark, args.csv, args.output, _settings(args), _bands(args)
    )


@_command("csv", "output")
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery into the seven typed loan tables."""
    return ingest.ingest_delivery(spark, args.csv, args.output)


@_command("csv", "output")
def load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery into the database specified by the JDBC_URL environment variable."""
    if "JDBC_URL" not in os.environ:
        raise SystemExit(
            "set JDBC_URL to the database's JDBC address, with its credentials"
        )
    return ingest.load_database(
        Database(spark, os.environ["JDBC_URL"]), args.csv, args.output
    )


@_command("table", "csv", "output")
def load_multiline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files with multiline quoted fields into one table and count rejected records."""
    table = _TABLE_BY_NAME[args.table]
    _, rejected_df = ingest.load_multiline_csv(spark, args.csv, table, args.output)
    return rejected_df.groupBy("source_file", "reason").count()


@_command("csv")
def check_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count missing, invalid and over-length values in a delivery."""
    report_df = check_schema_conformance(Delivery.from_files(spark, args.csv))
    return report_df.orderBy("table_name", "column_name")


@_command("csv", "--label", "--high", "--critical")
def check_leakage(spark: SparkSession, args: Namespace) -> DataFrame:
    """List columns with potential target leakage in the raw training files."""
    rules = LeakageRules(args.label, args.high, args.critical)
    return leakage_findings(end_to_end.audit_leakage(spark, args.csv, rules))


@_command("csv", "--label", "--high", "--critical")
def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check each CSV file independently for target leakage, regardless of file name."""
    rules = LeakageRules(args.label, args.high, args.critical)
    flags_df = end_to_end.audit_each_file(spark, args.csv, rules)
    return flags_df.orderBy("is_critical", "is_warning", "abs_corr", ascending=False)


@_command("csv", "tables", "output")
def merge_applications(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered applications into a target table initialized from the loan tables."""
    store = merging.ApplicationStore(spark, args.output)
    if not store.is_started():
        store.start(read_table(spark, args.tables, APPLICATIONS))
    store.merge(Delivery.from_files(spark, args.csv, sources_of(APPLICATIONS)))


@_command("csv", "tables", "output")
def merge_bureau(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered credit reports into the bureau store and refresh the affected features."""
    store = merging.BureauStore(spark, args.output)
    if not store.is_started():
        store.start(read_table(spark, args.tables, BUREAU))
    store.merge(Delivery.from_files(spark, args.csv, sources_of(BUREAU)))


@_command("csv", "tables", "models", "output", "--experiment", *_RISK_BAND_ARGS)
def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery into the portfolio, rescore affected applicants, and count band changes."""
    load_table = make_table_loader(spark, args.tables)
    registry = _registry(spark, args)
    scores_df = rescoring.rescore_after_delivery(
        load_table, args.csv, registry, args.output, _bands(args)
    )
    return scores_df.groupBy("old_band", "risk_band").count()


@_command("tables", "output")
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature matrix for training and the feature store for scoring."""
    features.write_feature_matrix(make_table_loader(spark, args.tables), args.output)
    features.write_feature_store(make_table_loader(spark, args.tables), args.output)


@_command("tables", "models", "--experiment", *_TRAINING_ARGS)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save a model, optionally after a hyperparameter search."""
    load_table = make_table_loader(spark, args.tables)
    trained_run = training.train_model(
        load_table, _registry(spark, args), _settings(args)
    ).run
    return create_small_df(spark, facts_to_rows(trained_run), MODEL_FACTS.schema)


@_command("tables", "models", "output", "--experiment", *_TRAINING_ARGS)
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a candidate model, promote it unless it underperforms, and export the selected run."""
    load_table = make_table_loader(spark, args.tables)
    model_export = deployment.ModelExport(spark, args.output)
    comparison = deployment.retrain_and_deploy(
        load_table, _registry(spark, args), model_export, _settings(args)
    )
    return create_small_df(
        spark, facts_to_rows(comparison.candidate), MODEL_FACTS.schema
    )


@_command("tables", "models", *_RUN_ARGS)
def refit(spark: SparkSession, args: Namespace) -> None:
    """Refit a run's leaf values on the latest tables and save the result as the current run."""
    registry = _registry(spark, args)
    maintenance.refit_run(
        make_table_loader(spark, args.tables), registry.load(args.run_id), registry
    )


@_command("models", *_RUN_ARGS)
def show_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a run's recorded parameters, split sizes and metrics."""
    saved_run = _registry(spark, args).load(args.run_id)
    return create_small_df(spark, facts_to_rows(saved_run), MODEL_FACTS.schema)


@_command("models", "output", *_RUN_ARGS)
def export(spark: SparkSession, args: Namespace) -> None:
    """Copy a run to another registry, such as the one that scoring jobs read."""
    ModelRegistry(spark, args.output).save(_registry(spark, args).load(args.run_id))


@_command("tables", "models", *_RUN_ARGS, "--features")
def importance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a run's most important features on its test split."""
    load_table = make_table_loader(spark, args.tables)
    return scoring.build_importance_report(
        load_table, _registry(spark, args), args.run_id, args.features
    )


@_command("tables", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS)
def score_book(spark: SparkSession, args: Namespace) -> None:
    """Score every application in the loan tables."""
    load_table = make_table_loader(spark, args.tables)
    scoring.score_portfolio(
        load_table, _registry(spark, args), args.output, args.run_id, _bands(args)
    )


@_command("csv", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS)
def score_delivery(spark: SparkSession, args: Namespace) -> None:
    """Score a delivery's applications using the history tables from the same delivery."""
    scoring.score_delivery(
        args.csv, _registry(spark, args), args.output, args.run_id, _bands(args)
    )


@_command(
    "requests",
    "models",
    "output",
    *_RUN_ARGS,
    *_RISK_BAND_ARGS,
    "--reasons",
    "--format",
)
def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Score a batch of JSON requests and write a probability, risk band and reasons for each."""
    requests_df = read_requests(spark, args.requests, args.format)
    registry = _registry(spark, args)
    bands = _bands(args)
    scoring.write_responses(
        requests_df, registry, args.output, args.run_id, args.reasons, bands
    )


@_command("query", "tables", "--save")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory containing its input tables."""
    result_df = discover_queries()[args.query](spark, args.tables)
    if args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


@_command("inbox", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS, *_STREAMING_ARGS)
def stream_responses(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score streaming requests and write responses with reasons."""
    return streaming_scoring.start_response_stream(
        _create_inbox(spark, args),
        _registry(spark, args),
        args.output,
        args.run_id,
        _bands(args),
    )


@_command("inbox", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS, "--format")
def measure_latency(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process pending requests as a stream and report median latency and throughput."""
    responder = TimedResponder(
        _registry(spark, args), args.output, args.run_id, _bands(args)
    )
    responder.start(
        Inbox(spark, args.inbox, file_format=args.format)
    ).awaitTermination()
    return (
        responder.latencies().groupBy("p50_latency_ms", "requests_per_second").count()
    )


@_command(
    "inbox", "models", "store", "output", *_RUN_ARGS, *_RISK_BAND_ARGS, *_STREAMING_ARGS
)
def stream_with_history(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score streaming requests enriched with history features from the feature store."""
    inbox = _create_inbox(spark, args)
    store = FeatureStore(spark, args.store)
    return streaming_scoring.score_with_history(
        inbox, _registry(spark, args), store, args.output, args.run_id, _bands(args)
    )


@_command(
    "inbox", "models", "output", "--experiment", *_RISK_BAND_ARGS, *_STREAMING_ARGS
)
def stream_rollover(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score each streaming request with the run that was deployed at its arrival time."""
    return streaming_scoring.score_across_deployments(
        _create_inbox(spark, args), _registry(spark, args), args.output, _bands(args)
    )


@_command("inbox", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS, *_STREAMING_ARGS)
def stream_monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily counts of scored, rejected and late requests."""
    return summaries.monitor_requests(
        _create_inbox(spark, args),
        _registry(spark, args),
        args.output,
        args.run_id,
        _bands(args),
    )


@_command("inbox", "models", "output", *_RUN_ARGS, *_RISK_BAND_ARGS, *_STREAMING_ARGS)
def stream_latest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the latest score for each caller-supplied application id."""
    return summaries.track_latest_scores(
        _create_inbox(spark, args),
        _registry(spark, args),
        args.output,
        args.run_id,
        _bands(args),
    )


@_command("history", "inbox", "output", *_STREAMING_ARGS)
def stream_rollup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update a history table's rollup features as new rows arrive."""
    rollup = _ROLLUP_BY_TABLE[args.history]
    return summaries.maintain_rollup(_create_inbox(spark, args), rollup, args.output)


@_command("source", "inbox", "output", "--every")
def stream_load(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append the CSV files of one source to its table as they land."""
    inbox = Inbox(spark, args.inbox, poll_interval=args.every)
    return streaming_ingest.ingest_stream(
        inbox, _SOURCE_BY_NAME[args.source], args.output
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom", description="Loan default analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _commands:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(), args)
    except (NoModelError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
