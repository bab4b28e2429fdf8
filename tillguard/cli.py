"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters.

Payment data is confidential, so jobs print at most a summary. Only ``query`` prints rows, and only with ``--show``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import (
    exchange,
    ingestion,
    publishing,
    results,
    scoring,
    studies,
    training,
)
from tillguard.model.training import NoExamplesError
from tillguard.model.trees import BoostingParams
from tillguard.queries.catalog import all_queries
from tillguard.session import build_session, object_store_settings
from tillguard.sources.registry import ModelNotFoundError, ModelStore
from tillguard.sources.stored import StoredTable, compact
from tillguard.sources.tables import SchemaError
from tillguard.sources.topics import Topic, open_topic
from tillguard.streaming import system
from tillguard.streaming.capacity import measure_capacity
from tillguard.streaming.cleaning import LiveCleaning, LiveMerge
from tillguard.streaming.decisions import ResultDeduplicator
from tillguard.streaming.losses import LossMonitor
from tillguard.streaming.monitors import RejectRateMonitor, ThroughputMonitor
from tillguard.streaming.precision import PrecisionMonitor
from tillguard.streaming.requests import RequestScorer
from tillguard.streaming.scorer import Scorer

# These errors describe invalid job input, so the command exits without a traceback.
_INPUT_ERRORS = (
    SchemaError,
    ModelNotFoundError,
    NoExamplesError,
    scoring.InvalidRequestError,
)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    show: int = 0,
) -> None:
    """Run a named query on a directory of input tables; write the result to ``output`` and/or print ``show`` rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}."
        )
    if not output and not show:
        raise SystemExit("Give --output, --show or both.")
    result_df = queries[name](spark, data_dir)
    if output:
        table = StoredTable(spark, output)
        table.replace(result_df)
        result_df = table.read()
    if show:
        result_df.show(show, truncate=False)


SILENT_JOBS = {
    "load": ingestion.load,
    "prepare": ingestion.prepare,
    "merge": ingestion.merge_deliveries,
    "snapshot": ingestion.snapshot,
    "compact": compact,
    "fit-holdout": training.fit_with_holdout,
    "fit-threshold": training.fit_with_threshold,
    "score": scoring.score_table,
    "answer": scoring.answer_requests,
    "replay": publishing.replay,
    "backfill": publishing.backfill,
    "repair": results.repair_results,
    "archive": results.archive_scores,
    "launch": system.launch,
    "serve": system.serve,
    "query": run_query,
}
SUMMARY_JOBS = {
    "audit": ingestion.audit_cleaning,
    "answer-one": scoring.answer_one,
    "fit": training.fit,
    "refit": training.refit,
    "retrain": training.retrain,
    "export-pipeline": exchange.export_pipeline,
    "import-pipeline": exchange.import_pipeline,
    "import-runs": exchange.import_runs,
    "study-outliers": studies.outlier_rule_effect,
    "study-features": studies.feature_ablation,
    "study-size": studies.learning_curve,
    "study-refits": studies.walk_forward,
    "capacity": measure_capacity,
    "rehearse": system.rehearse,
}
STREAMING_JOBS = {
    "stream-score": Scorer,
    "stream-answer": RequestScorer,
    "stream-clean": LiveCleaning,
    "stream-merge": LiveMerge,
    "stream-decisions": ResultDeduplicator,
    "stream-throughput": ThroughputMonitor,
    "stream-rejects": RejectRateMonitor,
    "stream-precision": PrecisionMonitor,
    "stream-losses": LossMonitor,
}
COMMANDS = SILENT_JOBS | SUMMARY_JOBS | STREAMING_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session. Streaming commands block until the query terminates."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillguard").setLevel(logging.INFO)
    settings = object_store_settings(options.s3_endpoint) if options.s3_endpoint else {}
    spark = build_session(f"tillguard {options.command}", settings | dict(options.conf))
    try:
        _run_command(spark, options)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"tillguard {options.command}: {error}") from None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillguard", description="Card-payment fraud detection on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// locations"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--interval",
                default="0 seconds",
                help="least time between batches: '15 minutes'",
            )
            subparser.add_argument(
                "--catch-up",
                action="store_true",
                help="stop once what has arrived is processed",
            )
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job = COMMANDS[options.command]
    result = job(
        spark,
        **{
            parameter.name: _resolve_argument(spark, options, parameter)
            for parameter in _get_job_parameters(job)
        },
    )
    if options.command in STREAMING_JOBS:
        query = (
            result.catch_up() if options.catch_up else result.start(options.interval)
        )
        query.awaitTermination()
    elif options.command in SUMMARY_JOBS:
        _print_summary(result)


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_boosting_params(text: str) -> BoostingParams:
    max_depth, max_iter, subsampling_rate = text.split(",")
    return BoostingParams(int(max_depth), int(max_iter), float(subsampling_rate))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Maps each parameter type to its parsing function and a format hint for the help text.
_ARGUMENT_PARSERS = {
    str: (str, ""),
    int: (int, ""),
    float: (float, ""),
    datetime: (_parse_datetime, ": an ISO date or time, UTC unless it has a zone"),
    Topic: (open_topic, ": a folder, or kafka://host:port/topic"),
    BoostingParams: (
        _parse_boosting_params,
        ": depth,trees,subsampling rate, like 5,20,1",
    ),
}

# Help text is keyed by parameter name, since each name has the same meaning in every job.
_OPTION_HELP = {
    "alerts": "where alerts are published",
    "batch_size": "the most messages to send",
    "batches": "the number of equal micro-batches to measure",
    "body": "a JSON object with a transaction's first seven fields",
    "checkpoint": "the stream's checkpoint; inside the output by default",
    "current": "the table that merge keeps",
    "data": "the transactions to learn from",
    "data_dir": "the folder of input tables",
    "deliveries": "the delivered transactions, with their batch_time",
    "experiment": "the name under which runs are logged and compared",
    "export": "the exported CSV file",
    "fence_width": "how many interquartile ranges above the third quartile an amount may be",
    "grid": "the points to search",
    "history": "the raw transactions",
    "limit": "the loss that a month may have",
    "min_precision": "the least share of fraud among declined payments",
    "model_path": "the model to use; the newest by default",
    "model_store": "the table of saved models",
    "name": "the query to run",
    "output": "where the job keeps its tables",
    "params": "the point to fit",
    "pipeline": "the folder of the MLlib pipeline",
    "pipelines": "a folder in which the model is also published as an MLlib pipeline",
    "prepared": "the data has no repeats, as after prepare or snapshot, so it needs no shuffle",
    "quarantine": "where removed rows are kept",
    "rates": "the required messages per second",
    "recording": "the recorded input topic",
    "requests": "the scoring requests",
    "results": "the result topic",
    "run_id": "the name of the scoring model in the archive",
    "run_log": "the table of training runs",
    "seed": "makes the draw repeatable",
    "shares": "the shares of the history to train on",
    "show": "the number of rows to print",
    "sink": "where results are published",
    "source": "what to read",
    "table": "the stored table",
    "target": "where to write",
    "test_start": "payments from then on are for testing",
    "until": "leave out later deliveries",
    "validation_start": "payments from then until the test start set the threshold",
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "model":
        subparser.add_argument(
            "--model-store", required=True, help=_OPTION_HELP["model_store"]
        )
        subparser.add_argument("--model-path", help=_OPTION_HELP["model_path"])
    elif parameter.annotation is bool:
        subparser.add_argument(
            flag, action="store_true", help=_OPTION_HELP[parameter.name]
        )
    else:
        arg_type = next(
            t
            for t in _ARGUMENT_PARSERS
            if parameter.annotation in (t, t | None, Sequence[t])
        )
        parse_fn, format_hint = _ARGUMENT_PARSERS[arg_type]
        subparser.add_argument(
            flag,
            type=parse_fn,
            nargs="+" if parameter.annotation == Sequence[arg_type] else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=_OPTION_HELP[parameter.name] + format_hint,
        )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    if parameter.name == "model":
        return ModelStore(spark, options.model_store).load(options.model_path)
    return getattr(options, parameter.name)


def _print_summary(summary: DataFrame | str | float | None) -> None:
    if isinstance(summary, DataFrame):
        summary.show(summary.count(), truncate=False)
    elif summary is not None:
        print(summary)
