"""Clean a bank's raw tables, evaluate its card pilot and rank customers for the next wave."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from inspect import signature
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.jobs.evaluation import run_model_evaluation
from cohortkit.jobs.late_customers import run_customer_merge
from cohortkit.jobs.later_delivery import run_delivery_merge
from cohortkit.jobs.lookup import MAX_LIMIT, read_top_customers
from cohortkit.jobs.pilot import run_pilot_evaluation
from cohortkit.jobs.profiling import run_profiling
from cohortkit.jobs.promotion import run_registry_scoring, run_training
from cohortkit.jobs.refresh import run_refresh
from cohortkit.jobs.registration import register_outputs
from cohortkit.jobs.targeting import run_scoring, run_targeting
from cohortkit.jobs.wave import run_wave_planning, run_wave_readout
from cohortkit.queries.catalog import all_queries
from cohortkit.runtime import build_session
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.models import MODEL_SETTINGS
from cohortkit.sources.reports import write_report
from cohortkit.sources.silver import read_silver
from cohortkit.streaming.coverage import start_coverage_stream
from cohortkit.streaming.features import start_features_stream
from cohortkit.streaming.feed import Feed
from cohortkit.streaming.ownership import start_ownership_stream
from cohortkit.streaming.transactions import start_transactions_stream

# Maximum number of rows to print. Results are always written in full.
PREVIEW_ROWS = 50

_LOCATIONS = {
    "bronze": "folder with the five raw tables, or catalog:<database>",
    "tables": "folder with the five raw tables, or root of the cleaned ones",
    "customers": "Parquet file or folder with raw customer rows",
    "wave": "folder with a wave's raw assignments, cards and transactions",
    "registry": "folder of the model's numbered versions",
    "silver": "root of the cleaned tables",
    "gold": "root of the published ranking",
    "model": "folder of the saved model",
    "reports": "root of the reports; each gets a Parquet folder of its own name",
    "output": "root of what is written",
    "source": "folder in which raw Parquet files arrive",
    "state": "folder in which the stream keeps its progress",
}


def json_file(path: str) -> dict:
    """Load a local JSON file passed as a command-line argument."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise ArgumentTypeError(str(exc)) from exc


_OPTIONS = {
    **{name: {"required": True, "help": text} for name, text in _LOCATIONS.items()},
    "names": {
        "type": json_file,
        "help": "JSON file with the source's own table and column names",
    },
    "database": {"required": True, "help": "catalog database that gets the tables"},
    "control_date": {
        "type": datetime.fromisoformat,
        "help": "time zero of the controls (UTC)",
    },
    "period_days": {"type": int, "help": "days compared before and after time zero"},
    "pilot_campaign": {
        "help": "standard spelling of the campaign that announced the pilot"
    },
    "snapshot": {
        "type": datetime.fromisoformat,
        "help": "time at which candidates are scored",
    },
    "lookback_days": {"type": int, "help": "days of transactions behind the features"},
    "label_days": {"type": int, "help": "days within which a card counts as activated"},
    "calendar_days": {
        "action": "store_true",
        "help": "count active dates, not instants",
    },
    "holdout_share": {
        "type": float,
        "help": "share of the labelled rows kept out of training",
    },
    "seed": {"type": int, "help": "fixes which rows are held out or drawn"},
    "limit": {"help": f"number of customers, at most {MAX_LIMIT}"},
    "interval": {"help": "keep looking for files this often, such as '5 minutes'"},
    "max_files": {"type": int, "help": "the most files that one batch may take"},
    "version": {"type": int, "help": "model version to use instead of the current one"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "snapshot instead of the recommended one",
    },
    "query": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}

_FEATURES = ("snapshot", "lookback_days", "label_days", "calendar_days")
_PERIODS = ("control_date", "period_days", "pilot_campaign", "calendar_days")
_FEED = ("source", "state", "interval", "max_files")


class Command(NamedTuple):
    """A CLI subcommand with its help text, options and handler."""

    purpose: str
    options: Sequence[str]
    run: Callable[[SparkSession, Namespace], object]


def _build_feed(args: Namespace) -> Feed:
    return Feed(args.source, args.state, args.interval, args.max_files)


def _get_top_customers_json(spark: SparkSession, args: Namespace) -> str:
    top_customers = read_top_customers(spark, args.gold, args.limit).collect()
    return json.dumps([customer.asDict() for customer in top_customers], indent=2)


def _write_query_report(spark: SparkSession, args: Namespace) -> DataFrame:
    query = all_queries()[args.query]
    settings = [args.settings] if "settings" in signature(query).parameters else []
    return write_report(query(spark, args.tables, *settings), args.reports, args.query)


COMMANDS = {
    "profile": Command(
        "profile a raw delivery",
        ["bronze", "reports", "names"],
        lambda spark, args: run_profiling(spark, args.bronze, args.reports, args.names),
    ),
    "clean": Command(
        "clean a raw delivery into Silver",
        ["bronze", "silver", "names"],
        lambda spark, args: run_cleaning(spark, args.bronze, args.silver, args.names),
    ),
    "merge-customers": Command(
        "merge later customers into Silver and correct the orphan flags",
        ["customers", "silver", "names"],
        lambda spark, args: run_customer_merge(
            spark, args.customers, args.silver, args.names
        ),
    ),
    "merge-delivery": Command(
        "merge later cards and transactions into Silver, whatever columns they add",
        ["wave", "silver"],
        lambda spark, args: run_delivery_merge(spark, args.wave, args.silver),
    ),
    "evaluate-pilot": Command(
        "compare activity before and after the pilot",
        ["silver", "reports", *_PERIODS],
        lambda spark, args: run_pilot_evaluation(
            spark, args.silver, args.reports, args.settings
        ),
    ),
    "evaluate-model": Command(
        "test the activation model against the baseline on a holdout",
        ["silver", "reports", "holdout_share", "seed", *_FEATURES],
        lambda spark, args: run_model_evaluation(
            spark, args.silver, args.reports, args.settings
        ),
    ),
    "target": Command(
        "train the model and publish the ranking",
        ["silver", "gold", "model", *_FEATURES],
        lambda spark, args: run_targeting(
            spark, args.silver, args.gold, args.model, args.settings
        ),
    ),
    "score": Command(
        "publish the ranking with a saved model",
        ["silver", "gold", "model", "snapshot"],
        lambda spark, args: run_scoring(
            spark, args.silver, args.gold, args.model, args.settings
        ),
    ),
    "train": Command(
        "add a model version to a registry, and promote it if it ranks better",
        ["silver", "registry", "holdout_share", "seed", *MODEL_SETTINGS],
        lambda spark, args: run_training(
            spark, args.silver, args.registry, args.settings
        ),
    ),
    "score-version": Command(
        "publish the ranking with a registry's current or a named model version",
        ["silver", "gold", "registry", "version", "snapshot"],
        lambda spark, args: run_registry_scoring(
            spark, args.silver, args.gold, args.registry, args.version, args.settings
        ),
    ),
    "plan-wave": Command(
        "rank, publish and allocate the candidates at the latest date that the feed covers",
        ["silver", "output", "as_of", "seed", *MODEL_SETTINGS],
        lambda spark, args: run_wave_planning(
            spark, args.silver, args.output, args.as_of, args.settings
        ),
    ),
    "evaluate-wave": Command(
        "compare the arms of a finished wave",
        ["wave", "reports", "period_days", "label_days", "calendar_days"],
        lambda spark, args: run_wave_readout(
            spark, args.wave, args.reports, args.settings
        ),
    ),
    "top": Command(
        "print the first customers of the published ranking as JSON",
        ["gold", "limit"],
        _get_top_customers_json,
    ),
    "refresh": Command(
        "clean, train and publish in one run",
        ["bronze", "output", "names", *_FEATURES],
        lambda spark, args: run_refresh(
            spark, args.bronze, args.output, args.settings, args.names
        ),
    ),
    "register": Command(
        "name the Silver tables and the ranking in the catalog",
        ["database", "silver", "gold"],
        lambda spark, args: register_outputs(
            spark, args.database, args.silver, args.gold
        ),
    ),
    "stream-transactions": Command(
        "keep the Silver transactions current",
        [*_FEED, "silver"],
        lambda spark, args: start_transactions_stream(
            spark, _build_feed(args), read_silver(spark, args.silver), args.silver
        ),
    ),
    "stream-coverage": Command(
        "keep the monthly figures of the transaction feed current",
        [*_FEED, "output"],
        lambda spark, args: start_coverage_stream(
            spark, _build_feed(args), args.output
        ),
    ),
    "stream-ownership": Command(
        "keep each holder's card segment current",
        [*_FEED, "output"],
        lambda spark, args: start_ownership_stream(
            spark, _build_feed(args), args.output
        ),
    ),
    "stream-features": Command(
        "keep the candidates' look-back features current",
        [*_FEED, "silver", "output", "snapshot", "lookback_days", "calendar_days"],
        lambda spark, args: start_features_stream(
            spark,
            _build_feed(args),
            read_silver(spark, args.silver),
            args.output,
            args.settings,
        ),
    ),
    "analyze": Command(
        "run one analysis and store its result",
        ["query", "tables", "reports", *(field.name for field in fields(Settings))],
        _write_query_report,
    ),
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the ``command`` and its options, and build ``settings`` from them."""
    parser = ArgumentParser(prog="cohortkit", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    defaults = {field.name: getattr(DEFAULTS, field.name) for field in fields(Settings)}
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(**defaults)
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.settings = Settings(**{name: getattr(args, name) for name in defaults})
    except ValueError as exc:
        parser.error(str(exc))
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print its result."""
    result = COMMANDS[args.command].run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=False)
    else:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session and run one command. Progress is logged to standard error."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    run(build_session(f"cohortkit {args.command}"), args)
