"""Command-line interface: ``python -m shelfcast <command> ...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfcast.operators.cleaning import DataDictionary, prune_sales
from shelfcast.plans.backtest import (
    ensemble_forecaster,
    linear_forecaster,
    walk_forward,
)
from shelfcast.plans.end_to_end import forecast_from_csv
from shelfcast.plans.forecasting import run_forecast
from shelfcast.plans.preparation import ScoringState, run_preparation
from shelfcast.plans.request_files import score_request_csv
from shelfcast.plans.training import (
    export_leaves,
    is_trained,
    load_ensemble,
    build_model_report,
    run_training,
)
from shelfcast.session import build_session
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.provenance import record_or_verify_provenance
from shelfcast.sources.stored_table import StoredTable

Command = Callable[[SparkSession, argparse.Namespace], None]

FORECASTERS = {"ensemble": ensemble_forecaster, "linear": linear_forecaster}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """From CSV folders to the published forecast; resumes after a stop."""
    forecast_from_csv(spark, args.input, args.output, args.models, args.settings)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the features of a sales table and train the ensemble; resumes after a stop."""
    model_dir = Location(spark, args.models)
    record_or_verify_provenance(
        model_dir,
        [path for path in (args.sales, args.vocabulary) if path],
        args.settings,
    )
    dictionary = (
        DataDictionary.from_csv(spark, args.dictionary) if args.dictionary else None
    )
    vocabulary_df = spark.read.parquet(args.vocabulary) if args.vocabulary else None
    sales_df = spark.read.parquet(args.sales)
    training_data = run_preparation(
        sales_df, model_dir, args.settings, dictionary, vocabulary_df
    )
    if not is_trained(model_dir):
        run_training(training_data, model_dir)


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast a table of requests with a stored ensemble, and publish the result."""
    model_dir = Location(spark, args.models)
    state = ScoringState.load(model_dir)
    ensemble = load_ensemble(model_dir, state.settings)
    run_forecast(
        state, ensemble, spark.read.parquet(args.requests), Location(spark, args.output)
    )


def answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a forecast for each request CSV file, from a stored ensemble."""
    score_request_csv(spark, args.csv, args.models, args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each stored model's best round and held-out error, and whether the cap stopped it."""
    key_cols = ["member", "measure", "time_step", "fold"]
    metric_cols = [
        "best_round",
        "round_cap",
        "stopped_by_cap",
        "val_mae",
        "baseline_mae",
    ]
    report_df = build_model_report(Location(spark, args.models)).select(
        *key_cols, *metric_cols
    )
    report_df.orderBy(key_cols).show(report_df.count(), truncate=False)


def leaves(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every leaf of a stored ensemble, with its conditions and value, as a Parquet table."""
    export_leaves(Location(spark, args.models), Location(spark, args.output) / "leaves")


def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain over expanding windows of a sales table, and store the report."""
    sales_df = prune_sales(spark.read.parquet(args.sales), args.settings.measures)
    report_df = walk_forward(sales_df, FORECASTERS[args.forecaster], args.settings)
    StoredTable(Location(spark, args.output) / "backtest").replace(report_df).show()


def parse_settings(text: str) -> Settings:
    """Parse a JSON object into ``Settings``."""
    try:
        return Settings.from_dict(json.loads(text))
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


OPTIONS = {
    "input": {"required": True, "help": "folder with the CSV folders train and test"},
    "sales": {"required": True, "help": "Parquet table of sales"},
    "requests": {
        "required": True,
        "help": "Parquet table of items and months to forecast",
    },
    "csv": {
        "required": True,
        "help": "CSV file of requests, or a folder of such files",
    },
    "models": {"required": True, "help": "folder of the fitted tables and models"},
    "output": {"required": True, "help": "folder for the result"},
    "dictionary": {"help": "CSV data dictionary to check the sales columns against"},
    "vocabulary": {
        "help": "Parquet table of item codes, used instead of fitting new ones"
    },
    "forecaster": {"choices": list(FORECASTERS), "default": "ensemble"},
    "settings": {
        "type": parse_settings,
        "default": Settings(),
        "help": 'JSON object of settings, such as {"trees": {"deep": {"rate": 0.05}}}',
    },
}
COMMANDS: dict[Command, tuple[str, ...]] = {
    run: ("input", "models", "output", "settings"),
    train: ("sales", "models", "dictionary", "vocabulary", "settings"),
    forecast: ("requests", "models", "output"),
    answer: ("csv", "models", "output"),
    report: ("models",),
    leaves: ("models", "output"),
    backtest: ("sales", "output", "forecaster", "settings"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Forecast monthly demand."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in options:
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args.command(build_session(), args)
