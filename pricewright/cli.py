"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.listings.categories import category_classifier, standard_rules
from pricewright.listings.store import ListingStore
from pricewright.models.features import FEATURES, LEAKING_FEATURES, features_without
from pricewright.models.price_models import ModelSettings
from pricewright.models.saved import SavedModels
from pricewright.plans.cleaning import (
    read_prepared,
    refresh_clean_listings,
    rules_fingerprint,
    write_clean_listings,
)
from pricewright.plans.loading import load_feeds
from pricewright.plans.merging import merge_updates
from pricewright.plans.promotion import load_active_models, retrain_and_promote
from pricewright.plans.reporting import write_listing_reports, write_model_reports
from pricewright.plans.scoring import score_offers, score_requests
from pricewright.plans.study import run_study
from pricewright.queries import cleaning, models, pricing, reports, streams
from pricewright.reports.quality import count_records_by_file
from pricewright.session import build_session
from pricewright.sources.feeds import stream_records
from pricewright.sources.tables import (
    LISTING_SCHEMA,
    REQUEST_SCHEMA,
    UPDATE_SCHEMA,
    stream_parquet,
)
from pricewright.sources.versioned import read_output
from pricewright.streaming.feeds import FeedLoader
from pricewright.streaming.job import StreamJob
from pricewright.streaming.listings import (
    CategoryPriceAggregator,
    DailyPriceAggregator,
    UpdateCleaner,
    UpdateMerger,
)
from pricewright.streaming.pricing import (
    ModelErrorMonitor,
    RequestErrorMonitor,
    RequestScorer,
)

QUERIES = {
    name: query
    for module in (cleaning, reports, models, pricing, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of <table>.parquet files"},
    "--feeds": {"required": True, "help": "folder of CSV files, gzipped or not"},
    "--listings": {"required": True, "help": "table of raw listings"},
    "--updates": {"required": True, "help": "table of later sightings"},
    "--requests": {"required": True, "help": "table of typed price requests"},
    "--models": {"required": True, "help": "folder of saved models"},
    "--store": {"required": True, "help": "folder of the stored listings"},
    "--output": {"required": True, "help": "folder to write to"},
    "--rules": {"help": "table of keyword rules (default: the standard rules)"},
    "--save": {"help": "new Parquet folder for the whole result"},
    "--every": {"help": "keep running, with an interval such as '1 minute'"},
    "--leak-free": {
        "action": "store_true",
        "help": "omit the features computed from the target",
    },
}
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _load_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_output(spark, args.rules) if args.rules else standard_rules(spark)


def _load_models(spark: SparkSession, args: Namespace) -> SavedModels:
    return load_active_models(spark, args.models)


@_register_command(
    "study", "--feeds", "--requests", "--output", "--rules", "--leak-free"
)
def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, clean, report, train and price, resuming where an earlier run stopped."""
    rules = _load_rules(spark, args)
    settings = _build_model_settings(args)
    return run_study(spark, args.feeds, args.requests, args.output, rules, settings)


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        features_without(*LEAKING_FEATURES) if args.leak_free else FEATURES
    )


@_register_command("load", "--feeds", "--output")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV feeds into the raw table."""
    return count_records_by_file(load_feeds(spark, args.feeds, args.output).read())


@_register_command("report", "--listings", "--output", "--rules")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the clean table and the eight exploratory reports."""
    listings = read_output(spark, args.listings)
    clean_table = write_clean_listings(listings, _load_rules(spark, args), args.output)
    return write_listing_reports(listings, clean_table.read(), f"{args.output}/reports")


@_register_command("train", "--listings", "--output", "--rules", "--leak-free")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the clean table, train and save the models, and write the six model reports."""
    listings = read_output(spark, args.listings)
    rules = _load_rules(spark, args)
    prepared = read_prepared(
        write_clean_listings(listings, rules, args.output), listings
    )
    saved_models = SavedModels.train(
        prepared, rules, f"{args.output}/models", _build_model_settings(args)
    )
    write_model_reports(saved_models, f"{args.output}/reports")
    return saved_models.comparison


@_register_command("score", "--requests", "--models", "--output")
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table of price requests."""
    saved_models = _load_models(spark, args)
    return score_requests(read_output(spark, args.requests), saved_models, args.output)


@_register_command("predict", "--updates", "--models", "--output")
def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict prices for new offers."""
    saved_models = _load_models(spark, args)
    return score_offers(read_output(spark, args.updates), saved_models, args.output)


@_register_command("merge", "--listings", "--updates", "--store")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert updates into the listing store, which is initialized from --listings."""
    merge_updates(
        read_output(spark, args.listings), read_output(spark, args.updates), args.store
    )


@_register_command("refresh", "--store", "--output", "--rules")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Refresh the clean table from the listing store and list the changes."""
    return refresh_clean_listings(
        ListingStore(spark, args.store), _load_rules(spark, args), args.output
    )


@_register_command("promote", "--store", "--models", "--output", "--rules")
def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on the stored listings and promote the better models; then use --output as --models."""
    store = ListingStore(spark, args.store)
    rules = _load_rules(spark, args)
    input_fingerprint = f"{store.state()} {rules_fingerprint(rules)}"
    return retrain_and_promote(
        _load_models(spark, args), store.read(), rules, args.output, input_fingerprint
    )


@_register_command("query", "name", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
        return spark.read.parquet(args.save)
    return result


def _run_streaming_job(job: StreamJob, path: str, schema: str, args: Namespace) -> None:
    job.start(stream_parquet(job.spark, path, schema), args.every).awaitTermination()


@_register_command("stream-feeds", "--feeds", "--output", "--every")
def _stream_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load CSV feeds as they land."""
    job = FeedLoader(spark, args.output)
    job.start(stream_records(spark, args.feeds), args.every).awaitTermination()


@_register_command(
    "stream-clean", "--updates", "--listings", "--output", "--rules", "--every"
)
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean and classify incoming updates using the trim bounds of --listings."""
    classifier = category_classifier(_load_rules(spark, args))
    job = UpdateCleaner(read_output(spark, args.listings), classifier, args.output)
    _run_streaming_job(job, args.updates, UPDATE_SCHEMA, args)


@_register_command("stream-merge", "--updates", "--listings", "--store", "--every")
def _stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming updates into the listing store, which is initialized from --listings."""
    job = UpdateMerger(spark, args.store)
    job.store.create(read_output(spark, args.listings))
    _run_streaming_job(job, args.updates, UPDATE_SCHEMA, args)


@_register_command(
    "stream-category-prices", "--listings", "--output", "--rules", "--every"
)
def _stream_category_prices(spark: SparkSession, args: Namespace) -> None:
    """Aggregate counts and prices per category as listings arrive."""
    job = CategoryPriceAggregator(
        category_classifier(_load_rules(spark, args)), args.output
    )
    _run_streaming_job(job, args.listings, LISTING_SCHEMA, args)


@_register_command("stream-daily-prices", "--updates", "--output", "--rules", "--every")
def _stream_daily_prices(spark: SparkSession, args: Namespace) -> None:
    """Aggregate daily prices and discounts per category."""
    job = DailyPriceAggregator(
        category_classifier(_load_rules(spark, args)), args.output
    )
    _run_streaming_job(job, args.updates, UPDATE_SCHEMA, args)


@_register_command("stream-score", "--requests", "--models", "--output", "--every")
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score requests as they arrive."""
    job = RequestScorer(_load_models(spark, args), args.output)
    _run_streaming_job(job, args.requests, REQUEST_SCHEMA, args)


@_register_command("stream-request-errors", "--requests", "--output", "--every")
def _stream_request_errors(spark: SparkSession, args: Namespace) -> None:
    """Track hourly counts of requests and field validation failures."""
    _run_streaming_job(
        RequestErrorMonitor(spark, args.output), args.requests, REQUEST_SCHEMA, args
    )


@_register_command(
    "stream-model-errors", "--updates", "--models", "--output", "--every"
)
def _stream_model_errors(spark: SparkSession, args: Namespace) -> None:
    """Track the saved models' daily prediction errors on incoming offers."""
    job = ModelErrorMonitor(_load_models(spark, args), args.output)
    _run_streaming_job(job, args.updates, UPDATE_SCHEMA, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    parser = ArgumentParser(
        "pricewright", description="Price analytics for product listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
