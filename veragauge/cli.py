"""Command-line interface for running batch jobs, streaming queries and reports."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from veragauge.jobs import (
    audit,
    database_sync,
    generation,
    ingest,
    loading,
    reporting,
    training,
)
from veragauge.operators import cleaning, prompts
from veragauge.operators.inference import CONNECTION_ERRORS, Endpoints
from veragauge.plans.index import PLANS
from veragauge.session import build_session
from veragauge.sources import catalog, inputs
from veragauge.sources.database import Database
from veragauge.sources.tables import GRAINS
from veragauge.sources.warehouse import Warehouse
from veragauge.streaming import ingest as live_ingest
from veragauge.streaming import monitors


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARGS = {"nargs": "+", "default": [], "type": _assignment}
_DEFAULT_GENERATION_CONFIG = generation.Pace()
_GENERATION_OPTIONS = (
    *("input", "primary", "fallback", "connection-errors", "template"),
    *("tasks", "concurrency", "commit-calls", "commit-seconds"),
)
_OPTIONS = {
    "input": {"required": True, "help": "folder of the input tables"},
    "output": {"required": True, "help": "folder of the warehouse to write to"},
    "grain": {
        "choices": list(GRAINS),
        "default": "month",
        "help": "partitions of new tables",
    },
    "sheet": {"required": True, "help": "CSV file of true prices, one column per area"},
    "month-column": {"default": "mon_yr", "help": "header of the sheet's month labels"},
    "movies": {"required": True, "help": "CSV file or folder of films"},
    "critics": {"required": True, "help": "CSV file or folder of critics' reviews"},
    "since": {"required": True, "help": "first month to estimate, as YYYY-MM"},
    "reuse": {"action": "store_true", "help": "use what an earlier run learned"},
    "primary": {"required": True, "help": "endpoint function, as module:name"},
    "fallback": {"help": "endpoint function for when the primary cannot be reached"},
    "connection-errors": {
        "nargs": "+",
        "default": [],
        "help": "further ones, as module:Class",
    },
    "template": {
        "type": Path,
        "help": "file with the prompt, in which {column} is filled in",
    },
    "tasks": {"type": int, "help": "tasks that call at once; by default one per core"},
    "concurrency": {
        "type": int,
        "default": _DEFAULT_GENERATION_CONFIG.concurrency,
        "help": "calls in flight per task",
    },
    "commit-calls": {
        "type": int,
        "default": _DEFAULT_GENERATION_CONFIG.commit_calls,
        "help": "per task and commit",
    },
    "commit-seconds": {
        "type": float,
        "default": _DEFAULT_GENERATION_CONFIG.commit_seconds,
        "help": "for fast calls",
    },
    "rename": {
        **_KEY_VALUE_ARGS,
        "metavar": "THEIRS=OURS",
        "help": "other names of film or critic columns",
    },
    "tables": {
        **_KEY_VALUE_ARGS,
        "metavar": "OURS=THEIRS",
        "help": "what the database calls the tables",
    },
    "param": {**_KEY_VALUE_ARGS, "metavar": "NAME=VALUE"},
    "query": {"required": True, "help": "SQL, in which :name stands for a --param"},
    "url": {"required": True, "help": "JDBC address of the database"},
    "properties": {"type": Path, "help": "JSON file of connection properties"},
    "database": {"default": "veragauge", "help": "catalog database to publish in"},
    "arrivals": {"required": True, "help": "folder in which Parquet files arrive"},
    "every": {"help": 'keep running at this interval, such as "1 minute"'},
    "name": {"required": True, "choices": sorted(PLANS), "metavar": "REPORT"},
    "table": {"required": True, "help": "name of a table in the warehouse"},
    "where": {**_KEY_VALUE_ARGS, "metavar": "COLUMN=VALUE"},
    "year": {"help": "only the months of this year"},
    "title": {"help": "only this film, in any case and padding"},
    "order-by": {
        "nargs": "+",
        "metavar": "KEY",
        "help": 'such as model or "month desc"',
    },
    "rows": {"type": int, "default": 20},
    "last": {"action": "store_true", "help": "take the rows from the end of the order"},
    "to": {"required": True, "help": "new folder to write plain files to"},
    "format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
}

_COMMANDS: dict[Callable, Sequence[str]] = {}


@dataclass(frozen=True)
class _Run:
    spark: SparkSession
    args: argparse.Namespace
    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        return inputs.read_table(self.spark, self.args.input, name)

    def read_prices(self) -> tuple[DataFrame, DataFrame]:
        return inputs.read_prices(self.spark, self.args.input)

    def history(self, name: str) -> DataFrame | None:
        """Return the input table used to seed a new warehouse table, or None if it is missing."""
        return (
            self.read(name)
            if inputs.has_table(self.spark, self.args.input, name)
            else None
        )

    def arrivals(self, name: str) -> DataFrame:
        return inputs.read_table_stream(self.spark, self.args.arrivals, name)

    def endpoints(self) -> Endpoints:
        names = (self.args.primary, self.args.fallback)
        errors = (
            *CONNECTION_ERRORS,
            *map(pkgutil.resolve_name, self.args.connection_errors),
        )
        return Endpoints(
            *map(pkgutil.resolve_name, filter(None, names)), connection_errors=errors
        )

    def calling(self, default_template: str) -> tuple[Endpoints, str, generation.Pace]:
        """Return the endpoints, prompt template and configuration for a generation job."""
        args = self.args
        template = args.template.read_text() if args.template else default_template
        config = generation.Pace(
            args.tasks, args.concurrency, args.commit_calls, args.commit_seconds
        )
        return self.endpoints(), template, config


def _command(*options: str) -> Callable:
    def register(handler: Callable[[_Run], None]) -> Callable[[_Run], None]:
        _COMMANDS[handler] = (*options, "output", "grain")
        return handler

    return register


@_command(*_GENERATION_OPTIONS)
def generate_prices(run: _Run) -> None:
    """Send the requests in price_specs to a model endpoint and store the responses."""
    generation_args = run.calling(prompts.PRICE_TEMPLATE)
    generation.generate_price_responses(
        run.warehouse, run.read("price_specs"), *generation_args
    )


@_command(*_GENERATION_OPTIONS)
def generate_reviews(run: _Run) -> None:
    """Request reviews of every movie from each review model and store the responses."""
    movies = run.read("movies")
    registry = run.read("model_registry")
    generation_args = run.calling(prompts.REVIEW_TEMPLATE)
    generation.generate_review_responses(
        run.warehouse, movies, registry, *generation_args
    )


@_command("input")
def ingest_price_responses(run: _Run) -> None:
    """Upsert raw price responses into the price table."""
    run.warehouse.prices(run.history("generated_prices"))
    ingest.ingest_price_responses(run.warehouse, run.read("price_responses"))


@_command("input")
def ingest_price_payloads(run: _Run) -> None:
    """Upsert price service payloads into the price table."""
    ingest.ingest_price_payloads(run.warehouse, run.read("price_payloads"))


@_command("input")
def ingest_review_responses(run: _Run) -> None:
    """Append raw review responses to the review table."""
    run.warehouse.reviews(run.history("reviews"))
    ingest.ingest_review_responses(run.warehouse, run.read("review_responses"))


@_command("input")
def ingest_review_payloads(run: _Run) -> None:
    """Append review service payloads to the review table."""
    run.warehouse.reviews(run.history("reviews"))
    ingest.ingest_review_payloads(run.warehouse, run.read("review_payloads"))


@_command("input")
def price_run_cycle(run: _Run) -> None:
    """Ingest raw price responses, then audit and score the affected runs."""
    run.warehouse.prices(run.history("generated_prices"))
    run.warehouse.audit_log(run.history("quality_audit"))
    ingest.price_run_cycle(
        run.warehouse, run.read("price_responses"), run.read("actual_prices")
    )


@_command("input", "rename")
def review_run_cycle(run: _Run) -> None:
    """Ingest raw review responses, report anomalous ratings and score each model against critics."""
    input_dir = run.args.input
    benchmark_tables = ("movies", "critic_reviews")
    inputs.require_inputs(run.spark, input_dir, ["review_responses", *benchmark_tables])
    raw_dfs = (
        inputs.read_table(run.spark, input_dir, name, as_written=True)
        for name in benchmark_tables
    )
    movies, critic_reviews = (
        df.withColumnsRenamed(dict(run.args.rename)) for df in raw_dfs
    )
    run.warehouse.reviews(run.history("reviews"))
    ingest.review_run_cycle(
        run.warehouse, run.read("review_responses"), movies, critic_reviews
    )


@_command("input", "sheet", "month-column")
def load_ground_truth(run: _Run) -> None:
    """Overwrite the ground truth table with the valid prices from a CSV file."""
    area_map = run.read("area_map")
    loading.load_ground_truth(
        run.warehouse, run.args.sheet, area_map, run.args.month_column
    )


@_command("movies", "critics", "rename")
def load_critic_benchmark(run: _Run) -> None:
    """Overwrite the critic benchmark with cleaned scores from the movie and critic review CSVs."""
    args = run.args
    loading.load_critic_benchmark(
        run.warehouse, args.movies, args.critics, dict(args.rename)
    )


@_command("input")
def audit_runs(run: _Run) -> None:
    """Add each run's missing null and range checks to the audit log."""
    audit_log = run.warehouse.audit_log(run.history("quality_audit"))
    audit.audit_runs(audit_log, run.read("generated_prices"))


@_command()
def migrate_audit_log(run: _Run) -> None:
    """Migrate the audit log to the newer schema."""
    audit.migrate_audit_log(run.warehouse.audit_log())


@_command("input", "sheet", "month-column")
def kpi_report(run: _Run) -> None:
    """Reload ground truth, write all KPI reports, audit the runs and show the model leaderboard."""
    args = run.args
    run.warehouse.audit_log(run.history("quality_audit"))
    leaderboard = reporting.kpi_report(
        run.warehouse, args.input, args.sheet, args.month_column
    )
    leaderboard.orderBy("accuracy_rank").show(truncate=False)


@_command("input")
def price_error_analysis(run: _Run) -> None:
    """Write the monthly comparison, per-run accuracy and per-model error reports."""
    reporting.price_error_analysis(run.warehouse, *run.read_prices())


@_command("input")
def rating_analysis(run: _Run) -> None:
    """Write out-of-range ratings, outliers and the per-model rating report."""
    reporting.rating_analysis(run.warehouse, run.read("reviews"))


@_command("input")
def quarantine_unreliable_runs(run: _Run) -> None:
    """Split the prices into trusted and quarantined runs."""
    reporting.quarantine_unreliable_runs(run.warehouse, *run.read_prices())


@_command("input", "since", "reuse")
def correct_prices(run: _Run) -> None:
    """Write corrected_prices: prices adjusted for each model's bias in earlier months."""
    actual = None if run.args.reuse else run.read("actual_prices")
    generated = run.read("generated_prices")
    corrected = training.correct_prices(
        run.warehouse, generated, actual, run.args.since
    )
    run.warehouse.table("corrected_prices").replace(corrected)


@_command("input", "since", "reuse")
def blend_prices(run: _Run) -> None:
    """Write blended_prices: one ensemble estimate per area and month from all models."""
    actual = None if run.args.reuse else run.read("actual_prices")
    generated = run.read("generated_prices")
    blended = training.blend_prices(run.warehouse, generated, actual, run.args.since)
    run.warehouse.table("blended_prices").replace(blended)


@_command("input", "database")
def publish_kpi_views(run: _Run) -> None:
    """Register the warehouse tables and KPI views in the Spark catalog and list them."""
    tables = {name: run.history(name) for name in catalog.PUBLISHED_TABLES}
    catalog.publish_schema(run.warehouse, run.args.database, tables)
    catalog.list_objects(run.spark, run.args.database).show(truncate=False)


@_command("query", "param", "database", "rows")
def sql(run: _Run) -> None:
    """Run a SQL query against the warehouse tables and KPI views and print the result."""
    args = run.args
    # Spark's default catalog does not persist across applications.
    catalog.publish_schema(run.warehouse, args.database)
    result = catalog.ask(run.spark, args.database, args.query, dict(args.param))
    result.show(args.rows, truncate=False)


@_command("input", "url", "properties", "tables")
def sync_database(run: _Run) -> None:
    """Pull prices and reviews from a SQL database, and push ground truth and the audit log to it."""
    properties = (
        json.loads(run.args.properties.read_text()) if run.args.properties else {}
    )
    database = Database(run.spark, run.args.url, properties)
    actual = run.read("actual_prices")
    table_mapping = dict(run.args.tables)
    database_sync.sync_database_tables(
        run.warehouse, database, actual, table_mapping
    ).show()


@_command("arrivals", "every")
def stream_price_ingest(run: _Run) -> None:
    """Update live_prices from a stream of price responses."""
    live_ingest.ingest_prices(
        run.warehouse, run.arrivals("price_responses"), run.args.every
    ).wait()


@_command("arrivals", "every")
def stream_review_ingest(run: _Run) -> None:
    """Update live_reviews from a stream of review responses."""
    responses = run.arrivals("review_responses")
    live_ingest.ingest_reviews(run.warehouse, responses, run.args.every).wait()


@_command("arrivals", "every")
def stream_run_quality(run: _Run) -> None:
    """Update run_alerts from a stream of generated prices."""
    prices = run.arrivals("generated_prices")
    monitors.watch_run_quality(run.warehouse, prices, run.args.every).wait()


@_command("arrivals", "input", "every")
def stream_model_accuracy(run: _Run) -> None:
    """Update area_leaderboard from a stream of generated prices."""
    prices = run.arrivals("generated_prices")
    actual = run.read("actual_prices")
    monitors.monitor_model_accuracy(
        run.warehouse, prices, actual, run.args.every
    ).wait()


@_command("arrivals", "every")
def stream_rating_windows(run: _Run) -> None:
    """Update rating_windows from a stream of reviews."""
    monitors.watch_ratings(
        run.warehouse, run.arrivals("reviews"), run.args.every
    ).wait()


@_command("arrivals", "every")
def stream_fallback_outages(run: _Run) -> None:
    """Update fallback_outages from a stream of price responses."""
    responses = run.arrivals("price_responses")
    monitors.watch_fallback_outages(run.warehouse, responses, run.args.every).wait()


@_command("name", "input", "param")
def report(run: _Run) -> None:
    """Compute and store a built-in report. Non-string parameters are parsed as JSON."""
    plan = PLANS[run.args.name]
    plan_params = dict(list(inspect.signature(plan).parameters.items())[2:])
    kwargs = {}
    for name, value in run.args.param:
        if name not in plan_params:
            raise SystemExit(
                f"{run.args.name} has no parameter {name}; it has {list(plan_params)}"
            )
        kwargs[name] = (
            value if isinstance(plan_params[name].default, str) else json.loads(value)
        )
    run.warehouse.table(run.args.name).replace(
        plan(run.spark, run.args.input, **kwargs)
    )


@_command("table", "where", "year", "title", "order-by", "rows", "last")
def show(run: _Run) -> None:
    """Filter and sort a warehouse table, then print the first or last rows."""
    args = run.args
    equality_filters = dict(args.where)
    df = cleaning.filter_report(
        run.warehouse.table(args.table).read(), equality_filters, args.year
    )
    if args.title:
        df = cleaning.filter_by_title(df, args.title)
    cleaning.preview(df, args.order_by or df.columns, args.rows, args.last).show(
        args.rows, 60
    )


@_command("table")
def compact(run: _Run) -> None:
    """Compact a warehouse table and print the unreferenced paths that can be deleted."""
    table = run.warehouse.table(run.args.table)
    table.compact()
    print(*table.unused_paths(), sep="\n")


@_command("table", "to", "format")
def export(run: _Run) -> None:
    """Export the current snapshot of a warehouse table as Parquet, CSV or JSON for other tools."""
    df = run.warehouse.table(run.args.table).read()
    df.write.save(run.args.to, run.args.format, header=True, escape='"')


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="veragauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("veragauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.function(_Run(spark, args, Warehouse(spark, args.output, args.grain)))
