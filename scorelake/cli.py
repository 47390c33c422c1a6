"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from scorelake import plans
from scorelake.domain import SCORE
from scorelake.errors import ScorelakeError
from scorelake.plans import (
    audit,
    bronze,
    deliveries,
    experiments,
    features,
    gold,
    lakehouse,
    publishing,
    release,
    serving,
    silver,
    training,
    weather,
)
from scorelake.session import build_session
from scorelake.sources import schemas, storage
from scorelake.sources.history_files import read_history_lines
from scorelake.sources.tables import (
    SAMPLES_TABLE,
    read_parquet,
    replace_parquet,
    table_path,
)
from scorelake.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from scorelake.streaming import dashboards, intake, lake
from scorelake.streaming.feeds import read_parquet_stream

log = logging.getLogger(__name__)

# Each streaming job with the schema of its feed.
STREAMS = {
    "bronze": (lake.start_bronze, schemas.LANDING_FILES),
    "silver": (lake.start_silver, schemas.FIELD_IMAGES),
    "scoring": (intake.start_scoring, schemas.SCORING_REQUESTS),
    "daily-counts": (intake.start_daily_counts, schemas.SCORING_REQUESTS),
    "hourly-kpis": (dashboards.start_hourly_kpis, schemas.PREDICTION_LOG),
    "latest-assessments": (dashboards.start_latest_assessments, schemas.PREDICTION_LOG),
    "field-trends": (dashboards.start_field_trends, schemas.PREDICTION_LOG),
    "verdict-counts": (dashboards.start_verdict_counts, schemas.AUDIT_LINES),
}

LOCATIONS = {
    "landing": "folder with one subfolder per delivery",
    "lake": "folder of the bronze, silver and gold layers",
    "bronze": "folder of the bronze layer",
    "silver": "the silver table",
    "gold": "the gold table",
    "samples": "Parquet table with the four features, such as gold",
    "model": "folder of the saved model",
    "production": "folder of the production model",
    "serving": "folder of the serving model",
    "weather": "Parquet table of weather responses",
    "runs": "the run table",
    "data": "folder of the CSV exports",
    "requests": "Parquet table of scoring requests",
    "log": "folder of the CSV prediction log",
    "history": "folder of history files",
    "quarantine": "where invalid records go",
    "tables": "folder of NAME.parquet tables",
    "feed": "folder in which Parquet files appear",
    "output": "where the result goes",
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a landing folder into bronze."""
    bronze.ingest_bronze(spark, args.landing, args.bronze)


def refine(spark: SparkSession, args: Namespace) -> None:
    """Build silver from bronze."""
    tables = silver.BronzeTables.ingested(args.bronze)
    silver.build_silver(spark, tables, args.silver, args.skip_damaged)


def score(spark: SparkSession, args: Namespace) -> None:
    """Build gold from silver."""
    gold.build_gold(spark, args.silver, args.gold, args.weather)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse tables by gold."""
    publishing.publish_gold(
        spark, args.gold, _create_warehouse(spark, args), args.table
    )


def run_layers(spark: SparkSession, args: Namespace) -> None:
    """Run all layers from landing folder to warehouse, resuming an unfinished run."""
    warehouse = _create_warehouse(spark, args)
    lakehouse.run_lakehouse(
        spark,
        args.landing,
        args.lake,
        warehouse,
        args.weather,
        args.stop_after,
        args.from_scratch,
    )


def load_harvests(spark: SparkSession, args: Namespace) -> None:
    """Read the delivered harvest files against their schema and quarantine invalid records."""
    deliveries.load_harvests(spark, args.landing, args.output, args.quarantine)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Store gold as the labelled samples of a folder of tables, on which the reports run."""
    samples = training.with_sample_keys(
        read_parquet(spark, args.gold, "gold table").drop(SCORE)
    )
    replace_parquet(samples, table_path(args.tables, SAMPLES_TABLE))


def export_schema(spark: SparkSession, args: Namespace) -> None:
    """Export the samples as CSV and write the feature schema document."""
    features.export_feature_schema(_read_samples(spark, args), args.data, args.model)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the production classifier."""
    training.train_production(_read_samples(spark, args), args.model, args.runs)


def train_with_fallback(spark: SparkSession, args: Namespace) -> None:
    """Train from gold, or else from the warehouse, or else from a copy of the samples."""
    sources = {
        "lake": lambda: read_parquet(spark, args.gold, "gold table"),
        "warehouse": lambda: _create_warehouse(spark, args).read(
            spark, publishing.FINAL_TABLE
        ),
        "local": lambda: _read_samples(spark, args),
    }
    training.train_from_first_source(sources, args.model).show(truncate=False)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain the champion, deploy it and export its balanced training set."""
    training.retrain(
        _read_samples(spark, args), [args.model, *args.also], args.data, args.runs
    )


def train_from_export(spark: SparkSession, args: Namespace) -> None:
    """Train the serving model from the exported training set."""
    training.train_from_export(spark, args.data, args.model).show(truncate=False)


def try_weighted_vote(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the 1:3:1 vote without saving it."""
    training.try_weighted_vote(_read_samples(spark, args))


def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Let regression, forest and boosted trees compete, and save the best."""
    experiments.crown_champion(_read_samples(spark, args), args.model).show(
        truncate=False
    )


def compare_balancing(spark: SparkSession, args: Namespace) -> None:
    """Train a forest for each way of balancing the classes, and record the runs."""
    experiments.compare_balancing(
        _read_samples(spark, args), args.runs, args.neighbours
    ).show()


def run_release(spark: SparkSession, args: Namespace) -> None:
    """Retrain the champion, train the serving model from its export and answer requests."""
    requests = read_parquet(spark, args.requests, "requests")
    release.run_release(
        _read_samples(spark, args), requests, args.data, args.production, args.serving
    )


def daily_weather(spark: SparkSession, args: Namespace) -> None:
    """Replace the table of daily rain and soil wetness per site."""
    responses = read_parquet(spark, args.weather, "weather responses")
    replace_parquet(weather.extract_daily_readings(responses), args.output)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Predict the loan status of a whole table with a saved model."""
    predictions = serving.add_predictions(
        _read_samples(spark, args), args.model, args.risk_threshold
    )
    replace_parquet(predictions, args.output)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer scoring requests with a saved model."""
    serving.answer_requests(
        read_parquet(spark, args.requests, "requests"), args.model, args.output
    )


def assess(spark: SparkSession, args: Namespace) -> None:
    """Give scoring requests a verdict and advice, and log them."""
    requests = read_parquet(spark, args.requests, "requests")
    replace_parquet(serving.assess(requests, args.model, args.log), args.output)


def export_audit(spark: SparkSession, args: Namespace) -> None:
    """Parse the loan desks' history files and export the audit as CSV."""
    audit.export_audit(read_history_lines(spark, args.history), args.output)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a folder of tables, and show or store its result."""
    result = discover_reports()[args.name](spark, args.tables)
    if args.output:
        replace_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    start, schema = STREAMS[args.job]
    inputs = [read_parquet_stream(spark, args.feed, schema, args.files_per_batch)]
    if "bronze" in args:
        inputs.append(silver.BronzeTables.ingested(args.bronze))
    if "model" in args:
        inputs.append(args.model)
    start(*inputs, args.output, args.every).awaitTermination()


def discover_reports(
    package: ModuleType = plans,
) -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the package that turns a folder of tables into a result."""
    found = {}
    for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == info.name and not name.startswith("_")
            if is_public and _is_report_function(function):
                found[name] = function
    return dict(sorted(found.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scorelake", description="Credit scoring of farm fields."
    )
    parser.add_argument(
        "--log-level", default="INFO", help="DEBUG, INFO, WARNING or ERROR"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *locations: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(run=job)
        return _add_location_arguments(options, *locations)

    command(ingest, "landing", "bronze")
    command(refine, "bronze", "silver").add_argument(
        "--skip-damaged",
        action="store_true",
        help="warn of damaged image batches and go on",
    )
    _add_weather_arguments(command(score, "silver", "gold"))
    _add_warehouse_arguments(command(publish, "gold")).add_argument(
        "--table",
        nargs="+",
        default=publishing.SCORING_TABLES,
        help="the tables to replace",
    )
    layers = _add_warehouse_arguments(
        _add_weather_arguments(command(run_layers, "landing", "lake"))
    )
    layers.add_argument(
        "--stop-after", choices=lakehouse.LAYERS, default=lakehouse.LAYERS[-1]
    )
    layers.add_argument(
        "--from-scratch", action="store_true", help="ignore an unfinished run"
    )
    command(load_harvests, "landing", "output", "quarantine")
    command(daily_weather, "weather", "output")
    command(snapshot, "gold", "tables")
    command(export_schema, "samples", "data", "model")

    command(train, "samples", "model", "runs")
    _add_warehouse_arguments(command(train_with_fallback, "gold", "samples", "model"))
    command(retrain, "samples", "model", "data", "runs").add_argument(
        "--also", nargs="+", default=[], help="further model folders to deploy to"
    )
    command(train_from_export, "data", "model")
    command(try_weighted_vote, "samples")
    command(compare_models, "samples", "model")
    command(compare_balancing, "samples", "runs").add_argument(
        "--neighbours",
        type=int,
        nargs="+",
        default=[1, 3],
        help="neighbour counts for SMOTE",
    )
    command(run_release, "samples", "requests", "data", "production", "serving")
    command(predict, "samples", "model", "output").add_argument(
        "--risk-threshold",
        type=float,
        help="decide for high risk from this probability on",
    )
    command(answer, "requests", "model", "output")
    command(assess, "requests", "model", "log", "output")
    command(export_audit, "history", "output")

    reports = command(report, "tables")
    reports.add_argument(
        "name", choices=discover_reports(), metavar="NAME", help="%(choices)s"
    )
    reports.add_argument(
        "--output", help="store the result as Parquet instead of showing it"
    )
    reports.add_argument(
        "--rows", type=int, default=40, help="the number of rows to show"
    )

    jobs = command(stream).add_subparsers(dest="job", required=True)
    for name in STREAMS:
        own = {"silver": ["bronze"], "scoring": ["model"]}.get(name, [])
        options = _add_location_arguments(jobs.add_parser(name), "feed", *own, "output")
        options.add_argument(
            "--every", help="keep running at this interval, such as '5 seconds'"
        )
        options.add_argument(
            "--files-per-batch", type=int, help="take at most so many at a time"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorelake").setLevel(args.log_level.upper())
    try:
        args.run(spark or build_session(), args)
    except ScorelakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _is_report_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _add_location_arguments(
    options: argparse.ArgumentParser, *locations: str
) -> argparse.ArgumentParser:
    for name in locations:
        options.add_argument(f"--{name}", required=True, help=LOCATIONS[name])
    return options


def _add_weather_arguments(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument("--weather", help=LOCATIONS["weather"])
    return options


def _add_warehouse_arguments(
    options: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    target = options.add_mutually_exclusive_group()
    target.add_argument(
        "--database", help="catalog database; by default the current one"
    )
    target.add_argument(
        "--jdbc", help="JSON file with the url and Spark's other JDBC options"
    )
    return options


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.jdbc:
        options = storage.read_json(spark, args.jdbc, "JDBC settings")
        return JdbcWarehouse(options.pop("url"), options)
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return CatalogWarehouse(args.database)
    # This catalog forgets its tables between runs, and would then refuse to reuse their folders.
    folder = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{args.database or 'default'}.db"
    )
    return CatalogWarehouse(args.database, folder)


def _read_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.samples, "samples")
