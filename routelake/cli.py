"""The command line: one command per job, and ``query`` for the ready-made reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs import (
    compaction,
    csv_appends,
    dashboard,
    deliveries,
    editions,
    fact,
    ingest,
    maintenance,
)
from routelake.jobs.table_plans import scan_csv_file
from routelake.models.price import PriceModel
from routelake.operators import cleaning
from routelake.plans import catalogue
from routelake.plans.inputs import read_flights_and_airports
from routelake.reporting import StepFailed, log, step
from routelake.schemas import AIRPORTS_TABLE, DASHBOARD_FILTERS
from routelake.sinks.warehouse import SESSION_CATALOG, Warehouse
from routelake.sources import archives, landing
from routelake.sources.tables import read_table, stream_table
from routelake.streaming import archives as archive_stream
from routelake.streaming import dashboard as dashboard_stream
from routelake.streaming import deliveries as delivery_streams
from routelake.streaming.runner import StreamTarget

# For each streaming job: its function, the table it follows and the tables that stand still.
_STREAMS = {
    "archives": (archive_stream.stream_archive_ingest, "dataset_archives", ()),
    "append-load": (delivery_streams.stream_append_load, "flight_batches", ()),
    "fact": (delivery_streams.stream_fact_flights, "flight_batches", ("airports",)),
    "daily-departures": (
        delivery_streams.stream_daily_departures,
        "flight_batches",
        (),
    ),
    "latest-fare": (delivery_streams.stream_latest_fare, "flight_batches", ()),
    "country-dashboard": (
        dashboard_stream.stream_country_dashboard,
        "flights",
        ("airports",),
    ),
}

_OPTIONS = {
    "--archives": {"help": "a zip file, or a folder of them"},
    "--batch": {
        "action": "append",
        "type": int,
        "help": "a batch's id; may be repeated",
    },
    "--checkpoint": {"help": "this stream's own folder on shared storage"},
    "--country": {
        "action": "append",
        "help": "an origin country to keep; may be repeated",
    },
    "--data": {"help": "the folder that holds the input tables as <name>.parquet"},
    "--declare": {
        "action": "append",
        "nargs": 2,
        "metavar": ("FILE", "COLUMNS"),
        "help": "a file's name and types, such as 'id bigint, fare double', to skip inference",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--file": {"help": "the name of one CSV file"},
    "--folder": {"help": "a landing folder of CSV files, or one such file"},
    "--grace-seconds": {
        "type": float,
        "help": "give readers this long, then free the old files",
    },
    "--lake": {"help": "the root of the lake"},
    "--model": {"help": "the folder of a fare model"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--overwrite": {"action": "store_true", "help": "replace the fact if it exists"},
    "--run-id": {
        "help": "repeat the id of a stopped run to skip the tables it finished"
    },
    "--selection": {
        "type": int,
        "help": "the id under which the answers are published",
    },
    "--staging": {
        "help": "the database, or catalog.database, in which the edition is staged"
    },
    "--staging-location": {"help": "the folder of the staging database"},
    "--target": {"help": "a new or empty folder on shared storage"},
    "--with-take-off": {
        "action": "store_true",
        "help": "keep flight_ts, for yearly answers",
    },
    "--year": {"type": int, "help": "only this year"},
}


def ingest_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a zipped dataset into the lake and the warehouse, and build the fact."""
    volumes = archives.list_archives(spark, args.archives)
    load = ingest.ingest_dataset(
        volumes, args.lake, _open_warehouse(spark, args), args.run_id
    )
    log.info("stored %s", ", ".join(load.tables))


def ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each CSV file of a landing folder as a table."""
    warehouse = _open_warehouse(spark, args)
    csv = landing.read_landing_folder(spark, args.folder)
    load = ingest.ingest_csv(csv, args.lake, warehouse, dict(args.declare or ()))
    log.info("stored %s", ", ".join(load.tables))


def append_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each CSV file of a landing folder to an all-required table, refusing misfits."""
    csv = landing.read_landing_folder(spark, args.folder)
    for outcome in csv_appends.append_csv(csv, _open_warehouse(spark, args)):
        log.info("%s: %s", outcome.file_name, outcome.status)


def append_flights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the flights files of a landing folder to the loaded flights, and update the fact."""
    warehouse = _open_warehouse(spark, args)
    csv_appends.append_flights(
        landing.read_landing_folder(spark, args.folder), warehouse
    )
    fact.update_fact(warehouse)


def attach(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables stored at the location, and fail if any of them cannot be attached."""
    attached = _open_warehouse(spark, args).attach()
    log.info("attached %s", ", ".join(attached.tables) or "nothing")
    if attached.refused:
        raise RuntimeError(f"could not attach {', '.join(attached.refused)}")


def preview_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one CSV file of a landing folder with its inferred types, storing no table."""
    text = scan_csv_file(landing.read_landing_folder(spark, args.folder), args.file)
    rows = cleaning.infer_types(cleaning.normalize_missing(text))
    rows.printSchema()
    _write_or_show(rows, args.output)


def compare_editions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a zipped dataset in a second database and lake, and show what it would change."""
    volumes = archives.list_archives(spark, args.archives)
    live = _open_warehouse(spark, args)
    staging = _open_staging_warehouse(spark, args)
    _write_or_show(
        editions.compare_editions(volumes, args.lake, live, staging), args.output
    )


def stage_edition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a zipped dataset, with its fact, in a second database and lake."""
    volumes = archives.list_archives(spark, args.archives)
    editions.stage_edition(volumes, args.lake, _open_staging_warehouse(spark, args))


def promote_edition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the staged flights, airports and fact live."""
    editions.promote_edition(
        _open_warehouse(spark, args), _open_staging_warehouse(spark, args)
    )


def restore_edition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go back to the tables that were live before the last promotion."""
    editions.restore_edition(_open_warehouse(spark, args))


def unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract zip archives, and count their members by outcome."""
    manifest = archives.unpack_archives(
        archives.list_archives(spark, args.archives), args.target
    )
    manifest.groupBy("status").count().show()


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the flights files of a landing folder, setting bad records aside."""
    warehouse = _open_warehouse(spark, args)
    ingest.quarantine_flight_records(
        landing.read_landing_folder(spark, args.folder), warehouse
    )


def build_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the fact from the stored flights and airports; --data stores those first."""
    warehouse = _open_warehouse(spark, args)
    if args.data:
        tables = (
            read_table(spark, args.data, name) for name in ("flights", "airports")
        )
        fact.store_sources(warehouse, *tables)
    fact.build_fact(
        warehouse,
        "overwrite" if args.overwrite else "errorifexists",
        args.with_take_off,
    )


def append_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append delivered batches to the all-required table, refusing incomplete ones."""
    deliveries.append_load(
        _open_warehouse(spark, args), read_table(spark, args.data, "flight_batches")
    )


def log_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append all delivered rows to the monthly log."""
    rows = read_table(spark, args.data, "flight_batches")
    compaction.log_deliveries(_open_warehouse(spark, args), rows)


def compact_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the resent lines of the monthly log, and merge its small files."""
    warehouse = _open_warehouse(spark, args)
    grace = args.grace_seconds
    _write_or_show(
        compaction.compact_deliveries(warehouse, grace_seconds=grace), args.output
    )


def extend_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add newly delivered flights to the fact."""
    fact.extend_fact(
        _open_warehouse(spark, args), read_table(spark, args.data, "flight_batches")
    )


def correct_airports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge airport changes into the stored airports, and refresh the fact."""
    fact.refresh_fact(
        _open_warehouse(spark, args), read_table(spark, args.data, "airport_changes")
    )


def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard's answers and its cube from the stored fact."""
    warehouse = _open_warehouse(spark, args)
    dashboard.publish_answers(warehouse)
    dashboard.publish_cube(warehouse, dashboard.read_fact(warehouse))


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in deliveries and corrections, update the fact and publish the dashboard's answers."""
    arrivals = (
        read_table(spark, args.data, t) for t in ("flight_batches", "airport_changes")
    )
    warehouse = _open_warehouse(spark, args)
    sources = (
        None
        if warehouse.exists(AIRPORTS_TABLE)
        else read_flights_and_airports(spark, args.data)
    )
    maintenance.maintain_warehouse(warehouse, sources, *arrivals)


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take delivered batches out of the flights, the fact and the dashboard, for good."""
    batches = spark.createDataFrame(
        [(batch,) for batch in args.batch], "batch_id bigint"
    )
    maintenance.withdraw_deliveries(_open_warehouse(spark, args), batches)


def publish_selection(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every report for a choice of origin countries, beside those of other choices."""
    selection = spark.createDataFrame(
        [(args.selection, args.country)], DASHBOARD_FILTERS
    )
    dashboard.publish_selections(_open_warehouse(spark, args), selection)


def publish_years(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each year's fare total, favourite airline and most visited country."""
    _write_or_show(
        dashboard.publish_years(_open_warehouse(spark, args), args.year), args.output
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report over the stored fact, for all origin countries or for those given."""
    rows = dashboard.read_fact(_open_warehouse(spark, args), args.country)
    _write_or_show(catalogue.REPORTS[args.name](rows), args.output)


def fit_fares(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn fares from all priced flights, and store the model in a new folder."""
    PriceModel.fit(*read_flights_and_airports(spark, args.data), args.model)


def predict_fares(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give each delivered flight the fare that a stored model expects."""
    flights = read_table(spark, args.data, "flight_batches")
    _write_or_show(PriceModel(spark, args.model).predict(flights), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over an input table, from where its checkpoint left off."""
    start, followed, static = _STREAMS[args.name]
    target = StreamTarget(_open_warehouse(spark, args), args.checkpoint, args.every)
    tables = (read_table(spark, args.data, name) for name in static)
    start(stream_table(spark, args.data, followed), *tables, target).awaitTermination()


def stream_zips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the flights of zip files as they land in a folder."""
    target = StreamTarget(_open_warehouse(spark, args), args.checkpoint, args.every)
    volumes = archives.stream_archives(spark, args.archives)
    archive_stream.stream_archive_ingest(volumes, target).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(catalogue.queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="routelake", description=__doc__)
    parser.add_argument(
        "--catalog", default=SESSION_CATALOG, help="the catalog of the database"
    )
    parser.add_argument("--database", default="flights", help="the warehouse database")
    parser.add_argument(
        "--location", help="the database's folder, whose tables are attached"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as key=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, required: str, optional: str = "", **details: object
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=summary, description=summary, **details
        )
        command.set_defaults(run=run, command=name)
        for option in required.split():
            command.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(ingest_dataset, "--archives --lake", "--run-id")
    add(ingest_csv, "--folder --lake", "--declare")
    add(append_csv, "--folder")
    add(append_flights, "--folder")
    add(attach, "")
    add(preview_csv, "--folder --file", "--output")
    add(stage_edition, "--archives --staging --lake", "--staging-location")
    add(compare_editions, "--archives --staging --lake", "--staging-location --output")
    add(promote_edition, "--staging", "--staging-location")
    add(restore_edition, "")
    add(unpack, "--archives --target")
    add(quarantine, "--folder")
    add(build_fact, "", "--data --overwrite --with-take-off")
    add(append_load, "--data")
    add(log_deliveries, "--data")
    add(compact_deliveries, "", "--grace-seconds --output")
    add(extend_fact, "--data")
    add(correct_airports, "--data")
    add(refresh_dashboard, "")
    add(maintain, "--data")
    add(withdraw, "--batch")
    add(publish_selection, "--selection", "--country")
    add(publish_years, "", "--year --output")
    add(report, "", "--country --output").add_argument(
        "name", choices=catalogue.REPORTS
    )
    add(fit_fares, "--data --model")
    add(predict_fares, "--data --model", "--output")
    add(stream, "--data --checkpoint", "--every").add_argument("name", choices=_STREAMS)
    add(stream_zips, "--archives --checkpoint", "--every")
    listing = {
        "epilog": catalogue.describe(),
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    add(query, "--data", "--output", **listing).add_argument(
        "name", choices=catalogue.queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"routelake {args.command}")
    spark = builder.config(map=dict(args.conf)).getOrCreate()
    try:
        with step(args.command):
            args.run(spark, args)
    except StepFailed as failure:
        log.error("%s", failure)
        return 1
    return 0


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.database, args.location, args.catalog)


def _open_staging_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    catalog, _, database = args.staging.rpartition(".")
    return Warehouse.open(
        spark, database, args.staging_location, catalog or args.catalog
    )
