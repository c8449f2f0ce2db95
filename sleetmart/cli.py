"""Load, extend and query a collision and weather mart."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sleetmart.catalogue import jobs
from sleetmart.loads.commands import (
    COMMANDS,
    FIRST_DELIVERY,
    MartLoad,
    MissingInputError,
    require_finished,
)
from sleetmart.loads.delivery import CsvLoad
from sleetmart.loads.merge import MERGED_TABLES, READINGS, Merge, withdraw_readings
from sleetmart.quality.audits import KeyIntegrityError, key_statistics, validate_keys
from sleetmart.session import build_session
from sleetmart.settings import DEFAULT_RULES
from sleetmart.sources.delivery import FILE_KINDS
from sleetmart.sources.line_files import DeliveredFiles, scan_files
from sleetmart.sources.schemas import COLLISION_TABLES
from sleetmart.sources.tables import Sources
from sleetmart.storage.jdbc import configured_database
from sleetmart.storage.store import MartStore
from sleetmart.streaming.collisions import (
    CollisionWeatherMatch,
    HourlyCollisionCounts,
    LocationBursts,
)
from sleetmart.streaming.weather import (
    CleanReadings,
    DailyStationWeather,
    LatestStationReading,
)

STREAMS = {
    job.name: job
    for job in (
        CleanReadings,
        DailyStationWeather,
        LatestStationReading,
        HourlyCollisionCounts,
        CollisionWeatherMatch,
        LocationBursts,
    )
}

Handler = Callable[[SparkSession, argparse.Namespace], None]

_CITIES = {city.name: city for city in COLLISION_TABLES}
_REPEATABLE_ARG_OPTIONS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.handler is None:
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sleetmart").setLevel(logging.INFO)
    try:
        options.handler(build_session(options.master, dict(options.conf)), options)
    except (
        MissingInputError,
        KeyIntegrityError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the five star schema tables if they do not exist."""
    _open_store(spark, options).warehouse.create()


def _drop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the five star schema tables and their data."""
    _open_store(spark, options).drop_star()


def _geocode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Geocode the neighbourhood list and store the result."""
    MartLoad(Sources(spark, options.sources), _open_store(spark, options)).geocode()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all or part of the star schema from raw Parquet tables."""
    store = _open_store(spark, options)
    rules = store.rules().updated(dict(options.rule))
    _run_load(
        MartLoad(Sources(spark, options.sources), store, rules, _print_count), options
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all or part of the star schema from raw CSV files."""
    lookups = Sources(spark, options.sources)
    store = _open_store(spark, options)
    if options.neighbourhoods:
        lookups = lookups.with_place_list(options.neighbourhoods)
    scan = partial(scan_files, spark, options.files)
    rules = store.rules().updated(dict(options.rule))
    _run_load(
        CsvLoad(scan, lookups, store, rules=rules, on_published=_print_count), options
    )


def _run_load(load: MartLoad, options: argparse.Namespace) -> None:
    if options.resume:
        load.resume()
    elif options.only:
        load.run(*options.only)
    else:
        load.run_all()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge all source readings and collision reports, such as a new year of data, into a loaded mart."""
    if not (
        available_tables := [
            name for name in MERGED_TABLES if name in Sources(spark, options.sources)
        ]
    ):
        raise MissingInputError(
            f"{options.sources} holds none of {', '.join(MERGED_TABLES)}"
        )
    _merge_tables(spark, options, *available_tables)


def _merge_collisions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one city's collision reports from the sources into a loaded mart."""
    _merge_tables(spark, options, COLLISION_TABLES[_CITIES[options.city]])


def _merge_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge source weather readings into a loaded mart and update the affected fact rows."""
    _merge_tables(spark, options, READINGS)


def _merge_tables(
    spark: SparkSession, options: argparse.Namespace, *tables: str
) -> None:
    sources = Sources(spark, options.sources)
    store = _open_store(spark, options)
    merge = Merge(
        store, options.delivery, store.rules().updated(dict(options.rule)), sources
    )
    stats_by_table, changed_facts = merge.run(
        **{name: sources[name] for name in tables}
    )
    for name, stats in stats_by_table.items():
        print(
            f"{name}: {stats.added} rows added, {stats.replayed} replayed, {stats.quarantined} quarantined"
        )
    _print_count("changed facts", changed_facts.count())


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove faulty readings from a loaded mart and update the fact rows that referenced them."""
    faulty_keys = spark.read.parquet(options.readings).select("weather_key")
    _print_count(
        "changed facts",
        withdraw_readings(_open_store(spark, options), faulty_keys).count(),
    )


def _create_database(spark: SparkSession, _: argparse.Namespace) -> None:
    """Create the five star schema tables in the configured relational database if they do not exist."""
    with configured_database(spark) as database:
        database.create()


def _drop_database(spark: SparkSession, _: argparse.Namespace) -> None:
    """Drop the five star schema tables from the configured relational database."""
    with configured_database(spark) as database:
        database.drop()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync a loaded mart to the configured relational database."""
    store = _open_store(spark, options)
    require_finished(store, *COMMANDS)
    with configured_database(spark) as database:
        database.export(store.warehouse.star())


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the primary and foreign keys of a loaded mart."""
    store = _open_store(spark, options)
    require_finished(store, *COMMANDS)
    key_statistics(store.warehouse.star()).show()
    validate_keys(store.warehouse.star())


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the star schema tables."""
    warehouse = _open_store(spark, options).warehouse
    warehouse.create()
    spark.catalog.setCurrentDatabase(warehouse.database)
    _save_or_show(spark.sql(options.statement), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, check, analysis or model by name."""
    _save_or_show(
        jobs()[options.job](spark, options.folder, **dict(options.set)), options
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the files in a streaming job's input directories, once or continuously."""
    rules = MartStore(spark, options.like).rules() if options.like else DEFAULT_RULES
    job = STREAMS[options.job](
        Sources(spark, options.sources),
        options.output,
        rules.updated(dict(options.rule)),
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
        _save_or_show(job.table(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sleetmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf", type=_parse_key_value, help="Spark setting", **_REPEATABLE_ARG_OPTIONS
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    mart_args, source_args, rule_args, load_args, merge_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    mart_args.add_argument("--mart", required=True, help="the mart's root folder")
    mart_args.add_argument(
        "--database", help="the name of the star's database in Spark's catalog"
    )
    source_args.add_argument(
        "--sources", required=True, help="folder of raw Parquet tables"
    )
    rule_args.add_argument(
        "--rule",
        type=_parse_rule,
        help="change one of the rules, as in radius_km=50",
        **_REPEATABLE_ARG_OPTIONS,
    )
    load_mode_group = load_args.add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--only", nargs="+", choices=COMMANDS, help="run just these commands"
    )
    load_mode_group.add_argument(
        "--resume", action="store_true", help="skip the commands that have finished"
    )
    merge_args.add_argument(
        "--delivery",
        type=int,
        default=FIRST_DELIVERY,
        help="a number for files numbered afresh",
    )
    output_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("create", _create, mart_args)
    add_command("drop", _drop, mart_args)
    add_command("geocode", _geocode, mart_args, source_args)
    add_command("load", _load, mart_args, source_args, rule_args, load_args)

    load_csv_parser = add_command(
        "load-csv", _load_csv, mart_args, rule_args, load_args
    )
    load_csv_parser.add_argument(
        "files",
        nargs="+",
        type=_files,
        metavar="KIND[:GROUP]=PATH",
        help="as in weather:1=a.csv",
    )
    lookup_group = load_csv_parser.add_mutually_exclusive_group(required=True)
    lookup_group.add_argument(
        "--sources",
        help="folder with the neighbourhood names, the gazetteer and any holidays",
    )
    lookup_group.add_argument(
        "--neighbourhoods",
        metavar="CSV",
        help="geocoded list: number, name, latitude, longitude",
    )

    add_command("merge", _merge, mart_args, source_args, rule_args, merge_args)
    add_command(
        "merge-collisions",
        _merge_collisions,
        mart_args,
        source_args,
        rule_args,
        merge_args,
    ).add_argument("city", choices=_CITIES)
    add_command(
        "merge-weather", _merge_weather, mart_args, source_args, rule_args, merge_args
    )
    add_command("withdraw", _withdraw, mart_args).add_argument(
        "readings", help="a Parquet table with their weather_key"
    )
    add_command("db-create", _create_database)
    add_command("db-drop", _drop_database)
    add_command("db-export", _export, mart_args)
    add_command("audit", _audit, mart_args)
    add_command("sql", _sql, mart_args, output_args).add_argument("statement")

    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="see the jobs command"
    )
    run_parser.add_argument("folder", help="a loaded mart or a folder of raw tables")
    run_parser.add_argument(
        "--set", type=_parse_parameter, help="job parameter", **_REPEATABLE_ARG_OPTIONS
    )

    stream_parser = add_command("stream", _stream, source_args, rule_args, output_args)
    stream_parser.add_argument(
        "--like",
        metavar="MART",
        help="apply the rules under which this mart was loaded",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's inboxes, checkpoint and table",
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, with a batch every so often"
    )

    subparsers.add_parser(
        "jobs", help="List the jobs that can be run by name."
    ).set_defaults(handler=None)
    return parser


def _open_store(spark: SparkSession, options: argparse.Namespace) -> MartStore:
    return MartStore(spark, options.mart, options.database)


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _print_count(table: str, rows: int) -> None:
    print(f"{table}: {rows} rows")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _files(text: str) -> DeliveredFiles:
    label, path = _parse_key_value(text)
    kind, _, group = label.partition(":")
    if kind not in FILE_KINDS:
        raise argparse.ArgumentTypeError(f"{kind!r} is none of {', '.join(FILE_KINDS)}")
    if FILE_KINDS[kind].group_column and not group.isdigit():
        raise argparse.ArgumentTypeError(
            f"{kind} files need their {FILE_KINDS[kind].group_column} after a colon"
        )
    return DeliveredFiles(path, kind, int(group or 0))


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_rule(text: str) -> tuple[str, object]:
    name, value = _parse_parameter(text)
    if name not in vars(DEFAULT_RULES):
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(vars(DEFAULT_RULES))}"
        )
    return name, value
