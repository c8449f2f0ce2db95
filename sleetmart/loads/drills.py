"""Recovery drills that exercise on-call procedures against real sources in an isolated mart."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from sleetmart.loads.commands import COMMANDS, MartLoad, get_finished_commands
from sleetmart.loads.delivery import CsvLoad, unpack_delivery
from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.operators.rows import count_rows
from sleetmart.plans.star import FACT_COLUMNS, FACTS, LOCATIONS, STAR_TABLES
from sleetmart.quality.audits import key_statistics
from sleetmart.sources.delivery import with_source_line
from sleetmart.sources.tables import Sources
from sleetmart.storage.store import MartStore
from sleetmart.storage.warehouse import Warehouse


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a load."""


def resume_staged_import(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load between publishing locations and accidents, then resume it from persisted state only.

    Returns each table's key statistics and the attempt in which its command finished.
    """

    def fail_after_locations(table_name: str, _row_count: int) -> None:
        if table_name == LOCATIONS.name:
            raise _SimulatedFailure

    sources = Sources(spark, folder)
    interrupted_store = MartStore(spark)
    with suppress(_SimulatedFailure):
        MartLoad(sources, interrupted_store, on_published=fail_after_locations).run(
            *COMMANDS
        )

    store = MartStore(spark, interrupted_store.root.path)
    MartLoad(sources, store).resume()

    history_rows = [
        (table.name, command, entry.attempt)
        for command, entry in get_finished_commands(store).items()
        for table in COMMANDS[command].publishes
    ]
    history = create_small_dataframe(
        spark, history_rows, "table_name string, command_name string, finished_in int"
    )
    return history.join(key_statistics(store.warehouse.star()), "table_name")


def resume_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a CSV load just before it publishes the facts, then resume it without rereading any source file.

    Returns every stored fact with its lineage: the source file and line of its accident and of its reading.
    """

    def fail_before_facts(table_name: str) -> None:
        if table_name == FACTS.name:
            raise _SimulatedFailure

    sources = Sources(spark, folder)
    interrupted_store = MartStore(spark)
    scan = unpack_delivery(sources, interrupted_store)
    with suppress(_SimulatedFailure):
        CsvLoad(
            scan, sources, interrupted_store, before_publishing=fail_before_facts
        ).run(*COMMANDS)

    store = MartStore(spark, interrupted_store.root.path)
    CsvLoad(scan, sources, store).resume()

    accidents = with_source_line(
        store.staging["accidents"], store.staging["collisions_files"]
    )
    readings = with_source_line(store.readings(), store.staging["weather_files"])
    readings = readings.selectExpr(
        "weather_key", "file_name AS reading_file_name", "line_no AS reading_line_no"
    )
    return (
        store.warehouse.read(FACTS)
        .join(accidents.select("accident_key", "file_name", "line_no"), "accident_key")
        .join(readings, "weather_key")
        .select(
            *FACT_COLUMNS,
            "file_name",
            "line_no",
            "reading_file_name",
            "reading_line_no"
        )
    )


def reset_and_reload_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Create, load, create again, load again and drop twice, to show that each operation is idempotent.

    Returns whether each table exists after each of the five phases, and its row count.
    """
    store = MartStore(spark)
    warehouse = store.warehouse
    load = MartLoad(Sources(spark, folder), store)
    phases = (
        [warehouse.create],
        [load.run_all],
        [warehouse.create],
        [load.run_all],
        [store.drop_star] * 2,
    )

    results = []
    for phase, actions in enumerate(phases, start=1):
        for action in actions:
            action()
        row_counts = _catalog_row_counts(warehouse)
        results += [
            (phase, table.name, table.name in row_counts, row_counts.get(table.name))
            for table in STAR_TABLES
        ]
    return create_small_dataframe(
        spark,
        results,
        "phase int, table_name string, table_exists boolean, row_count bigint",
    )


def _catalog_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each star schema table that exists in the catalog."""
    existing_tables = filter(warehouse.exists, STAR_TABLES)
    tables = {
        table.name: warehouse.spark.table(warehouse.name_of(table))
        for table in existing_tables
    }
    return dict(count_rows(tables, "table_name").collect()) if tables else {}
