"""Jobs that validate, read and load a delivery of raw CSV files.

Jobs that take a ``folder`` read the delivery from its ``file_lines`` table, which has one row per line.
"""

from collections.abc import Callable, Collection
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sleetmart.loads.commands import MartLoad
from sleetmart.plans.star import star_join
from sleetmart.sources.delivery import FILE_KINDS, LINE_STATUSES, Delivery
from sleetmart.sources.line_files import number_lines, scan_unpacked, write_line_files
from sleetmart.sources.tables import Sources
from sleetmart.storage.staging import TableFolder, output_tables
from sleetmart.storage.store import MartStore

# The file kinds each command reads. The facts command reads no files.
COMMAND_FILES = {
    "hours": ("weather",),
    "weather": ("stations", "weather"),
    "collisions": ("ottawa", "toronto"),
}

Scanner = Callable[[Collection[str], int | None], DataFrame]


class CsvLoad(MartLoad):
    """A load in which each command reads its own CSV files, so commands can be run individually and resumed.

    ``scan`` returns the lines of the given file kinds, optionally limited to one file group, and is called only when
    a command runs. ``lookups`` provides the neighbourhood names, the gazetteer and the holidays. Invalid files and
    lines are skipped and quarantined under the command's name.
    """

    def __init__(
        self, scan: Scanner, lookups: Sources, store: MartStore, **options: Any
    ):
        super().__init__(lookups, store, **options)
        self._scan = scan

    def _inputs(self, command: str) -> Sources:
        staging = self.store.staging
        kinds = COMMAND_FILES[command]
        lines = self._scan(kinds, self.rules.hours_file if command == "hours" else None)
        delivery = Delivery(number_lines(staging.replace(f"{command}_lines", lines)))
        quarantine_invalid_input(
            delivery, TableFolder(self.store.quarantine.folder / command)
        )
        staging.replace(f"{command}_files", delivery.file_ranks.stored)
        parsed_tables = {
            kind: staging.replace(f"{command}_parsed_{kind}", delivery.raw_table(kind))
            for kind in kinds
        }
        return self.sources.replacing(
            **{FILE_KINDS[kind].table: df for kind, df in parsed_tables.items()}
        )


def quarantine_invalid_input(delivery: Delivery, quarantine: TableFolder) -> DataFrame:
    """Quarantine bad lines, record rejected files with their missing headers, and return a summary row per file."""
    files, bad_lines = delivery.validate()
    quarantine.replace("bad_lines", bad_lines)
    quarantine.replace(
        "refused_files",
        files.filter("NOT accepted").select("file_name", "file_kind", "missing"),
    )
    count_columns = (f"{status}_lines" for status in LINE_STATUSES)
    return files.select(
        "file_name", "file_kind", "missing_headers", "accepted", *count_columns
    )


def unpack_delivery(sources: Sources, store: MartStore) -> Scanner:
    """Write an archived delivery's lines to files in the mart's input folder and return a scanner for them."""
    input_dir = store.root / "unpacked_input"
    write_line_files(sources["file_lines"], input_dir)
    return partial(scan_unpacked, input_dir)


def import_csv_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Unpack the delivery into the mart's input folder, load those files, and return the joined star schema."""
    sources = Sources(spark, folder)
    store = MartStore(spark, output)
    CsvLoad(unpack_delivery(sources, store), sources, store).run_all()
    return star_join(store.warehouse.star())


def validate_delivered_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check each file for its required headers and count its good, bad and blank lines."""
    return quarantine_invalid_input(
        _read_delivery(spark, folder), output_tables(spark, output)
    )


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the station inventories as typed rows. Each file has three lines of preamble before its header."""
    return _read_delivery(spark, folder).rows("stations")


def read_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly weather files into one typed table with normalized column names."""
    return _read_delivery(spark, folder).rows("weather")


def read_ottawa_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read Ottawa's yearly collision files into one typed table, leaving dates, times and labels unparsed."""
    return _read_delivery(spark, folder).rows("ottawa")


def read_toronto_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read Toronto's collision files as typed rows, keeping only the columns the mart needs."""
    return _read_delivery(spark, folder).rows("toronto")


def _read_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery(Sources(spark, folder)["file_lines"])
