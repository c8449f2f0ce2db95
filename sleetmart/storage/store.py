"""Access to the tables and metadata stored under a data mart's root folder."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from sleetmart.operators.bitmaps import bitmap_anti_join
from sleetmart.operators.checkpoints import build_lookup
from sleetmart.settings import DEFAULT_RULES, Rules
from sleetmart.sources.schemas import SOURCE_SCHEMAS
from sleetmart.storage.csv_tables import read_csv, write_csv
from sleetmart.storage.files import output_folder
from sleetmart.storage.journal import DROPPED, Journal
from sleetmart.storage.staging import TableFolder
from sleetmart.storage.warehouse import Warehouse

PLACES = "neighbourhoods_csv"
WITHDRAWN = "withdrawn_readings"

_RULES_FILE = "rules.json"


class MartStore:
    """Storage for the published star schema, its staging tables and the journal of the commands that wrote them.

    If ``root`` is omitted, the mart uses a new subfolder of the shared folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = output_folder(spark, root)
        self.warehouse = Warehouse(self.root / "star", database)
        self.staging = TableFolder(self.root / "staging")
        self.quarantine = TableFolder(self.root / "quarantine")
        self.journal = Journal(self.root / "journal")

    def write_rules(self, rules: Rules) -> None:
        """Persist a load's rules so that later commands, merges and reports apply the same ones."""
        self.journal.folder.write_text(_RULES_FILE, json.dumps(asdict(rules), indent=2))

    def rules(self) -> Rules:
        """Return the rules used to load the mart, or the defaults if it has not been loaded."""
        if not (self.journal.folder / _RULES_FILE).exists():
            return DEFAULT_RULES
        return DEFAULT_RULES.updated(
            json.loads(self.journal.folder.read_text(_RULES_FILE))
        )

    def drop_star(self) -> None:
        """Invalidate every command's output in the journal, then drop the published tables."""
        for entry in self.journal.latest().values():
            self.journal.record(entry.attempt, entry.command, DROPPED)
        self.warehouse.drop()

    def write_places(self, places: DataFrame) -> None:
        """Write the geocoded neighbourhoods as CSV for manual review and correction."""
        write_csv(places, self.staging.folder / PLACES)

    def places(self) -> DataFrame:
        """Read the stored neighbourhood list."""
        return read_csv(self.staging.folder / PLACES, SOURCE_SCHEMAS["gazetteer"])

    def hours(self) -> DataFrame:
        """Return the staged hours as a lookup table of known size, so that joins to it can avoid a shuffle."""
        return build_lookup(self.staging["observed_hours"]).table

    def readings(self) -> DataFrame:
        """Return the staged readings, excluding withdrawn ones. Those stay in staging so that resends are detected."""
        staged_df = self.staging["clean_readings"]
        if WITHDRAWN not in self.quarantine:
            return staged_df
        return bitmap_anti_join(staged_df, self.quarantine[WITHDRAWN], "weather_key")

    def forget_withdrawals(self) -> None:
        """Truncate the withdrawn readings table, whose keys become invalid when the weather data is reloaded."""
        if WITHDRAWN in self.quarantine:
            self.quarantine.replace(WITHDRAWN, self.staging["clean_readings"].limit(0))

    def station_count(self) -> int:
        """Return the number of staged stations, an upper bound on the candidates for any weather match."""
        return self.staging["priority_stations"].count()
