"""The four load commands (hours, weather, collisions and facts), which share state only through persisted data."""

import logging
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sleetmart.concurrency import run_concurrently
from sleetmart.plans.collisions import clean_ottawa, clean_toronto, conform_collisions
from sleetmart.plans.facts import accident_facts
from sleetmart.plans.hours import (
    first_file_timestamps,
    build_hour_dimension,
    assign_hour_keys,
)
from sleetmart.plans.locations import (
    distinct_locations,
    index_places,
    assign_accident_keys,
    with_location_keys,
    geocode_neighbourhoods,
)
from sleetmart.plans.star import ACCIDENTS, FACTS, HOURS, LOCATIONS, WEATHER, StarTable
from sleetmart.plans.weather import (
    assign_weather_keys,
    build_station_lookup,
    stations_near_cities,
    filter_valid_readings,
    build_weather_dimension,
)
from sleetmart.quality.audits import validate_keys
from sleetmart.settings import Rules
from sleetmart.sources.tables import Sources
from sleetmart.storage.csv_tables import write_csv
from sleetmart.storage.journal import FINISHED, STARTED, JournalEntry
from sleetmart.storage.store import PLACES, MartStore

log = logging.getLogger(__name__)

# Staged rows are tagged with the delivery their ``row_id`` belongs to. This value marks the initial load's sources.
FIRST_DELIVERY = -1


class Command(NamedTuple):
    """A load command's upstream dependencies and the tables it stages and publishes."""

    needs: tuple[str, ...]
    stages: tuple[str, ...]
    publishes: tuple[StarTable, ...]


COMMANDS = {
    "hours": Command((), ("observed_hours",), (HOURS,)),
    "weather": Command(("hours",), ("priority_stations", "clean_readings"), (WEATHER,)),
    "collisions": Command(
        ("hours",),
        ("clean_ottawa", "clean_toronto", "locations", "accidents"),
        (LOCATIONS, ACCIDENTS),
    ),
    "facts": Command(("weather", "collisions"), ("accident_facts",), (FACTS,)),
}


class MissingInputError(Exception):
    """Raised when a job depends on load command output that is missing or stale."""


def get_finished_commands(store: MartStore) -> dict[str, JournalEntry]:
    """Return the latest journal entry of each up-to-date command.

    A command is up to date if its dependencies are, it finished after all of them, and its staging tables exist.
    """
    latest_entries = store.journal.latest()
    finished = {}
    for name, command in COMMANDS.items():
        entry = latest_entries.get(name)
        if (
            entry is not None
            and entry.event == FINISHED
            and all(
                dep in finished and finished[dep].sequence < entry.sequence
                for dep in command.needs
            )
            and all(table in store.staging for table in command.stages)
        ):
            finished[name] = entry
    return finished


def require_finished(store: MartStore, *commands: str) -> None:
    """Raise :class:`MissingInputError` if the output of any given command is missing or stale."""
    finished = get_finished_commands(store)
    for name in commands:
        if name not in finished:
            raise MissingInputError(
                f"The staged output of the {name} command is absent or out of date in {store.root}"
            )


class MartLoad:
    """Loads raw tables into a store. Each command overwrites its own output, so reruns are idempotent.

    ``rules`` defaults to the rules of the store's last load; changing them requires a rerun from the hours command.
    ``before_publishing`` is called with each table's name just before the table is written, and ``on_published``
    with its name and row count right after.
    """

    def __init__(
        self,
        sources: Sources,
        store: MartStore,
        rules: Rules | None = None,
        on_published: Callable[[str, int], None] | None = None,
        before_publishing: Callable[[str], None] | None = None,
    ):
        self.sources = sources
        self.store = store
        self.rules = rules or store.rules()
        self.row_counts: dict[str, int] = {}
        self._on_published = on_published
        self._before_publishing = before_publishing

    def run_all(self) -> None:
        """Run a full load in dependency order. Weather and collisions are independent and run concurrently."""
        run_command = partial(self._run_command, self._begin_attempt())
        run_concurrently(self.store.spark, partial(run_command, "hours"), self.geocode)
        run_concurrently(
            self.store.spark,
            partial(run_command, "weather"),
            partial(run_command, "collisions"),
        )
        run_command("facts")

    def resume(self) -> None:
        """Run from scratch each command that is unfinished or whose inputs were reloaded after it ran."""
        finished = get_finished_commands(self.store)
        self.run(*(name for name in COMMANDS if name not in finished))

    def run(self, *commands: str) -> None:
        """Run the named commands, in the given order, as one attempt."""
        attempt = self._begin_attempt()
        for name in commands:
            self._run_command(attempt, name)

    def geocode(self) -> None:
        """Geocode the neighbourhoods and write them to the store for the collisions command."""
        self.store.write_places(geocode_neighbourhoods(self.sources))

    def _inputs(self, command: str) -> Sources:
        """Return the raw input tables for a command."""
        return self.sources

    def _stage_rows(self, table_name: str, df: DataFrame) -> DataFrame:
        return self.store.staging.replace(
            table_name, df.withColumn("delivery_no", lit(FIRST_DELIVERY))
        )

    def _begin_attempt(self) -> int:
        self.store.warehouse.create()
        return self.store.journal.next_attempt()

    def _run_command(self, attempt: int, name: str) -> None:
        loaders = {
            "hours": self._load_hours,
            "weather": self._load_weather,
            "collisions": self._load_collisions,
            "facts": self._load_facts,
        }
        require_finished(self.store, *COMMANDS[name].needs)
        if COMMANDS[name].needs and self.rules != self.store.rules():
            raise MissingInputError(
                f"The {name} command cannot build on tables that were staged under other rules"
            )
        start_time = time.monotonic()
        self.store.journal.record(attempt, name, STARTED)
        loaders[name]()
        self.store.journal.record(attempt, name, FINISHED)
        log.info("The %s command took %.1f s", name, time.monotonic() - start_time)

    def _load_hours(self) -> None:
        self.store.write_rules(self.rules)
        timestamps = first_file_timestamps(
            self._inputs("hours")["weather_readings"], self.rules
        )
        hours = self.store.staging.replace(
            "observed_hours", assign_hour_keys(timestamps)
        )
        self._publish(HOURS, build_hour_dimension(hours, self.sources))

    def _load_weather(self) -> None:
        staging = self.store.staging
        raw = self._inputs("weather")
        nearby_stations = stations_near_cities(raw["station_inventory"], self.rules)
        stations = build_station_lookup(
            staging.replace("priority_stations", nearby_stations)
        )
        valid_readings = filter_valid_readings(
            raw["weather_readings"], stations.table, self.store.hours(), self.rules
        )
        readings = self._stage_rows(
            "clean_readings", assign_weather_keys(valid_readings)
        )
        self.store.forget_withdrawals()
        self._publish(WEATHER, build_weather_dimension(readings))

    def _load_collisions(self) -> None:
        staging = self.store.staging
        raw = self._inputs("collisions")
        if PLACES not in staging:
            self.geocode()
        hours = self.store.hours()
        ottawa, toronto, place_index = run_concurrently(
            self.store.spark,
            lambda: self._stage_rows(
                "clean_ottawa",
                clean_ottawa(raw["ottawa_collisions"], hours, self.rules),
            ),
            lambda: self._stage_rows(
                "clean_toronto",
                clean_toronto(raw["toronto_collisions"], hours, self.rules),
            ),
            lambda: index_places(self.store.places()),
        )
        collisions = conform_collisions(ottawa, toronto, self.rules)
        locations, accidents = run_concurrently(
            self.store.spark,
            lambda: staging.replace(
                "locations", distinct_locations(collisions, place_index, 0, self.rules)
            ),
            lambda: assign_accident_keys(collisions),
        )
        run_concurrently(
            self.store.spark,
            lambda: self._publish(LOCATIONS, locations),
            lambda: self._stage_rows(
                "accidents", with_location_keys(accidents, locations, self.rules)
            ),
        )
        self._publish(ACCIDENTS, staging["accidents"])

    def _load_facts(self) -> None:
        staging = self.store.staging
        matched_accidents = accident_facts(
            staging["accidents"],
            staging["locations"],
            self.store.readings(),
            self.store.station_count(),
        )
        facts = staging.replace("accident_facts", matched_accidents)
        run_concurrently(
            self.store.spark,
            lambda: validate_keys({**self.store.warehouse.star(), FACTS: facts}),
            lambda: write_csv(facts, staging.folder / "accident_facts_csv"),
        )
        self._publish(FACTS, facts)

    def _publish(self, table: StarTable, df: DataFrame) -> None:
        if self._before_publishing:
            self._before_publishing(table.name)
        row_count = self.row_counts[table.name] = self.store.warehouse.replace(
            table, df
        )
        log.info(
            "Published %d rows in %s", row_count, self.store.warehouse.name_of(table)
        )
        if self._on_published:
            self._on_published(table.name, row_count)
