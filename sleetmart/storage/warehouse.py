"""Parquet storage for the five star schema tables, registered in a Spark catalog database.

Loads overwrite a table and merges append to it. Later updates and deletes go to a separate change log that is merged
on read; the table's catalog name then refers to a view that does the same. Once the change log is large enough
relative to the base table, it is compacted into it.
"""

import hashlib
from collections.abc import Sequence
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.catalog import Table

from sleetmart.operators.bitmaps import bitmap_semi_join
from sleetmart.operators.checkpoints import build_lookup, create_small_dataframe
from sleetmart.plans.star import (
    ACCIDENTS,
    FACTS,
    HOURS,
    JOINED_COLUMNS,
    LOCATIONS,
    STAR_TABLES,
    WEATHER,
    Star,
    StarTable,
    star_join,
)
from sleetmart.storage.files import Folder
from sleetmart.storage.staging import observe_row_count
from sleetmart.storage.upserts import IS_DELETED, UpsertTable

# Facts are partitioned by hour key ranges of about three months each, so a merge reads few files.
FACT_PARTITION = "hour_block"
HOURS_PER_BLOCK = 2048

# Compact when the ratio of change log rows to base table rows exceeds this threshold.
COMPACTION_RATIO = 0.5

_COMPACTED = "_folded"


class Warehouse:
    """External tables stored under ``folder``, so that a later session can register them in its own catalog."""

    def __init__(self, folder: Folder, database: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.database = (
            database
            or f"sleetmart_{hashlib.sha256(folder.absolute_path().encode()).hexdigest()[:12]}"
        )
        if not self.database.isidentifier():
            raise ValueError(f"Not a usable database name: {self.database!r}")
        self._description = f"Part of the sleetmart star in {folder.absolute_path()}"

    def name_of(self, table: StarTable) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table.name}"

    def exists(self, table: StarTable) -> bool:
        """Return whether the table is in the session catalog. Raise if an unrelated table has the same name."""
        return self._entry(self.name_of(table)) is not None

    def create(self) -> None:
        """Create the database and any missing star schema tables. Existing data is preserved."""
        location = _sql_literal(self.folder.absolute_path())
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in filterfalse(self.exists, STAR_TABLES):
            self._register(table)

    def drop(self) -> None:
        """Drop any existing star schema tables and their data, facts first. Other tables are not affected."""
        self.recover()
        for table in reversed(STAR_TABLES):
            self._unregister(table)
            self._empty(self._changes(table).folder, table)
            self._empty(self.folder / table.name, table)

    def read(self, table: StarTable) -> DataFrame:
        """Read a table with its change log applied."""
        df = self._read_base(table)
        if self.is_revised(table):
            df = self._changes(table).applied_to(df.select(*table.stored_types))
        return table.from_stored(df)

    def is_revised(self, table: StarTable) -> bool:
        """Return whether the table has changes that have not been compacted yet."""
        return bool(self._changes(table).segments())

    def star(self) -> Star:
        """Read all five star schema tables."""
        return {table: self.read(table) for table in STAR_TABLES}

    def joined(self, columns: Sequence[str] = JOINED_COLUMNS) -> DataFrame:
        """Join the fact table to its dimensions and select ``columns``.

        Readings that no fact references are filtered out before the shuffle. The smaller dimensions are joined last, so
        that their columns are not carried through the shuffles of the larger ones.
        """
        star = self.star()
        optimized_dimensions = {
            WEATHER: bitmap_semi_join(star[WEATHER], star[FACTS], WEATHER.key),
            HOURS: build_lookup(star[HOURS]).table,
        }
        return star_join(
            {**star, **optimized_dimensions},
            columns,
            order=(ACCIDENTS, WEATHER, LOCATIONS),
        )

    def replace(self, table: StarTable, rows: DataFrame) -> int:
        """Overwrite the table, discarding its change log, and return the number of rows written."""
        if self.is_revised(table):
            self._unregister(table)
            self._empty(self._changes(table).folder, table)
            self._register(table)
        row_count = self._insert(table, rows, overwrite=True)
        if self._folded_copy(table).exists():
            self._folded_copy(table).mark(_COMPACTED)
        return row_count

    def append(self, table: StarTable, rows: DataFrame) -> int:
        """Append rows and return the number written. Their keys must never have existed in the table."""
        return self._insert(table, rows, overwrite=False)

    def revise(self, table: StarTable, rows: DataFrame) -> None:
        """Upsert rows by key, treating rows with ``is_deleted`` set as deletes."""
        change_log = self._changes(table)
        flag_columns = [name for name in rows.columns if name == IS_DELETED]
        change_log.upsert(
            change_log.next_version(),
            rows.select(*table.columns, *flag_columns).toDF(
                *table.stored_types, *flag_columns
            ),
        )
        self._register(table)
        if (
            sum(segment.rows for segment in change_log.segments())
            > COMPACTION_RATIO * self._read_base(table).count()
        ):
            self.read(table).write.mode("overwrite").parquet(
                self._folded_copy(table).claim().path
            )
            self.recover()

    def recover(self) -> None:
        """Complete an interrupted upsert: publish any fully written compacted copy and recreate the views."""
        for table in STAR_TABLES:
            compacted_folder = self._folded_copy(table)
            if (compacted_folder / "_SUCCESS").exists() and not (
                compacted_folder / _COMPACTED
            ).exists():
                self.create()
                self.replace(table, self.spark.read.parquet(compacted_folder.path))
            elif self.is_revised(table) and self.exists(table):
                self._register(table)

    def _changes(self, table: StarTable) -> UpsertTable:
        folder = self.folder / f"{table.name}_changes"
        return UpsertTable(
            folder,
            _columns_ddl(table.stored_types),
            [table.own_stored_key],
            table.stored_key,
        )

    def _folded_copy(self, table: StarTable) -> Folder:
        return self.folder / f"{table.name}_folded"

    def _read_base(self, table: StarTable) -> DataFrame:
        return self.spark.read.schema(_schema_ddl(table)).parquet(
            (self.folder / table.name).path
        )

    def _base_name(self, table: StarTable) -> str:
        return self.name_of(table) + ("_base" if self.is_revised(table) else "")

    def _entry(self, name: str) -> Table | None:
        entry = (
            self.spark.catalog.getTable(name)
            if self.spark.catalog.tableExists(name)
            else None
        )
        if entry and entry.description != self._description:
            raise FileExistsError(
                f"The table {name} does not belong to the star in {self.folder}"
            )
        return entry

    def _register(self, table: StarTable) -> None:
        self._unregister(table)
        base_name = self._base_name(table)
        comment = _sql_literal(self._description)
        location = (self.folder / table.name).claim()
        location.create()
        partition_clause = (
            f"PARTITIONED BY ({FACT_PARTITION})" if table is FACTS else ""
        )
        self.spark.sql(
            f"CREATE TABLE {base_name} ({_schema_ddl(table)}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"{partition_clause} LOCATION {_sql_literal(location.absolute_path())} COMMENT {comment}"
        )
        if table is FACTS and location.names():
            self.spark.catalog.recoverPartitions(base_name)
        if base_name != self.name_of(table):
            self.spark.sql(
                f"CREATE VIEW {self.name_of(table)} COMMENT {comment} AS {self._changed_rows_sql(table)}"
            )

    def _changed_rows_sql(self, table: StarTable) -> str:
        change_log = self._changes(table)
        key = table.own_stored_key
        columns = ", ".join(f"`{name}`" for name in table.stored_types)
        paths = (
            change_log.location(segment).absolute_path().replace("`", "``")
            for segment in change_log.segments()
        )
        changes_sql = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{path}`" for path in paths
        )
        return f"""
            SELECT {columns} FROM {self._base_name(table)} ANTI JOIN ({changes_sql}) USING ({key})
            UNION ALL
            SELECT {columns} FROM (SELECT *, max(version) OVER (PARTITION BY {key}) AS latest FROM ({changes_sql}))
            WHERE version = latest AND NOT {IS_DELETED}"""

    def _unregister(self, table: StarTable) -> None:
        for name in (self.name_of(table), f"{self.name_of(table)}_base"):
            if entry := self._entry(name):
                self.spark.sql(
                    f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}"
                )

    def _empty(self, location: Folder, table: StarTable) -> None:
        if location.exists():
            create_small_dataframe(self.spark, [], _schema_ddl(table)).write.mode(
                "overwrite"
            ).parquet(location.claim().path)

    def _insert(self, table: StarTable, rows: DataFrame, overwrite: bool) -> int:
        output_df = table.to_stored(rows)
        if table is FACTS:
            hour_block = floor(col("hour_key") / HOURS_PER_BLOCK)
            output_df = output_df.withColumn(FACT_PARTITION, hour_block).hint(
                "rebalance", FACT_PARTITION
            )
        output_df, observation = observe_row_count(output_df)
        output_df.write.insertInto(self._base_name(table), overwrite=overwrite)
        return observation.get["rows"]


def _columns_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def _schema_ddl(table: StarTable) -> str:
    return _columns_ddl(
        {**table.stored_types, FACT_PARTITION: "bigint"}
        if table is FACTS
        else table.stored_types
    )


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
