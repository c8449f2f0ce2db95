"""JDBC storage for the star schema, with primary and foreign keys. Supports PostgreSQL and Derby."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from sleetmart.concurrency import run_concurrently
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.plans.star import (
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    STORED_KEY,
    Star,
    StarTable,
)
from sleetmart.session import runs_in_one_process

SETTING_PREFIX = "spark.sleetmart.jdbc."
CONNECTIONS_PER_TABLE = 8
ROWS_PER_BATCH = 10_000

# Allowed values per column, enforced by CHECK constraints.
ENUMERATIONS = {
    "day_of_week": "MONDAY TUESDAY WEDNESDAY THURSDAY FRIDAY SATURDAY SUNDAY".split(),
    "month": "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split(),
}

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
}

# Columns that are strings in Spark but have a narrower type in the database. They are converted via a short VARCHAR.
_SHORT_TEXT = "VARCHAR(16)"
_NARROW_TYPES = {"accident_time": "TIME", **dict.fromkeys(ENUMERATIONS, _SHORT_TEXT)}

# Suppress Derby's log file, and disable the lock timeout so that a writer waits for another writer's table lock.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.locks.waitTimeout": "-1",
}
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A database accessed by JDBC URL. The JDBC driver jar must be on the classpath of all Spark processes."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS_PER_TABLE

    def create(self) -> None:
        """Create any missing star schema tables."""
        self._execute(
            self._definition(table) for table in STAR_TABLES if not self.exists(table)
        )

    def drop(self) -> None:
        """Drop any existing star schema tables, even if they contain data. Other tables are not affected."""
        self._execute(
            f'DROP TABLE "{table.name}"'
            for table in reversed(STAR_TABLES)
            if self.exists(table)
        )

    def exists(self, table: StarTable) -> bool:
        """Return whether the table exists in the database."""
        with closing(self._connect()) as connection:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), table.name, None
                )
            ) as result:
                return result.next()

    def export(self, star: Star) -> None:
        """Sync the database with ``star``: insert new rows, replace changed rows and delete rows no longer present.

        Spark computes the diff and writes only that, in parallel, to per-export staging tables. A single transaction
        then applies it, dimensions before facts, so a failed export leaves the target tables unchanged.
        """
        self.create()
        staging_tables = {
            table: f'"{table.name}_{uuid.uuid4().hex}"' for table in STAR_TABLES
        }
        self._execute(
            self._inbox_definition(table, staging_table)
            for table, staging_table in staging_tables.items()
        )
        try:
            run_concurrently(
                self.spark,
                *(
                    partial(self._send, table, star[table], staging_tables[table])
                    for table in staging_tables
                ),
            )
            non_empty_tables = [
                table for table in reversed(STAR_TABLES) if self._key_range(table)
            ]
            # Defer constraints because a changed dimension row is deleted and reinserted while facts reference it.
            defer_constraints = (
                ["SET CONSTRAINTS ALL DEFERRED"] if non_empty_tables else []
            )
            deletes = [
                _delete_statement(table, staging_tables[table])
                for table in non_empty_tables
            ]
            self._execute(
                [
                    *defer_constraints,
                    *deletes,
                    *(
                        _insert_statement(table, staging_table)
                        for table, staging_table in staging_tables.items()
                    ),
                ]
            )
        finally:
            self._execute(
                f"DROP TABLE {staging_table}"
                for staging_table in staging_tables.values()
            )

    def read(self, table: StarTable) -> DataFrame:
        """Read a table in parallel, partitioned by key range."""
        columns = ", ".join(
            f'{_staging_column_sql(name)} AS "{name}"' for name in table.stored_types
        )
        reader = self.spark.read.options(
            **self.properties, fetchsize=ROWS_PER_BATCH, pushDownPredicate=False
        )
        subquery = f'(SELECT {columns} FROM "{table.name}") AS stored'
        bounds = self._key_range(table) or (0, 0)
        df = reader.jdbc(
            self.url, subquery, table.own_stored_key, *bounds, self.connections
        )
        return table.from_stored(
            df.select(
                *(
                    col(name).cast(data_type)
                    for name, data_type in table.stored_types.items()
                )
            )
        )

    def _send(self, table: StarTable, rows: DataFrame, staging_table: str) -> None:
        """Write the diff between ``rows`` and the target table to the staging table, flagging deletes ``is_gone``."""
        changes = table.to_stored(rows).withColumn("is_gone", lit(False))
        if self._key_range(table):
            key = table.own_stored_key
            row_struct = struct(*table.stored_types)
            existing_df = table.to_stored(self.read(table)).select(
                key, row_struct.alias("held")
            )
            diff_df = (
                changes.select(key, row_struct.alias("wanted"))
                .join(existing_df, key, "full")
                .filter("NOT wanted <=> held")
            )
            flagged_df = diff_df.selectExpr(
                "coalesce(wanted, held) AS changed", "wanted IS NULL AS is_gone"
            )
            changes = checkpoint(flagged_df.select("changed.*", "is_gone"))
        # Repartition, because just capping the writer's connections would coalesce the scan to that many tasks.
        writer = changes.repartition(
            self.connections, table.own_stored_key
        ).write.options(batchsize=ROWS_PER_BATCH)
        writer.jdbc(self.url, staging_table, "append", dict(self.properties))

    def _key_range(self, table: StarTable) -> tuple[int, int] | None:
        key = table.own_stored_key
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(
                f'SELECT MIN("{key}"), MAX("{key}") FROM "{table.name}"'
            )
            result.next()
            return (
                None
                if result.getObject(1) is None
                else (result.getLong(1), result.getLong(2))
            )

    def _definition(self, table: StarTable) -> str:
        clauses = [
            f'"{name}" {_NARROW_TYPES.get(name, sql_type)}'
            for name, sql_type in self._plain_types(table).items()
        ]
        clauses.append(f"PRIMARY KEY ({_quote_identifiers(table.stored_key)})")
        for name in sorted(ENUMERATIONS.keys() & table.attributes):
            clauses.append(f'CHECK ("{name}" IN {tuple(ENUMERATIONS[name])})')
        for dimension in DIMENSIONS if table is FACTS else ():
            clauses.append(
                f'FOREIGN KEY ("{dimension.key}") REFERENCES "{dimension.name}" ("{STORED_KEY}") DEFERRABLE'
            )
        return f'CREATE TABLE "{table.name}" ({", ".join(clauses)})'

    def _inbox_definition(self, table: StarTable, staging_table: str) -> str:
        columns = ", ".join(
            f'"{name}" {sql_type}'
            for name, sql_type in self._plain_types(table).items()
        )
        return f'CREATE TABLE {staging_table} ({columns}, "is_gone" BOOLEAN, PRIMARY KEY ("{table.own_stored_key}"))'

    def _plain_types(self, table: StarTable) -> dict[str, str]:
        sql_types = {
            **_SQL_TYPES,
            "string": "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT",
        }
        return {
            name: sql_types[data_type] for name, data_type in table.stored_types.items()
        }

    def _execute(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        statements = list(statements)
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """The database in ``spark.sleetmart.jdbc.url``, with any settings ``user``, ``password`` and ``connections``.

    Without a URL, an in-memory Derby database stands in until the block ends. It starts no server and only this
    process can see it, so a cluster must name a real one.
    """
    connections = int(
        spark.conf.get(f"{SETTING_PREFIX}connections", str(CONNECTIONS_PER_TABLE))
    )
    if url := spark.conf.get(f"{SETTING_PREFIX}url", None):
        credentials = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("user", "password")
        }
        yield Database(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
            connections,
        )
        return
    if not runs_in_one_process(spark):
        raise ValueError(
            f"Set {SETTING_PREFIX}url: executors cannot see a database inside this process"
        )

    java = spark._jvm.java
    for name, value in _DERBY_PROPERTIES.items():
        java.lang.System.getProperties().putIfAbsent(name, value)
    url = f"jdbc:derby:memory:sleetmart{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=connections)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _staging_column_sql(name: str) -> str:
    return f'CAST("{name}" AS {_SHORT_TEXT})' if name in _NARROW_TYPES else f'"{name}"'


def _delete_statement(table: StarTable, staging_table: str) -> str:
    key = table.own_stored_key
    return f'DELETE FROM "{table.name}" WHERE "{key}" IN (SELECT "{key}" FROM {staging_table})'


def _insert_statement(table: StarTable, staging_table: str) -> str:
    def cast_column(name: str) -> str:
        return (
            f"CAST({_staging_column_sql(name)} AS {_NARROW_TYPES[name]})"
            if name in _NARROW_TYPES
            else f'"{name}"'
        )

    columns = _quote_identifiers(table.stored_types)
    values = ", ".join(map(cast_column, table.stored_types))
    return f'INSERT INTO "{table.name}" ({columns}) SELECT {values} FROM {staging_table} WHERE NOT "is_gone"'
