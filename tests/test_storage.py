"""Tests that stored data round-trips unchanged and survives a job failing mid-write."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, isnull, lit

from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.plans.star import ACCIDENTS, FACTS, HOURS, STAR_TABLES, WEATHER
from sleetmart.session import session_settings
from sleetmart.storage import jdbc, segments
from sleetmart.storage.csv_tables import read_csv, write_csv
from sleetmart.storage.files import Folder, output_folder, shared_folder
from sleetmart.storage.staging import TableFolder
from sleetmart.storage.upserts import UpsertTable
from sleetmart.storage.warehouse import Warehouse
from tests.support import assert_same_rows


def test_csv_round_trip(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    texts = [
        " a ",
        " ",
        "\ta\xa0",
        'say "hi", \\"',
        '"',
        "#x",
        "a\nb",
        "a\r\nb\r",
        "NA",
        "null",
        "é" * 50_000,
        None,
    ]
    df = create_small_dataframe(
        spark,
        [(text, i / 7) for i, text in enumerate(texts)],
        "text string, share double",
    )
    folder = Folder(spark, tmp_path / "export")
    write_csv(df, folder)
    write_csv(df, folder)
    assert_same_rows(read_csv(folder, df.schema), df)


@pytest.mark.parametrize(
    "write",
    [
        lambda root: write_csv(root.spark.range(1), root / "hours"),
        lambda root: TableFolder(root).replace("hours", root.spark.range(1)),
        lambda root: Warehouse(root).create(),
        lambda root: Warehouse(root).drop(),
    ],
    ids=["csv", "staging", "create", "drop"],
)
def test_externally_written_folder_is_not_overwritten(spark, tmp_path, write):
    spark.range(5).write.parquet(str(tmp_path / "hours"))
    with pytest.raises(FileExistsError):
        write(Folder(spark, tmp_path))
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 5


def test_default_output_folder_is_unique_and_under_shared_folder(spark):
    first = output_folder(spark)
    second = output_folder(spark)
    assert first.path != second.path
    assert first.path.startswith(shared_folder(spark).path)


class TestUpserts:
    SCHEMA = "key int, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = UpsertTable(Folder(spark, tmp_path / "table"), self.SCHEMA, ["key"])
        self.upsert(table, 0, dict.fromkeys(range(1000), 1))
        return table

    def upsert(self, table, version, changes):
        changes_df = create_small_dataframe(
            table.folder.spark, list(changes.items()), self.SCHEMA
        )
        table.upsert(version, changes_df.withColumn("is_deleted", isnull("value")))

    def test_upsert_writes_only_changed_rows(self, table):
        self.upsert(table, 1, {5: 2, 6: None, 1000: 2})
        assert [segment.rows for segment in table.segments()] == [1000, 3]
        assert sorted(table.read().filter("key IN (4, 5, 6, 1000)").collect()) == [
            (4, 1),
            (5, 2),
            (1000, 2),
        ]

    def test_upsert_ignores_already_committed_version(self, table):
        self.upsert(table, 0, {5: 99})
        assert {row.value for row in table.read().collect()} == {1}

    def test_interrupted_upsert_is_not_visible_until_retried(self, table, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(table.folder, "mark", die)
            self.upsert(table, 1, {5: 2})
        assert table.read().filter("key = 5").collect() == [(5, 1)]
        self.upsert(table, 1, {5: 2})
        assert table.read().filter("key = 5").collect() == [(5, 2)]

    def test_compaction_skips_large_segment_until_newer_segments_exceed_its_size(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
        self.upsert(table, 1, {0: None, 1: 2})
        self.upsert(table, 2, {1: 3, 2: None})
        assert table.segments() == [(0, 0, 1000), (1, 2, 3)]
        assert sorted(table.read().collect())[:2] == [(1, 3), (3, 1)]

        self.upsert(table, 3, dict.fromkeys(range(3, 1003), 4))
        assert table.segments() == [(0, 3, 1001)]
        assert len(table.superseded()) == len(table.folder.names()) - len(
            ["folder", "marker"]
        )
        assert sorted(table.read().collect())[:2] == [(1, 3), (3, 4)]


def die(*_, **__):
    raise ConnectionError


def test_recovery_completes_interrupted_revision_compaction(
    spark, loaded, copy, monkeypatch
):
    revised_df = loaded.warehouse.read(FACTS).withColumn("is_fatal", ~col("is_fatal"))
    warehouse = copy.warehouse
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "_insert", die)
        warehouse.revise(FACTS, revised_df)
    warehouse.recover()
    assert not warehouse.is_revised(FACTS)
    assert_same_rows(warehouse.read(FACTS), revised_df)
    assert_same_rows(
        FACTS.from_stored(spark.table(warehouse.name_of(FACTS))), revised_df
    )


def test_drop_deletes_star_data_and_preserves_other_tables(spark, loaded, tmp_path):
    warehouse = Warehouse(Folder(spark, tmp_path / "it's a star"))
    warehouse.create()
    warehouse.replace(FACTS, loaded.warehouse.read(FACTS))
    assert_same_rows(warehouse.read(FACTS), loaded.warehouse.read(FACTS))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.notes")

    warehouse.drop()
    assert not any(map(warehouse.exists, STAR_TABLES))
    assert spark.table(f"{warehouse.database}.notes").count() == 3
    warehouse.create()
    assert spark.table(warehouse.name_of(FACTS)).isEmpty()


def test_create_and_drop_reject_tables_owned_by_another_mart(spark, loaded, tmp_path):
    other_warehouse = Warehouse(Folder(spark, tmp_path), loaded.warehouse.database)
    for action in (other_warehouse.create, other_warehouse.drop):
        with pytest.raises(FileExistsError):
            action()
    assert all(map(loaded.warehouse.exists, STAR_TABLES))


def test_stored_star_schema_can_be_registered_in_another_database(spark, loaded):
    attached = Warehouse(loaded.warehouse.folder, "attached")
    attached.create()
    for table in STAR_TABLES:
        assert_same_rows(
            table.from_stored(spark.table(attached.name_of(table))),
            loaded.warehouse.read(table),
        )


def test_jdbc_export_syncs_inserts_updates_and_deletes(spark, loaded):
    star = loaded.warehouse.star()
    extra_weather_df = (
        star[WEATHER]
        .filter("weather_key = 0")
        .withColumn("weather_key", lit(-1).cast("bigint"))
    )
    stale_star = {
        **star,
        ACCIDENTS: star[ACCIDENTS].withColumn("accident_time", lit("00:00:01")),
        WEATHER: star[WEATHER].filter("temperature > 0").union(extra_weather_df),
        FACTS: star[FACTS]
        .filter("is_fatal")
        .withColumn("weather_key", lit(-1).cast("bigint")),
    }
    with jdbc.configured_database(spark) as embedded_db:
        embedded_db.export(stale_star)
        settings = {
            "spark.sleetmart.jdbc.url": embedded_db.url,
            "spark.sleetmart.jdbc.connections": "3",
        }
        with session_settings(spark, settings), jdbc.configured_database(
            spark
        ) as configured_db:
            configured_db.export(star)
        for table in STAR_TABLES:
            assert_same_rows(embedded_db.read(table), star[table])

        spark.range(2).write.jdbc(embedded_db.url, "notes")
        embedded_db.drop()
        embedded_db.drop()
        assert not any(map(embedded_db.exists, STAR_TABLES))
        assert spark.read.jdbc(embedded_db.url, "notes").count() == 2


@pytest.mark.parametrize(
    ("table", "column", "value", "refusal"),
    [
        (FACTS, "weather_key", -1, "foreign key"),
        (HOURS, "month", "SMARCH", "check constraint"),
        (ACCIDENTS, "accident_time", "noon", "date/time"),
    ],
)
def test_jdbc_export_rolls_back_on_invalid_value(
    spark, loaded, table, column, value, refusal
):
    star = loaded.warehouse.star()
    with jdbc.configured_database(spark) as database:
        with pytest.raises(Py4JJavaError, match=refusal):
            database.export({**star, table: star[table].withColumn(column, lit(value))})
        assert database.read(HOURS).isEmpty()


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "runs_in_one_process", lambda _: False)
    with pytest.raises(ValueError, match="jdbc.url"), jdbc.configured_database(spark):
        pass
