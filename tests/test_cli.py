"""End-to-end CLI tests, from CSV ingestion to query results."""

from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from sleetmart.cli import main
from sleetmart.plans.star import FACTS, star_join
from sleetmart.session import session_settings
from sleetmart.settings import ValueRange, Rules
from sleetmart.storage.jdbc import configured_database
from sleetmart.storage.store import MartStore
from tests.support import assert_same_rows, data_folder, expected_rows


@pytest.fixture(autouse=True)
def default_database(spark):
    yield
    spark.catalog.setCurrentDatabase("default")


def write_delivery_files(data_dir, target):
    lines = pq.read_table(f"{data_dir}/file_lines.parquet").to_pylist()
    file_key = itemgetter("file_name", "file_kind", "file_group")
    for (name, kind, group), rows in groupby(
        sorted(lines, key=itemgetter("file_name", "line_no")), file_key
    ):
        (target / name).write_bytes(
            "".join(f"{row['line_text']}\n" for row in rows).encode()
        )
        yield f"{kind}:{group}={target / name}"


def test_csv_load_and_query_end_to_end(spark, tmp_path, capsys):
    data_dir = data_folder("sf0.001")
    mart = str(tmp_path / "mart")
    csv_path = str(tmp_path / "places.csv")
    expected_rows("geocode_neighbourhoods", data_dir).to_pandas().to_csv(
        csv_path, index=False
    )
    expected = expected_rows("import_csv_delivery", data_dir)

    assert main(["create", "--mart", mart]) == 0
    assert (
        main(
            [
                "load-csv",
                "--mart",
                mart,
                "--neighbourhoods",
                csv_path,
                *write_delivery_files(data_dir, tmp_path),
            ]
        )
        == 0
    )
    assert f"accident_facts: {expected.num_rows} rows" in capsys.readouterr().out
    assert_same_rows(star_join(MartStore(spark, mart).warehouse.star()), expected)
    assert main(["audit", "--mart", mart]) == 0

    statement = """
        SELECT h.year, count(*) AS accident_count
        FROM accident_facts f JOIN hours h ON h.key = f.hour_key JOIN locations l ON l.key = f.location_key
        WHERE l.city = 'Toronto' GROUP BY h.year"""
    sql_output = str(tmp_path / "by_sql")
    job_output = str(tmp_path / "by_name")
    assert (
        main(
            [
                "sql",
                "--mart",
                mart,
                "--database",
                "collisions",
                "--save",
                sql_output,
                statement,
            ]
        )
        == 0
    )
    assert (
        main(["run", "drill_year", mart, "--set", "city=Toronto", "--save", job_output])
        == 0
    )
    assert not spark.read.parquet(sql_output).isEmpty()
    assert_same_rows(spark.read.parquet(job_output), spark.read.parquet(sql_output))

    assert main(["drop", "--mart", mart]) == 0
    assert main(["run", "drill_year", mart]) == 1


def test_rejected_command_prints_reason(raw, tmp_path, capsys):
    assert (
        main(["load", "--mart", str(tmp_path), "--sources", raw, "--only", "weather"])
        == 1
    )
    assert "hours command" in capsys.readouterr().err


def test_load_accepts_rule_overrides_and_rejects_unknown_rules(spark, raw, tmp_path):
    load_args = ["load", "--mart", str(tmp_path), "--sources", raw, "--only", "hours"]
    assert (
        main([*load_args, "--rule", "radius_km=50", "--rule", "humidity=[10, 90]"]) == 0
    )
    assert MartStore(spark, str(tmp_path)).rules() == Rules(
        radius_km=50, humidity=ValueRange(10, 90)
    )
    with pytest.raises(SystemExit):
        main([*load_args, "--rule", "radius=50"])


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "rollup_city: Accidents per city, most first." in capsys.readouterr().out


@pytest.mark.parametrize("files", ["weather=a.csv", "sleet:1=a.csv", "a.csv"])
def test_file_arguments_require_known_kind_and_group(files):
    with pytest.raises(SystemExit):
        main(["load-csv", "--mart", "unused", "--sources", "unused", files])


def test_merge_withdraw_and_export_commands(spark, raw, copy, tmp_path_factory, capsys):
    mart_args = ["--mart", copy.root.path]
    withdrawal_path = str(tmp_path_factory.mktemp("lists") / "faulty")
    assert main(["merge", *mart_args, "--sources", raw]) == 0
    assert capsys.readouterr().out.count(": 0 rows added") == 3

    copy.warehouse.read(FACTS).limit(1).write.parquet(withdrawal_path)
    assert main(["withdraw", *mart_args, withdrawal_path]) == 0
    assert "changed facts: 0" not in capsys.readouterr().out

    with configured_database(spark) as database, session_settings(
        spark, {"spark.sleetmart.jdbc.url": database.url}
    ):
        assert [
            main(command)
            for command in (["db-drop"], ["db-create"], ["db-export", *mart_args])
        ] == [0, 0, 0]
        assert_same_rows(database.read(FACTS), copy.warehouse.read(FACTS))
