"""Integration tests for the CLI commands, run in sequence on each other's output."""

import shutil

import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import read_data_files, purchase
from tests.odd_shop import FEED_START, write_edge_case_dataset
from tillworks.cli import main

LINE_TEMPLATE = "Kettle,10.0,2024-03-{day} 12:00:00+0000,HOME,10.0.0.1\n"


def run(*command, **options) -> None:
    main(
        [
            *command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_ingestion_and_table_maintenance_end_to_end(spark, tmp_path):
    landing, folders, table, archive = (
        tmp_path / name for name in ("landing", "folders", "table", "archive")
    )
    landing.mkdir()
    for name in ("1.txt", "2.txt"):
        (landing / name).write_text(LINE_TEMPLATE.format(day=20))
        run("ingest", landing=landing, folders=folders)
    run("compact", folders=folders)
    assert len(read_data_files(folders)) == 1

    write_edge_case_dataset(
        tmp_path,
        purchase_lines=[(1, 1, FEED_START, LINE_TEMPLATE.format(day=24).strip())],
    )
    run("migrate", folders=folders, table=table)
    run("load-day", table=table, day="2024-03-22", arrivals=landing)
    run("merge", table=table, data=tmp_path, quarantine=tmp_path / "quarantine")
    run("refile", table=table)
    with pytest.raises(ValueError):
        run("expire", table=table, archive=archive, keep_from="2024-3-21")
    run("expire", table=table, archive=archive, keep_from="2024-03-21")
    assert_rows_equal(
        spark.read.parquet(str(table)).drop("dt"),
        [purchase(time="2024-03-24 12:00:00+0000")[:5]],
    )
    assert_rows_equal(spark.read.parquet(str(archive)).drop("dt"), [("HOME", 4, 40.0)])


def test_loads_reference_csv_files_into_tables(spark, tmp_path):
    blocks, locations, catalog = (
        tmp_path / f"{name}.csv" for name in ("blocks", "locations", "catalog")
    )
    blocks.write_text("broken\n0.0.1.7/24,9,1,,0,0\n")
    locations.write_text(
        '1,en,NO,North,AA,Old,0\n1,en,NO,North,AA,"Ö, Upper",0\n', encoding="utf-8"
    )
    catalog.write_text(
        'product_code,product_name,category,price\nK1,"Kettle, 2 l ",HOME,20\n'
    )
    run("build-lookup", blocks=blocks, locations=locations, target=tmp_path / "release")
    run(
        "update-locations",
        table=tmp_path / "countries",
        locations=locations,
        target=tmp_path / "again",
    )
    run("load-catalog", catalog=catalog, target=tmp_path)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/release/country_lookup"),
        [(2, "0.0.1.7/24", 256, 511, 1, "Ö, Upper")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/countries"),
        [(1, "en", "NO", "North", "AA", "Ö, Upper", 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/products"),
        [("HOME", "Kettle, 2 l ", "K1", 1, 20.0, 20.0, 1)],
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/categories"), [("HOME",)])


def test_dataset_commands_write_output_tables(spark, tmp_path):
    write_edge_case_dataset(
        tmp_path,
        purchases=[],
        purchase_lines=[(1, 1, FEED_START, LINE_TEMPLATE.format(day=24).strip())],
    )
    landing = tmp_path / "live/purchase_lines.parquet"
    landing.mkdir(parents=True)
    shutil.copy(tmp_path / "purchase_lines.parquet", landing)
    run("query", "tag_event_dates", data=tmp_path, output=tmp_path / "tags")
    run("validate", data=tmp_path, target=tmp_path / "checked")
    run("update-totals", table=tmp_path / "totals", data=tmp_path, through="2024-03-25")
    run("stream", "sessions", data=tmp_path / "live", target=tmp_path / "job")
    for table in ("tags", "checked/lines/verdict=valid", "totals", "job/sessions"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1
