"""Tests that table maintenance jobs touch only the necessary data and are idempotent and resumable."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import (
    read_data_files,
    create_df,
    get_physical_plan,
    purchase,
    create_purchases_df,
    settings,
    stop_after_renames,
)
from tillworks.jobs import upkeep
from tillworks.operators import joins
from tillworks.operators.purchases import find_new_purchases
from tillworks.schemas import GEO_LOCATIONS, PURCHASE_LINES, PURCHASES
from tillworks.sources.tables import DayTable, Table, store

FIRST, SECOND, THIRD = (
    purchase(time=f"2024-03-0{day} 12:00:00+0000") for day in (1, 2, 3)
)
WRONG_PARTITION_ROW = purchase(
    "Lamp", None, "2024-03-02 23:30:00-0500", dt="2024-01-01"
)
ROWS = [FIRST, FIRST, SECOND, THIRD, WRONG_PARTITION_ROW]


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    purchases_table = DayTable(spark, tmp_path / "purchases", PURCHASES)
    purchases_table.append(create_purchases_df(spark, ROWS))
    return purchases_table


def to_csv_line(row) -> str:
    return ",".join("" if value is None else str(value) for value in row[:5])


def create_feed_df(spark, *lines_by_arrival_day):
    arrivals = [
        (day, line)
        for day, lines in enumerate(lines_by_arrival_day, start=10)
        for line in lines
    ]
    rows = [
        (line_id, 1, datetime(2024, 3, day, tzinfo=timezone.utc), line)
        for line_id, (day, line) in enumerate(arrivals)
    ]
    return create_df(spark, rows, PURCHASE_LINES)


def test_read_between_prunes_partitions(table):
    result_df = table.read_between("2024-03-02", "2024-03-09")
    assert_rows_equal(result_df, [SECOND, THIRD])
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "dt=2024-03-02",
        "dt=2024-03-03",
    }
    assert table.read_between("2025-01-01", "2025-01-02").isEmpty()


@pytest.mark.parametrize("count, is_broadcast", [(10, True), (40, False)])
def test_candidate_hashes_are_broadcast_up_to_quarter_of_limit(
    spark, table, count, is_broadcast
):
    new_rows = [purchase(f"Lamp {i}") for i in range(1, count)]
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "1000"}):
        new_purchases_df = find_new_purchases(
            create_purchases_df(spark, [FIRST, *new_rows]), table.read()
        )
    assert ("BroadcastHashJoin" in get_physical_plan(new_purchases_df)) == is_broadcast
    assert_rows_equal(new_purchases_df, new_rows)


def make_lamp_purchases(day: str) -> list[tuple]:
    return [purchase(f"Lamp {i}", time=f"{day} 12:00:00+0000") for i in range(250)]


@pytest.mark.parametrize("renames", range(5))
def test_partition_repair_recovers_from_interruption_at_each_step(
    table, tmp_path, renames
):
    files_before = read_data_files(tmp_path / "purchases/dt=2024-03-01")
    with stop_after_renames(renames):
        upkeep.repair_partitions(table)
    upkeep.repair_partitions(table)
    assert_rows_equal(
        table.read(), [*ROWS[:-1], (*WRONG_PARTITION_ROW[:5], "2024-03-02")]
    )
    assert table.days() == ["2024-03-01", "2024-03-02", "2024-03-03"]
    assert read_data_files(tmp_path / "purchases/dt=2024-03-01") == files_before
    assert upkeep.repair_partitions(table).isEmpty()


@pytest.mark.parametrize("renames", [0, 2, 4, 6])
def test_archiving_recovers_from_interruption_and_includes_late_purchases(
    spark, table, tmp_path, renames
):
    archive = DayTable(spark, tmp_path / "archive", upkeep.ARCHIVED_TOTALS_SCHEMA)
    files_before = read_data_files(tmp_path / "purchases/dt=2024-03-02")
    with stop_after_renames(renames):
        upkeep.archive_expired_partitions(table, archive, "2024-03-02")
    table.append(create_purchases_df(spark, [FIRST]))
    upkeep.archive_expired_partitions(table, archive, "2024-03-02")
    assert upkeep.archive_expired_partitions(table, archive, "2024-03-02") == []
    assert_rows_equal(table.read(), [SECOND, THIRD])
    assert_rows_equal(
        archive.read(),
        [("2024-01-01", "HOME", 1, 0.0), ("2024-03-01", "HOME", 3, 30.0)],
    )
    assert read_data_files(tmp_path / "purchases/dt=2024-03-02") == files_before


def test_replaced_files_are_deleted_only_if_all_written_by_current_run(
    spark, table, tmp_path
):
    table.drop_days(["2024-03-03"])
    assert read_data_files(tmp_path / "purchases/_replaced") == {}

    reopened_table = DayTable(spark, table.location, PURCHASES)
    reopened_table.append(create_purchases_df(spark, [WRONG_PARTITION_ROW]))
    dropped_files = read_data_files(tmp_path / "purchases/dt=2024-01-01")
    reopened_table.drop_days(["2024-01-01"])
    (backup_dir,) = (tmp_path / "purchases/_replaced").glob("*/dt=2024-01-01")
    assert len(dropped_files) == 2 and read_data_files(backup_dir) == dropped_files


def test_write_conflict_raises_and_preserves_staged_rows(spark, table):
    with pytest.raises(OSError, match="another writer"), table.change() as change:
        create_purchases_df(spark, [FIRST]).write.parquet(change.stage.path("rows"))
        change.install["rows"] = "dt=2024-03-01"
    assert change.stage.exists("rows")


@pytest.mark.parametrize("renames", [1, 4, 6])
def test_each_arrival_day_is_applied_to_totals_exactly_once(spark, tmp_path, renames):
    totals = DayTable(spark, tmp_path, upkeep.PRODUCT_TOTALS_SCHEMA)
    feed_df = create_feed_df(
        spark, [to_csv_line(FIRST)], [to_csv_line(FIRST), to_csv_line(THIRD)]
    )
    upkeep.initialize_product_totals(
        totals, create_purchases_df(spark, [FIRST, SECOND])
    )
    files_before = read_data_files(tmp_path / "dt=2024-03-02")
    with stop_after_renames(renames):
        upkeep.update_product_totals(totals, feed_df, "2024-03-11")
    upkeep.initialize_product_totals(
        totals, create_purchases_df(spark, [FIRST, SECOND])
    )
    upkeep.update_product_totals(totals, feed_df, "2024-03-11")
    assert upkeep.update_product_totals(totals, feed_df, "2024-03-11") == []
    expected = [
        ("2024-03-01", 3, 30.0),
        ("2024-03-02", 1, 10.0),
        ("2024-03-03", 1, 10.0),
    ]
    assert_rows_equal(totals.read().select("dt", "purchase_count", "spend"), expected)
    assert read_data_files(tmp_path / "dt=2024-03-02") == files_before


def test_incomplete_arrival_day_is_deferred_to_later_run(spark, tmp_path):
    totals = DayTable(spark, tmp_path, upkeep.PRODUCT_TOTALS_SCHEMA)
    line = to_csv_line(FIRST)
    assert upkeep.update_product_totals(
        totals, create_feed_df(spark, [line], [line]), "2024-03-10"
    ) == ["2024-03-10"]
    assert upkeep.update_product_totals(
        totals, create_feed_df(spark, [line], [line, line]), "2024-03-11"
    ) == ["2024-03-11"]
    assert_rows_equal(totals.read().select("purchase_count"), [(3,)])


def test_applied_day_is_not_reparsed_and_rejects_new_lines(spark, tmp_path):
    totals = DayTable(spark, tmp_path, upkeep.PRODUCT_TOTALS_SCHEMA)
    line = to_csv_line(FIRST)
    upkeep.update_product_totals(totals, create_feed_df(spark, [line]), "2024-03-10")
    with pytest.raises(
        upkeep.IncompleteDayError, match="2024-03-10 was added with 1 lines and has 2"
    ):
        upkeep.update_product_totals(
            totals, create_feed_df(spark, [line, line], [line]), "2024-03-11"
        )
    feed_df = store(create_feed_df(spark, [line], [line]), f"{tmp_path}/_feed")
    fails_if_parsed = F.when(
        F.col("line_id") == 0, F.raise_error("parsed again")
    ).otherwise(F.col("line"))
    assert upkeep.update_product_totals(
        totals, feed_df.withColumn("line", fails_if_parsed), "2024-03-11"
    ) == ["2024-03-11"]
    assert_rows_equal(totals.read().select("purchase_count"), [(2,)])


def patch_post_append_hook(monkeypatch, table: DayTable, hook) -> None:
    original_append = table.append

    def append_with_hook(*args, **kwargs):
        original_append(*args, **kwargs)
        hook()

    monkeypatch.setattr(table, "append", append_with_hook)
