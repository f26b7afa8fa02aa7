"""Tests that streaming results are independent of micro-batch boundaries, stops and restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, create_duckdb_connection
from tests.helpers import get_physical_plan, unreadable
from tests.odd_shop import FEED_START, odd_shop, format_timestamp, write_rows
from tillworks.plans.index import equivalent_sql
from tillworks.plans.live import queries
from tillworks.schemas import FEED_RUNS, PURCHASE_LINES
from tillworks.sources.buckets import BucketedTable
from tillworks.sources.dataset import Dataset
from tillworks.sources.feed import read_record_stream
from tillworks.streaming import buyers, runs, totals
from tillworks.streaming.runner import StreamRunner

QUERY_BY_JOB = {
    "top-categories": queries.stream_top_categories,
    "top-products": queries.stream_top_products_per_category,
    "country-spend": queries.stream_country_spend_upsert,
    "sliding-sales": queries.stream_sliding_category_sales,
    "quality": queries.stream_quality_monitor,
    "sessions": queries.stream_address_sessions,
    "first-purchases": queries.stream_first_time_addresses,
}
WEEK = timedelta(days=7)


class StreamHarness:
    """Manage one job's storage location and the landing directories that a test fills file by file."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.files = 0
        for table in ("purchase_lines", "feed_runs"):
            (base_dir / table).mkdir()

    def deliver(self, rows, table="purchase_lines"):
        self.files += 1
        path = self.folder / table / f"{self.files}.parquet"
        write_rows(path, table, rows)
        os.utime(path, (self.files, self.files))

    def stream(self, table="purchase_lines", schema=PURCHASE_LINES):
        return read_record_stream(
            self.spark, str(self.folder / table), schema, files_per_batch=1
        )

    def run(self, job, *inputs):
        with StreamRunner(str(self.folder / "job"), state_partitions=2) as self.runner:
            return job(self.runner, self.stream(), *inputs)

    def forget_last_commits(self):
        """Simulate a crash between the sink write and the checkpoint commit, so the last batch is replayed."""
        for commits_dir in self.folder.glob("job/_checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def make_line_row(line_id, arrival_offset, purchase_offset, ip_address="10.0.0.1"):
    return (
        line_id,
        1,
        FEED_START + arrival_offset,
        f"Kettle,1,{format_timestamp(FEED_START + purchase_offset)},HOME,{ip_address}",
    )


def assert_final_result(table, query, data_dir):
    expected = create_duckdb_connection(data_dir).execute(equivalent_sql(query))
    assert_rows_equal(
        table.read().select(*(column[0] for column in expected.description)),
        expected.fetchall(),
    )


def find_oversized_batches(ledger_df, max_bytes: int):
    batch_sizes_df = ledger_df.groupBy("batch_no").agg(
        F.sum("byte_count").alias("bytes"), F.count("*").alias("lines")
    )
    return batch_sizes_df.filter((F.col("bytes") > max_bytes) & (F.col("lines") > 1))


def test_runs_complete_whether_metadata_arrives_before_or_after_lines(feed, odd_dir):
    lines = odd_shop()["purchase_lines"]
    feed_runs = odd_shop()["feed_runs"]
    random.Random(5).shuffle(lines)
    for new_lines, new_runs in (
        (lines[:700], feed_runs[:2]),
        (lines[700:], []),
        ([], feed_runs[2:]),
    ):
        feed.deliver(new_lines)
        feed.deliver(new_runs, "feed_runs")
        table = feed.run(runs.track_run_completion, feed.stream("feed_runs", FEED_RUNS))
    assert_final_result(table, queries.stream_run_completion, odd_dir)


def test_late_purchase_merges_two_stored_sessions(feed):
    half_hour = timedelta(minutes=30)
    start_epoch = int(FEED_START.timestamp())
    feed.deliver(
        [make_line_row(1, WEEK / 2, -half_hour), make_line_row(2, WEEK / 2, half_hour)]
    )
    assert feed.run(buyers.track_sessions).read().count() == 2
    feed.deliver([make_line_row(3, WEEK, timedelta(0))])
    merged_session = (
        "10.0.0.1",
        start_epoch - 1800,
        start_epoch + 1800,
        3,
        3.0,
        "2024-03-25",
    )
    assert_rows_equal(feed.run(buyers.track_sessions).read(), [merged_session])


def test_single_line_batch_rewrites_only_affected_session_file(spark, feed):
    day = timedelta(days=1)
    feed.deliver(
        [
            make_line_row(i, WEEK, i % 6 * day + day / 2, f"buyer {i}")
            for i in range(600)
        ]
    )
    table = feed.run(buyers.track_sessions)
    files = set(feed.folder.glob("job/sessions/bucket=*/dt=*/*.parquet"))
    (target_file,) = (
        file
        for file in files
        if not spark.read.parquet(str(file)).filter("ip_address = 'buyer 2'").isEmpty()
    )
    feed.deliver([make_line_row(600, WEEK, 2 * day + day / 2, "buyer 2")])
    with unreadable(
        file
        for file in files
        if file.parts[-3] != target_file.parts[-3]
        or file.parts[-2] < target_file.parts[-2]
    ):
        feed.run(buyers.track_sessions)
    assert [file for file in files if not file.exists()] == [target_file]
    assert_rows_equal(
        table.read().groupBy("purchase_count").count(), [(1, 599), (2, 1)]
    )


def test_single_line_batch_reads_one_bucket_of_known_and_new_addresses(spark, feed):
    history_df = spark.range(300).selectExpr("concat('buyer ', id) AS ip_address")
    hour = timedelta(hours=1)
    feed.deliver([make_line_row(i, WEEK, hour, f"buyer {i}") for i in range(600)])
    table = feed.run(buyers.track_first_purchases, history_df)
    other_bucket = (
        1
        - spark.read.parquet(table.location)
        .filter("ip_address = 'buyer 400'")
        .first()
        .bucket
    )
    feed.deliver([make_line_row(600, WEEK, -hour, "buyer 400")])
    with unreadable(feed.folder.glob(f"job/*/bucket={other_bucket}/*.parquet")):
        feed.run(buyers.track_first_purchases, history_df)
    assert not feed.runner.queries[-1].lastProgress.stateOperators
    assert_rows_equal(
        table.read().select("line_id"), [(i,) for i in range(300, 601) if i != 400]
    )


def test_bucketed_table_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillworks.sources.buckets._SMALL_FILES_PER_FOLDER", 2)
    for i in range(7):
        table = BucketedTable(spark, str(tmp_path), "id BIGINT", "id", buckets=1 + i)
        table.append(spark.range(i, i + 1))
    assert (
        len(list(tmp_path.glob("bucket=0/*.parquet")))
        == len(list(tmp_path.glob("bucket=*/*.parquet")))
        <= 2
    )
    assert_rows_equal(table.rows_with(spark.range(3, 9)), [(i,) for i in range(3, 7)])


def test_closing_line_lookup_scans_only_run_time_range(feed, monkeypatch):
    day = timedelta(days=1)
    feed.deliver([(i, i % 5, FEED_START + i % 5 * day, "") for i in range(500)])
    feed.deliver(
        [(run_id, "shop", FEED_START, 100 + (run_id == 4)) for run_id in range(5)],
        "feed_runs",
    )
    feed.run(runs.track_run_completion, feed.stream("feed_runs", FEED_RUNS))
    feed.deliver([(500, 4, FEED_START + 4 * day, "")])
    plans = []
    original_with_totals_before = runs.with_totals_before

    def capture_plan(candidates_df, *args, **kwargs):
        plans.append(get_physical_plan(candidates_df))
        return original_with_totals_before(candidates_df, *args, **kwargs)

    monkeypatch.setattr(runs, "with_totals_before", capture_plan)
    with unreadable(
        feed.folder.glob("job/arrivals/arrival_day=2024-03-2[5-8]/*.parquet")
    ):
        table = feed.run(runs.track_run_completion, feed.stream("feed_runs", FEED_RUNS))
    assert "GreaterThanOrEqual(received_at" in plans[0]
    assert_rows_equal(
        table.read().select("closing_line_id"), [(495,), (496,), (497,), (498,), (500,)]
    )


def test_job_with_trigger_interval_publishes_as_lines_arrive(
    spark, feed, odd_dir, tmp_path
):
    with StreamRunner(
        str(tmp_path / "job"), interval="100 milliseconds", state_partitions=1
    ) as runner:
        table = totals.monitor_quality(
            runner, feed.stream(), Dataset(spark, odd_dir).product_catalog
        )
        valid_lines = [make_line_row(i, timedelta(0), timedelta(0)) for i in range(9)]
        empty_lines = [(i, 1, FEED_START, "") for i in (9, 10)]
        for rows, expected_metrics in (
            (valid_lines + empty_lines[:1], (10, 1, False)),
            (empty_lines[1:], (11, 2, True)),
        ):
            feed.deliver(rows)
            runner.queries[-1].processAllAvailable()
            assert_rows_equal(table.read().drop("start_seconds"), [expected_metrics])
        runner.stop()
