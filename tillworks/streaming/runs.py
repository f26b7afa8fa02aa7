"""Detect upload runs whose received line count has reached the announced count."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import floor_div
from tillworks.functions.times import DAY, HOUR, to_epoch_day, to_utc_date
from tillworks.operators.joins import Lookup
from tillworks.operators.ranking import with_totals_before
from tillworks.sources.feed import read_record_stream
from tillworks.sources.tables import DayTable, Table
from tillworks.streaming.runner import StreamRunner
from tillworks.workspace import materialize_and_measure

COMPLETED_RUNS = "run_id BIGINT, sender STRING, expected_lines INT, closing_line_id BIGINT, elapsed_micros BIGINT, dt STRING"
_MAX_FILTER_RANGES = 32


def track_run_completion(
    runner: StreamRunner,
    lines: DataFrame,
    announcements: DataFrame,
    files_per_batch: int | None = None,
) -> DayTable:
    """Maintain ``completed_runs``: one row per completed run with its closing line, partitioned by start date.

    Lines and announcements may arrive out of order. Streaming state holds one fixed-size row per run,
    regardless of line count: its announcement, line count, and first and last arrival times. The lines
    themselves are appended to ``arrivals``. The closing line is looked up there within that time range,
    and recomputed if a line with an earlier timestamp arrives late.
    """
    spark = lines.sparkSession
    arrival_records = lines.filter(F.col("run_id").isNotNull()).select(
        "run_id",
        "line_id",
        "received_at",
        to_utc_date(F.unix_seconds("received_at")).alias("arrival_day"),
    )
    arrivals = runner.append(arrival_records, "arrivals", "arrival_day")
    runner.catch_up()

    arrivals_stream = read_record_stream(
        spark, arrivals.location, arrivals.schema, files_per_batch
    )
    completed_runs = (
        arrivals_stream.unionByName(announcements, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("sender", "started_at", "expected_lines")
            ),
            F.count("line_id").alias("line_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .filter(F.col("expected_lines").between(1, F.col("line_count")))
    )
    table = DayTable(spark, runner.path("completed_runs"), COMPLETED_RUNS)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(_with_closing_lines(batch_df, arrivals, table), ["run_id"], label)

    runner.apply_batches(
        completed_runs, "completed_runs", table, upsert_batch, "update"
    )
    return table


def _with_closing_lines(
    completed_runs: DataFrame, arrivals: Table, table: DayTable
) -> DataFrame:
    """Find each run's closing line, the line at which it reaches its expected count.

    Additional lines can only move completion earlier, so lines received after a stored closing line are skipped.
    """
    start_day = to_utc_date(F.unix_seconds("started_at"))
    completed_runs, metrics = materialize_and_measure(
        completed_runs, days=F.collect_set(start_day)
    )
    closed_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("elapsed_micros")
    )
    first_hour, last_hour = (
        floor_div(F.unix_seconds(ts), HOUR)
        for ts in ("first_at", F.least(closed_at, "last_at"))
    )
    run_lookup = Lookup.of(
        completed_runs.join(
            table.read_days(metrics["days"]).select("run_id", "elapsed_micros"),
            "run_id",
            "left",
        ),
        matches="line_count",
        hours=F.collect_set(F.array(first_hour, last_hour)),
    )
    arrivals_in_range = arrivals.read().filter(
        _arrival_time_filter(run_lookup.measures["hours"])
    )
    candidates = run_lookup.join_to(
        arrivals_in_range,
        ["run_id"],
        where=closed_at.isNull() | (F.col("received_at") <= closed_at),
    )
    ranked_lines = with_totals_before(
        candidates, ["run_id"], ["received_at", "line_id"], earlier=F.lit(1)
    )
    return ranked_lines.filter(F.col("earlier") + 1 == F.col("expected_lines")).select(
        "run_id",
        "sender",
        "expected_lines",
        F.col("line_id").alias("closing_line_id"),
        (F.unix_micros("received_at") - F.unix_micros("started_at")).alias(
            "elapsed_micros"
        ),
        start_day.alias("dt"),
    )


def _arrival_time_filter(hour_ranges: Iterable[Sequence[int]]) -> Column:
    """Build a predicate covering the inclusive hour ranges, enabling partition pruning and row group skipping."""
    merged_ranges = []
    for first, last in sorted(map(tuple, hour_ranges)):
        if merged_ranges and (
            first <= merged_ranges[-1][1] or len(merged_ranges) == _MAX_FILTER_RANGES
        ):
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last + 1)
        else:
            merged_ranges.append([first, last + 1])
    days = {
        hour * HOUR // DAY
        for start, stop in merged_ranges
        for hour in range(start, stop)
    }
    in_any_range = F.lit(False)
    for bounds in merged_ranges:
        start, stop = (F.timestamp_seconds(F.lit(hour * HOUR)) for hour in bounds)
        in_any_range |= (F.col("received_at") >= start) & (F.col("received_at") < stop)
    return to_epoch_day(F.col("arrival_day")).isin(days) & in_any_range
