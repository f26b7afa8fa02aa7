"""Maintenance jobs for the purchases table and its daily totals. Each is safe to rerun after an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import count_and_spend, sum_columns
from tillworks.functions.times import (
    validate_date_string,
    to_utc_date,
    extract_local_date,
)
from tillworks.operators.columns import with_column_once
from tillworks.operators.feed import complete_lines, with_event_day
from tillworks.sources.tables import DayTable, rebalance_by_day
from tillworks.workspace import materialize_and_measure

ARCHIVED_TOTALS_SCHEMA = (
    "dt STRING, category STRING, purchase_count BIGINT, spend DOUBLE"
)
PRODUCT_TOTALS_SCHEMA = "dt STRING, category STRING, product_name STRING, purchase_count BIGINT, spend DOUBLE"

_METRIC_COLUMNS = ("purchase_count", "spend")
_PRODUCT_DAY_KEYS = ("dt", "category", "product_name")


class IncompleteDayError(RuntimeError):
    """Raised when an arrival day receives more lines after it was added to the totals."""


def repair_partitions(table: DayTable) -> DataFrame:
    """Move purchases with a valid ``purchase_dt`` to the partition for its local date.

    Only partitions that lose or gain rows are rewritten, all in one commit, and only the moved rows are
    shuffled. Returns the number of ``rows`` moved from each ``dt`` to each ``right_day``.
    """
    table.recover()
    expected_day = F.coalesce(extract_local_date(F.col("purchase_dt")), F.col("dt"))
    purchases_df = with_column_once(table.read(), "right_day", expected_day)
    is_misplaced = F.col("dt") != F.col("right_day")
    misplaced_df, metrics = materialize_and_measure(
        purchases_df.filter(is_misplaced),
        losing=F.collect_set("dt"),
        gaining=F.collect_set("right_day"),
    )
    if affected_days := {*metrics["losing"], *metrics["gaining"]}:
        unchanged_df = purchases_df.filter(
            F.col("dt").isin(affected_days) & ~is_misplaced
        )
        moved_df = rebalance_by_day(misplaced_df.withColumn("dt", F.col("right_day")))
        table.replace_days(
            unchanged_df.unionByName(moved_df), affected_days, shuffle=False
        )
    return misplaced_df.groupBy("dt", "right_day").agg(F.count("*").alias("rows"))


def archive_expired_partitions(
    table: DayTable, archive: DayTable, cutoff_day: str
) -> list[str]:
    """Aggregate partitions older than ``cutoff_day`` into ``archive``, drop them and return their dates.

    The archive (``ARCHIVED_TOTALS_SCHEMA``) tracks the files it has processed, so an interruption between the
    two steps causes no double counting, and late-arriving purchases for an expired day are added to its totals.
    """
    table.recover()
    expired_days = [
        day for day in table.days() if day < validate_date_string(cutoff_day)
    ]
    if not expired_days:
        return []
    expired_df = table.read_days(expired_days)
    input_files = set(expired_df.inputFiles())
    unprocessed_files = input_files - archive.notes_on("counted_files")
    if unprocessed_files:
        expired_df = (
            expired_df
            if unprocessed_files == input_files
            else table.read_files(unprocessed_files)
        )
        totals_df = (
            expired_df.groupBy("dt", "category")
            .agg(*count_and_spend())
            .unionByName(archive.read_days(expired_days))
        )
        totals_df = totals_df.groupBy("dt", "category").agg(
            *sum_columns(*_METRIC_COLUMNS)
        )
        archive.replace_days(totals_df, notes={"counted_files": unprocessed_files})
    table.drop_days(expired_days)
    return expired_days


def get_daily_category_totals(table: DayTable, archive: DayTable) -> DataFrame:
    """Return daily totals per category across live and archived data, with each row's source in ``store``."""
    live_df = (
        table.read()
        .groupBy("dt", "category")
        .agg(*count_and_spend())
        .withColumn("store", F.lit("live"))
    )
    archived_df = archive.read().withColumn("store", F.lit("archive"))
    return live_df.unionByName(archived_df).select(
        "dt", "category", "store", *_METRIC_COLUMNS
    )


def initialize_product_totals(totals_table: DayTable, purchases_df: DataFrame) -> None:
    """Backfill a ``PRODUCT_TOTALS_SCHEMA`` table from historical purchases, unless already backfilled."""
    if not totals_table.has_applied("history"):
        totals_table.append(
            purchases_df.groupBy(*_PRODUCT_DAY_KEYS).agg(*count_and_spend()), "history"
        )


def update_product_totals(
    totals_table: DayTable, lines_df: DataFrame, last_whole_day: str
) -> list[str]:
    """Add each UTC arrival day through ``last_whole_day`` to the totals exactly once, and return the new days.

    For days already processed, only the arrival times are read. If such a day now has more lines, it was
    incomplete: nothing is added and `IncompleteDayError` is raised. New days are parsed in one pass,
    and each rewrites only the partitions that its purchases belong to.
    """
    received_at = F.col("received_at")
    arrivals_df = lines_df.withColumn(
        "arrival", to_utc_date(F.unix_seconds(received_at))
    )
    line_counts = dict(arrivals_df.groupBy("arrival").count().collect())
    processed_days = set()
    for day, count in line_counts.items():
        if recorded_counts := totals_table.notes_on(f"lines_of_{day}"):
            processed_days.add(day)
            if count > int(min(recorded_counts)):
                raise IncompleteDayError(
                    f"{day} was added with {min(recorded_counts)} lines and has {count} now"
                )
    last_whole_day = validate_date_string(last_whole_day)
    new_days = sorted(
        day for day in line_counts.keys() - processed_days if day <= last_whole_day
    )
    if not new_days:
        return []

    # The comparison with a timestamp literal is pushed down to the scan, which then skips older files.
    is_new = (
        received_at >= F.lit(f"{new_days[0]}T00:00:00Z").cast("timestamp")
    ) & F.col("arrival").isin(new_days)
    batches_df, metrics = materialize_and_measure(
        with_event_day(complete_lines(arrivals_df.filter(is_new)))
        .filter(F.col("dt").isNotNull())
        .groupBy("arrival", *_PRODUCT_DAY_KEYS)
        .agg(*count_and_spend()),
        days=F.collect_set(F.array("arrival", "dt")),
    )
    for arrival_day in new_days:
        batch_df = batches_df.filter(F.col("arrival") == arrival_day).drop("arrival")
        existing_df = totals_table.read_days(
            day for arrival, day in metrics["days"] if arrival == arrival_day
        )
        merged_df = (
            existing_df.unionByName(batch_df)
            .groupBy(*_PRODUCT_DAY_KEYS)
            .agg(*sum_columns(*_METRIC_COLUMNS))
        )
        totals_table.replace_days(
            merged_df,
            notes={f"lines_of_{arrival_day}": [str(line_counts[arrival_day])]},
        )
    return new_days
