"""Streaming sessionization and new buyer detection.

State is stored in tables bucketed by IP address, so each micro-batch processes only the addresses it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import to_utc_date
from tillworks.operators.feed import complete_lines
from tillworks.operators.purchases import filter_with_buyer, filter_with_buyer_and_time
from tillworks.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from tillworks.sources.buckets import BucketedTable
from tillworks.streaming.ingest import timely_purchases
from tillworks.streaming.runner import StreamRunner
from tillworks.workspace import materialize, materialize_and_measure

SESSIONS = "ip_address STRING, start_seconds BIGINT, end_seconds BIGINT, purchase_count BIGINT, spend DOUBLE, dt STRING"
FIRST_PURCHASES = "ip_address STRING, first_seconds BIGINT, line_id BIGINT, product_name STRING, category STRING, price FLOAT"


def _address_bucketed_table(
    runner: StreamRunner, lines: DataFrame, name: str, schema: str
) -> BucketedTable:
    spark = lines.sparkSession
    return BucketedTable(
        spark, runner.path(name), schema, "ip_address", runner.partition_count(spark)
    )


def track_sessions(
    runner: StreamRunner, lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> BucketedTable:
    """Maintain the ``sessions`` table: open and closed sessions of on-time purchases, partitioned by UTC end date.

    Spark's session windows emit a session only once it closes, which would add a week of latency here.
    Instead, each micro-batch is aggregated into partial sessions, which are merged with existing
    sessions within ``gap_seconds``.
    """
    table = _address_bucketed_table(runner, lines, "sessions", SESSIONS)
    start = F.col("start_seconds")
    end = F.col("end_seconds")

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        partial_sessions_df, metrics = materialize_and_measure(
            build_partial_sessions(batch_df, gap_seconds),
            first_day=to_utc_date(F.min(start) - gap_seconds),
        )
        if metrics["first_day"] is None:
            return
        bounds_df = partial_sessions_df.groupBy("ip_address").agg(
            (F.min(start) - gap_seconds).alias("earliest"),
            (F.max(end) + gap_seconds).alias("latest"),
        )
        matched = table.select(
            bounds_df,
            (end >= F.col("earliest")) & (start <= F.col("latest")),
            metrics["first_day"],
        )
        sessions_df = merge_sessions(
            matched.rows.drop("dt").unionByName(partial_sessions_df), gap_seconds
        )
        table.replace(matched, sessions_df.withColumn("dt", to_utc_date(end)), label)

    on_time_df = filter_with_buyer(timely_purchases(runner, lines)).select(
        "ip_address", "purchase_seconds", "price"
    )
    runner.apply_batches(on_time_df, "sessions", table, merge_batch)
    return table


def track_first_purchases(
    runner: StreamRunner, lines: DataFrame, history: DataFrame
) -> BucketedTable:
    """Maintain the ``first_purchases`` table: the earliest purchase for each IP address not in ``history``.

    Historical addresses are written once to ``known_addresses``. A row is updated when an earlier
    purchase arrives late.
    """
    known_addresses = _address_bucketed_table(
        runner, lines, "known_addresses", "ip_address STRING"
    )
    if not known_addresses.has_applied("history"):
        known_addresses.append(
            filter_with_buyer(history).select("ip_address").distinct(), "history"
        )
    table = _address_bucketed_table(runner, lines, "first_purchases", FIRST_PURCHASES)
    purchase_struct = F.struct(*table.schema.names[1:])

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        earliest_df = materialize(
            batch_df.groupBy("ip_address").agg(F.min(purchase_struct).alias("purchase"))
        )
        existing_df = table.rows_with(earliest_df).select(
            "ip_address", purchase_struct.alias("stored")
        )
        updates_df = materialize(
            earliest_df.join(
                known_addresses.rows_with(earliest_df), "ip_address", "anti"
            )
            .join(existing_df, "ip_address", "left")
            .filter(F.col("stored").isNull() | (F.col("purchase") < F.col("stored")))
            .select("ip_address", "purchase.*")
        )
        table.replace(table.select(updates_df.select("ip_address")), updates_df, label)

    stream_df = filter_with_buyer_and_time(complete_lines(lines)).withColumnRenamed(
        "purchase_seconds", "first_seconds"
    )
    runner.apply_batches(
        stream_df.select(*table.schema.names), "first_purchases", table, upsert_batch
    )
    return table
