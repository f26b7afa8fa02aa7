"""Common filters, deduplication and daily completeness metrics for the purchases table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import epoch_seconds, offset_minutes, utc_text
from tillworks.operators.feed import with_purchase_seconds
from tillworks.operators.grouping import reduce_by_key
from tillworks.operators.joins import GrowingLookup, Lookup
from tillworks.schemas import LINE_FIELDS, PURCHASE_COLUMNS

# Duplicates are byte-identical in these fields. Price is excluded because 0.0 also equals -0.0.
_TEXT_FIELDS = tuple(name for name in LINE_FIELDS if name != "price")


def filter_with_buyer(purchases: DataFrame) -> DataFrame:
    """Keep purchases that have a buyer, meaning any non-null, non-empty ``ip_address``."""
    return purchases.filter(F.col("ip_address") != "")


def filter_with_buyer_and_time(purchases: DataFrame) -> DataFrame:
    """Keep purchases that have a buyer and a valid timestamp, and add ``purchase_seconds``."""
    return with_purchase_seconds(filter_with_buyer(purchases)).filter(
        F.col("purchase_seconds").isNotNull()
    )


def filter_in_catalog(
    purchases: DataFrame, catalog: DataFrame, *keys: str
) -> DataFrame:
    """Keep purchases that match a catalog entry on all ``keys``."""
    return Lookup.of(catalog.select(*keys).distinct()).join_to(purchases, keys, "semi")


def normalize_times(purchases: DataFrame) -> DataFrame:
    """Add the epoch seconds, UTC offset and UTC timestamp string of ``purchase_dt``."""
    raw_ts = F.col("purchase_dt")
    parsed = purchases.withColumns(
        {
            "epoch_seconds": epoch_seconds(raw_ts),
            "offset_minutes": offset_minutes(raw_ts),
        }
    )
    return parsed.withColumn("utc_text", utc_text(F.col("epoch_seconds")))


def deduplicate(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases, keeping the earliest ``dt`` and counting occurrences in ``copies``."""
    # Cast to date so that min() can use a hash aggregate; strings would need a sort aggregate.
    earliest_dt = F.min(F.col("dt").cast("date")).cast("string")
    aggregates = [earliest_dt.alias("dt"), F.count("*").alias("copies")]
    return reduce_by_key(
        purchases, _TEXT_FIELDS, lambda df: df.groupBy(*LINE_FIELDS).agg(*aggregates)
    )


def find_new_purchases(
    candidates: DataFrame, purchases: DataFrame, existing_dates: set[str] | None = None
) -> DataFrame:
    """Return the distinct candidates not already in ``purchases``, using null-safe equality.

    Uses a union and aggregation instead of an anti join, so duplicates are combined before the
    shuffle. If the candidate hashes can be broadcast, only purchases with a matching hash are
    shuffled. If all purchases are known to fall on ``existing_dates``, candidates from other
    dates are not hashed.
    """
    # Adding zero normalizes a price of -0.0 to 0.0, so equal prices hash the same.
    hash_cols = [
        F.col(name) + 0.0 if name == "price" else F.col(name)
        for name in PURCHASE_COLUMNS
    ]
    row_hash = F.xxhash64(*hash_cols).alias("row_hash")
    overlapping = (
        candidates
        if existing_dates is None
        else candidates.filter(F.col("dt").isin(existing_dates))
    )
    candidate_hashes = GrowingLookup.of(overlapping.select(row_hash))
    if candidate_hashes.fits_in_memory:
        purchases = candidate_hashes.join_to(
            purchases.select("*", row_hash), ["row_hash"], "semi"
        )
    return (
        candidates.select(*PURCHASE_COLUMNS, F.lit(False).alias("is_stored"))
        .unionByName(
            purchases.select(*PURCHASE_COLUMNS, F.lit(True).alias("is_stored"))
        )
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .filter(~F.col("is_stored"))
        .drop("is_stored")
    )


def daily_inventory(purchases: DataFrame) -> DataFrame:
    """Return row counts and completeness metrics for every day in the table's date range, including empty days."""
    copies = F.col("copies")
    seconds = F.col("purchase_seconds")
    has_null = F.greatest(*(F.col(name).isNull() for name in LINE_FIELDS))
    counts = {
        "row_count": F.sum(copies),
        "distinct_rows": F.count("*"),
        "incomplete_rows": F.sum(F.when(has_null, copies)),
        "bad_time_rows": F.sum(F.when(seconds.isNull(), copies)),
    }

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*PURCHASE_COLUMNS).agg(F.count("*").alias("copies"))

    daily_stats = (
        reduce_by_key(purchases, [*_TEXT_FIELDS, "dt"], count_occurrences)
        .transform(with_purchase_seconds)
        .groupBy("dt")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(seconds).alias("first_seconds"),
            F.max(seconds).alias("last_seconds"),
        )
    )
    date = F.col("dt").cast("date")
    date_spine = (
        purchases.agg(F.min(date).alias("first"), F.max(date).alias("last"))
        .select(
            F.explode(F.sequence(F.unix_date("first"), F.unix_date("last"))).alias(
                "day"
            )
        )
        .select(F.date_from_unix_date("day").cast("string").alias("dt"))
    )
    return date_spine.join(daily_stats, "dt", "left").fillna(0, list(counts))
