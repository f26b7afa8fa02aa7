"""Operations on CIDR blocks as numeric IP ranges.

Blocks may be nested or duplicated. An address resolves by longest-prefix match among blocks with a
country, with ties broken by the lowest country id. Sweep-line passes are partitioned by address
bucket, so no task sorts more than one bucket's ranges, and a range lookup is an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.addresses import (
    MAX_IPV4_ADDRESS,
    ipv4_to_long,
    network_size,
    network_start,
    prefix_length,
)
from tillworks.operators.columns import named_struct, with_column_once
from tillworks.operators.joins import Lookup
from tillworks.operators.ranking import with_previous

# A bucket is a /18. Smaller buckets shorten the search within a bucket, but split wide blocks into more rows.
BUCKET_BITS = 14
_BUCKET_SIZE = 2**BUCKET_BITS


def bucket_of(ip_number: Column | str) -> Column:
    """Return the bucket id of a numeric IP address."""
    return F.shiftright(ip_number, BUCKET_BITS)


def with_network_bounds(blocks: DataFrame) -> DataFrame:
    """Parse ``network`` into ``prefix_length``, ``written_address``, ``ip_start`` and ``ip_end`` columns.

    Both bounds are inclusive; they are null if the network is malformed.
    """
    prefix_len = F.col("prefix_length")
    blocks = with_column_once(blocks, "prefix_length", prefix_length(F.col("network")))
    blocks = with_column_once(
        blocks, "written_address", ipv4_to_long("substring_index(network, '/', 1)")
    )
    start = network_start(F.col("written_address"), prefix_len)
    return blocks.withColumns(
        {"ip_start": start, "ip_end": start + network_size(prefix_len) - 1}
    )


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return blocks that have a well-formed ``network``, with their bounds added."""
    return with_network_bounds(blocks).filter(F.col("prefix_length").isNotNull())


def split_ranges_by_bucket(ranges: DataFrame) -> DataFrame:
    """Split each range into one subrange per ``bucket`` it overlaps."""
    bucket_start = F.col("bucket") * _BUCKET_SIZE
    return ranges.withColumn(
        "bucket", F.explode(F.sequence(bucket_of("ip_start"), bucket_of("ip_end")))
    ).withColumns(
        {
            "ip_start": F.greatest("ip_start", bucket_start),
            "ip_end": F.least("ip_end", bucket_start + _BUCKET_SIZE - 1),
        }
    )


def join_ranges(facts: DataFrame, range_lookup: Lookup, how: str = "left") -> DataFrame:
    """Enrich each fact row with the attributes of the range containing its ``ip_number``.

    Ranges must be disjoint and split at bucket boundaries, so each row has at most one match.
    """
    in_range = F.col("ip_number").between(F.col("ip_start"), F.col("ip_end"))
    joined = range_lookup.join_to(
        facts.withColumn("bucket", bucket_of("ip_number")), ["bucket"], how, in_range
    )
    return joined.drop("bucket", "ip_start", "ip_end")


def _boundary_events(ranges: DataFrame) -> DataFrame:
    """Emit two events per range: ``step`` +1 at its start ``position``, and -1 just past its end."""
    start_event = named_struct(position=F.col("ip_start"), step=F.lit(1))
    end_event = named_struct(position=F.col("ip_end") + 1, step=F.lit(-1))
    return ranges.select("*", F.inline(F.array(start_event, end_event))).drop(
        "ip_start", "ip_end"
    )


def resolve_most_specific_ranges(blocks: DataFrame) -> DataFrame:
    """Return disjoint ranges, split at bucket boundaries, each with its longest-prefix matching block.

    Columns: ``bucket``, ``ip_start``, ``ip_end``, and that block's ``network_start``,
    ``prefix_length`` and ``country_id``. CIDR blocks are either nested or disjoint, so after any
    boundary event the active block is the one most recently opened at the current depth.
    """
    networks = (
        filter_valid_blocks(blocks)
        .groupBy("ip_start", "ip_end", "prefix_length")
        .agg(F.min("country_id").alias("country_id"))
        .withColumn("network_start", F.col("ip_start"))
    )
    sort_keys = ("position", "step", "prefix_length")
    sweep_window = Window.partitionBy("bucket").orderBy(*sort_keys)
    depth_window = (
        Window.partitionBy("bucket", "depth")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    opened_block = F.when(
        F.col("step") > 0, F.struct("network_start", "prefix_length", "country_id")
    )
    return (
        _boundary_events(split_ranges_by_bucket(networks))
        .withColumns(
            {
                "depth": F.sum("step").over(
                    sweep_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "ip_end": F.lead("position").over(sweep_window) - 1,
            }
        )
        .filter(F.col("depth") > 0)
        .withColumn("block", F.last(opened_block, ignorenulls=True).over(depth_window))
        .filter(F.col("position") <= F.col("ip_end"))
        .select("bucket", F.col("position").alias("ip_start"), "ip_end", "block.*")
    )


def resolve_country_ranges(blocks: DataFrame) -> DataFrame:
    """Apply `resolve_most_specific_ranges` to blocks with a non-null ``country_id``."""
    return resolve_most_specific_ranges(blocks.filter(F.col("country_id").isNotNull()))


def merge_adjacent_ranges(ranges: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Merge adjacent disjoint ranges with equal ``value_cols`` into maximal ranges.

    Ranges are merged within each bucket first. Only those that then touch a bucket boundary, at
    most two per bucket, take part in the cross-bucket merge.
    """

    def merge_within(df: DataFrame, scope: Column) -> DataFrame:
        keys = ["scope", *value_cols]
        running_window = (
            Window.partitionBy(*keys)
            .orderBy("ip_start")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_size = F.sum(F.col("ip_end") - F.col("ip_start") + 1).over(
            running_window
        )
        return (
            df.withColumn("scope", scope)
            .withColumn("uncovered_before", F.col("ip_end") - cumulative_size)
            .groupBy(*keys, "uncovered_before")
            .agg(F.min("ip_start").alias("ip_start"), F.max("ip_end").alias("ip_end"))
        )

    is_interior = (F.col("ip_start") % _BUCKET_SIZE != 0) & (
        (F.col("ip_end") + 1) % _BUCKET_SIZE != 0
    )
    merged_by_bucket = merge_within(ranges, bucket_of("ip_start"))
    merged = merge_within(
        merged_by_bucket, F.when(is_interior, bucket_of("ip_start")).otherwise(-1)
    )
    return merged.select("ip_start", "ip_end", *value_cols)


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Return the minimal set of disjoint ranges that preserves each address's ``country_id``."""
    ranges = merge_adjacent_ranges(resolve_country_ranges(blocks), ["country_id"])
    return ranges.withColumn("address_count", F.col("ip_end") - F.col("ip_start") + 1)


def find_coverage_gaps(blocks: DataFrame) -> DataFrame:
    """Return the maximal ranges not mapped to a country, with the preceding and following country ids."""
    end_sentinel = blocks.sparkSession.range(
        MAX_IPV4_ADDRESS + 1, MAX_IPV4_ADDRESS + 2, numPartitions=1
    ).toDF("ip_start")
    ranges = resolve_country_ranges(blocks).select("ip_start", "ip_end", "country_id")
    ranges = ranges.unionByName(end_sentinel, allowMissingColumns=True)
    gaps = with_previous(ranges, "ip_start", ["ip_end", "country_id"]).select(
        F.coalesce(F.col("previous.ip_end") + 1, F.lit(0)).alias("ip_start"),
        (F.col("ip_start") - 1).alias("ip_end"),
        F.col("previous.country_id").alias("country_id_before"),
        F.col("country_id").alias("country_id_after"),
    )
    return gaps.filter(F.col("ip_start") <= F.col("ip_end"))


def changed_ranges(old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Return the maximal ranges whose country differs between two sets of blocks, with their ``change_kind``."""
    old_ranges = resolve_country_ranges(old_blocks).withColumn("side", F.lit("old"))
    new_ranges = resolve_country_ranges(new_blocks).withColumn("side", F.lit("new"))
    sweep_window = Window.partitionBy("bucket").orderBy("position", "step", "side")

    def get_active_country(side: str) -> Column:
        event_state = F.when(
            F.col("side") == side,
            named_struct(id=F.when(F.col("step") > 0, F.col("country_id"))),
        )
        return F.last(event_state, ignorenulls=True).over(
            sweep_window.rowsBetween(Window.unboundedPreceding, 0)
        )["id"]

    old_id = F.col("old_country_id")
    new_id = F.col("new_country_id")
    changes = (
        _boundary_events(old_ranges.unionByName(new_ranges))
        .select(
            F.col("position").alias("ip_start"),
            (F.lead("position").over(sweep_window) - 1).alias("ip_end"),
            get_active_country("old").alias("old_country_id"),
            get_active_country("new").alias("new_country_id"),
        )
        .filter((F.col("ip_start") <= F.col("ip_end")) & ~old_id.eqNullSafe(new_id))
    )
    change_kind = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .otherwise("moved")
    )
    return merge_adjacent_ranges(
        changes, ["old_country_id", "new_country_id"]
    ).withColumn("change_kind", change_kind)


def overlapping_blocks(blocks: DataFrame) -> DataFrame:
    """Return ranges that are duplicated or nested in a wider range, flagging country conflicts.

    A network can only be contained in its own shorter prefixes, so supernets are found with an equi-join.
    """
    range_lookup = Lookup.of(
        filter_valid_blocks(blocks.filter(F.col("country_id").isNotNull()))
        .groupBy("ip_start", "prefix_length")
        .agg(
            F.count("*").alias("rows"),
            F.min("country_id").alias("low_id"),
            F.max("country_id").alias("high_id"),
        )
    )
    own_start = F.col("own_start")
    own_length = F.col("own_length")
    prefixes = range_lookup.rows.select(
        F.col("ip_start").alias("own_start"), F.col("prefix_length").alias("own_length")
    )
    prefixes = prefixes.withColumn(
        "prefix_length", F.explode(F.sequence(F.lit(0), own_length))
    )
    prefixes = prefixes.withColumn(
        "ip_start", network_start(own_start, F.col("prefix_length"))
    )
    return (
        range_lookup.join_to(prefixes, ["ip_start", "prefix_length"])
        .groupBy(
            own_start.alias("ip_start"),
            (own_start + network_size(own_length) - 1).alias("ip_end"),
        )
        .agg(
            F.max_by("rows", "prefix_length").alias("row_count"),
            (F.count("*") - 1).alias("wider_ranges"),
            (F.min("low_id") != F.max("high_id")).alias("conflicting"),
        )
        .filter((F.col("row_count") > 1) | (F.col("wider_ranges") > 0))
    )
