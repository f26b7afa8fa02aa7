"""IP-to-country lookup, available as a DataFrame transformation and as a SQL function."""

from collections.abc import Callable
from ipaddress import IPv4Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.addresses import ipv4_to_long, ipv4_to_long_sql
from tillworks.operators.address_ranges import (
    BUCKET_BITS,
    bucket_of,
    resolve_country_ranges,
    join_ranges,
)
from tillworks.operators.columns import with_column_once
from tillworks.operators.joins import Lookup
from tillworks.workspace import materialize, materialize_and_measure

# At 20 bytes per range, this caps the broadcast at 100 MB per Python worker.
MAX_BROADCAST_RANGES = 5_000_000
_IPV4_PATTERN = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def with_ip_number(df: DataFrame) -> DataFrame:
    """Add ``ip_number``, which is null unless ``ip_address`` is a valid IPv4 string."""
    return with_column_once(df, "ip_number", ipv4_to_long("ip_address"))


def build_named_country_ranges(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Return non-overlapping IP ranges inner-joined to ``locations``, with the country name as ``country``.

    A null country name becomes ``''``. Names are joined after resolving the most specific block,
    so a block with an unknown country masks the wider block that contains it.
    """
    named_locations = locations.withColumn(
        "country", F.coalesce("country_name", F.lit(""))
    )
    return resolve_country_ranges(blocks).join(named_locations, "country_id")


class CountryLookup:
    """Reusable country lookup for batch or streaming DataFrames with an ``ip_address`` column.

    ``extra_cols`` names additional columns to include: any column of ``locations``, or the matching
    block's ``network_start`` and ``prefix_length``.
    """

    def __init__(self, blocks: DataFrame, locations: DataFrame, *extra_cols: str):
        ranges = build_named_country_ranges(blocks, locations).select(
            "bucket", "ip_start", "ip_end", "country", *extra_cols
        )
        self._pieces = Lookup.of(ranges)

    def with_country(self, df: DataFrame) -> DataFrame:
        """Add ``ip_number`` and ``country`` (null if unresolved), returning each input row exactly once."""
        return join_ranges(with_ip_number(df), self._pieces, "left")

    def located(self, df: DataFrame) -> DataFrame:
        """Add ``ip_number`` and ``country``, dropping rows with no matching country."""
        return join_ranges(with_ip_number(df), self._pieces, "inner")


def register_find_country(
    blocks: DataFrame,
    locations: DataFrame,
    name: str = "find_country",
    max_ranges: int = MAX_BROADCAST_RANGES,
) -> None:
    """Register ``name(address)`` as a session-scoped SQL function equivalent to `CountryLookup`.

    With up to ``max_ranges`` non-overlapping ranges, it is a vectorised binary search over a broadcast variable,
    which works in any clause and needs no shuffle. Above that, it is a SQL function that Spark inlines as a join
    and rejects in ``ORDER BY``. After registration, it is smoke-tested on an address with a known country.
    """
    spark = blocks.sparkSession
    ranges, metrics = materialize_and_measure(
        build_named_country_ranges(blocks, locations).select(
            "ip_start", "ip_end", "country"
        ),
        count=F.count("*"),
        probe=F.min(F.struct("ip_start", "country")),
    )
    if metrics["count"] <= max_ranges:
        spark.udf.register(name, _build_broadcast_search_udf(ranges))
    else:
        _register_sql_join_function(ranges, name)
    if probe := metrics["probe"]:
        address = IPv4Address(probe.ip_start)
        if spark.sql(f"SELECT {name}('{address}')").first()[0] != probe.country:
            raise RuntimeError(f"{name} does not give the country of {address}")


def _build_broadcast_search_udf(ranges: DataFrame) -> Callable[[Column], Column]:
    """Build a self-contained binary search UDF, so executors do not need this library installed."""
    table = ranges.toArrow().sort_by("ip_start")
    countries = table["country"].combine_chunks().dictionary_encode()
    # Append a sentinel end for index -1, which addresses below the first range map to.
    bounds = table["ip_start"].to_numpy(), np.append(table["ip_end"].to_numpy(), -1)
    broadcast_ranges = ranges.sparkSession.sparkContext.broadcast((*bounds, countries))

    @F.arrow_udf("string")
    def find_country(addresses: pa.Array) -> pa.Array:
        starts, ends, names = broadcast_ranges.value
        encoded = addresses.cast(pa.string()).dictionary_encode()
        ips = pc.if_else(
            pc.match_substring_regex(encoded.dictionary, _IPV4_PATTERN),
            encoded.dictionary,
            "999.0.0.0",
        )
        octets = (
            pc.split_pattern(ips, ".")
            .flatten()
            .cast(pa.int64())
            .to_numpy()
            .reshape(-1, 4)
        )
        ip_numbers = octets @ 256 ** np.arange(3, -1, -1)
        range_indices = np.searchsorted(starts, ip_numbers, "right") - 1
        is_missing = (octets > 255).any(axis=1) | (ip_numbers > ends[range_indices])
        return names.take(
            pa.array(range_indices, mask=is_missing).take(encoded.indices)
        ).dictionary_decode()

    return find_country


def _register_sql_join_function(ranges: DataFrame, name: str) -> None:
    by_bucket = ranges.groupBy(bucket_of("ip_start").alias("bucket")).agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    materialize(by_bucket).createOrReplaceTempView(f"{name}_buckets")
    # Subqueries are not allowed inside filter(), so the bucket lookup and range search are separate functions.
    # Wrap the IP number in an array, or Spark could inline the address parsing and repeat it for every range.
    definitions = [
        f"""{name}_among(pieces ARRAY<STRUCT<ip_start BIGINT, ip_end BIGINT, country STRING>>, number BIGINT)
            RETURNS STRING
            RETURN transform(array(number), n -> get(filter(pieces, p -> p.ip_start <= n AND n <= p.ip_end), 0))[0]
                .country""",
        f"""{name}_of_number(number BIGINT)
            RETURNS STRING
            RETURN {name}_among(
                (SELECT pieces FROM {name}_buckets WHERE bucket = shiftright(number, {BUCKET_BITS})), number)""",
        f"""{name}(address STRING)
            RETURNS STRING
            RETURN {name}_of_number({ipv4_to_long_sql("address")})""",
    ]
    ranges.sparkSession.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    for definition in definitions:
        ranges.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
