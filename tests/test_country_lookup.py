"""Test IP address ranges and the country lookup against a linear scan of all CIDR blocks."""

import random
import re
from ipaddress import IPv4Address, ip_network

import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tillworks.operators.address_ranges import flatten_blocks, find_coverage_gaps
from tillworks.operators.countries import (
    MAX_BROADCAST_RANGES,
    CountryLookup,
    register_find_country,
)

BLOCKS_SCHEMA = "network STRING, country_id BIGINT"
COUNTRY_NAMES = {1: "Aland", 2: "Beland", 3: None, 4: "Aland"}
MAX_IPV4 = 2**32 - 1


@pytest.fixture(scope="module")
def nested(spark):
    """Build deeply nested CIDR blocks and the expected countries for addresses at and next to each boundary."""
    rng = random.Random(3)
    base_addresses = [rng.randrange(2**32) for _ in range(6)] + [0, MAX_IPV4]
    blocks = [
        (
            f"{IPv4Address(rng.choice(base_addresses) ^ rng.getrandbits(rng.randint(0, 22)))}/{rng.randint(9, 32)}",
            country_id,
        )
        for country_id in rng.choices([1, 2, 3, 4, 5, None], k=400)
    ]
    networks = [
        (ip_network(cidr, strict=False), country_id) for cidr, country_id in blocks
    ]
    boundary_ips = {
        int(network[index]) + offset
        for network, _ in networks
        for index in (0, -1)
        for offset in (-1, 0, 1)
    }

    def lookup_country(address):
        matches = [
            (-net.prefixlen, country_id)
            for net, country_id in networks
            if country_id is not None and address in net
        ]
        country_id = min(matches)[1] if matches else None
        return (
            (COUNTRY_NAMES[country_id] or "") if country_id in COUNTRY_NAMES else None
        )

    expected = [
        (str(IPv4Address(ip)), lookup_country(IPv4Address(ip)))
        for ip in boundary_ips
        if 0 <= ip <= MAX_IPV4
    ]
    expected += [(None, None), ("", None), ("::1", None), ("1.2.3", None)]
    return (
        create_df(spark, blocks, BLOCKS_SCHEMA),
        create_df(
            spark, COUNTRY_NAMES.items(), "country_id BIGINT, country_name STRING"
        ),
        create_df(spark, [(address,) for address, _ in expected], "ip_address STRING"),
        expected,
    )


def test_lookup_uses_longest_prefix_match(nested):
    blocks, locations, addresses, expected = nested
    assert_rows_equal(
        CountryLookup(blocks, locations).with_country(addresses).drop("ip_number"),
        expected,
    )


@pytest.mark.parametrize("max_pieces", [0, MAX_BROADCAST_RANGES])
def test_sql_function_supports_columns_literals_filters_and_group_by(
    spark, nested, max_pieces
):
    blocks, locations, addresses, expected = nested
    register_find_country(blocks, locations, "where_from", max_pieces)

    def run_sql(query):
        return spark.sql(query, addresses=addresses)

    beland_addresses = [
        (address,) for address, country in expected if country == "Beland"
    ]
    countries = [country for _, country in expected]
    assert_rows_equal(
        run_sql("SELECT ip_address, where_from(ip_address) FROM {addresses}"), expected
    )
    assert_rows_equal(
        run_sql("SELECT * FROM {addresses} WHERE where_from(ip_address) = 'Beland'"),
        beland_addresses,
    )
    assert_rows_equal(
        run_sql(
            "SELECT where_from(ip_address), count(*) FROM {addresses} GROUP BY where_from(ip_address)"
        ),
        [(country, countries.count(country)) for country in set(countries)],
    )
    literals_query = f"SELECT where_from('{beland_addresses[0][0]}'), where_from('1.x.3.4'), where_from(NULL)"
    assert_rows_equal(spark.sql(literals_query), [("Beland", None, None)])


def test_sql_function_supports_window_ranking_and_order_by(spark, nested):
    blocks, locations, addresses, expected = nested
    register_find_country(blocks, locations)
    query = "SELECT ip_address, rank() OVER (ORDER BY find_country(ip_address)) FROM {addresses}"
    actual = spark.sql(
        f"{query} ORDER BY find_country(ip_address)", addresses=addresses
    ).collect()
    countries = [dict(expected)[address] for address, _ in actual]
    assert countries == sorted(
        dict(expected).values(), key=lambda country: (country is not None, country)
    )
    assert [rank for _, rank in actual] == [
        countries.index(country) + 1 for country in countries
    ]


def test_sql_function_returns_null_without_blocks(spark, nested):
    blocks, locations, _, _ = nested
    register_find_country(blocks.limit(0), locations)
    assert_rows_equal(spark.sql("SELECT find_country('0.0.0.0')"), [(None,)])


def test_merges_ranges_across_full_address_space(spark):
    blocks = create_df(
        spark,
        [("0.0.0.0/0", 1), ("9.9.9.9/0", 1), ("0.0.1.0/24", 2), ("128.0.0.0/1", 1)],
        BLOCKS_SCHEMA,
    )
    assert_rows_equal(
        flatten_blocks(blocks),
        [(0, 255, 1, 256), (256, 511, 2, 256), (512, MAX_IPV4, 1, 2**32 - 512)],
    )
    assert find_coverage_gaps(blocks).isEmpty()


def test_coverage_gap_spans_address_space_without_usable_blocks(spark):
    assert_rows_equal(
        find_coverage_gaps(create_df(spark, [("10.0.0.0/8", None)], BLOCKS_SCHEMA)),
        [(0, MAX_IPV4, None, None)],
    )
