"""Tests for column expressions, using Python's standard library parsers as a reference."""

import ipaddress
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import create_lines_df, settings
from tests.odd_shop import INVALID_TIMESTAMPS
from tillworks.functions import addresses, times
from tillworks.functions.lines import parse_event_date
from tillworks.operators.address_ranges import with_network_bounds
from tillworks.operators.feed import parse_complete_lines


def apply_column_function(spark, column_fn, values) -> dict:
    return dict(
        create_lines_df(spark, values)
        .select("line", column_fn(F.col("line")))
        .collect()
    )


def test_ipv4_to_long(spark):
    valid = {
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "192.0.2.1": 3221225985,
        "010.000.00.08": 167772168,
    }
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "256.1.1.1",
        "0001.1.1.1",
        "+5.1.1.1",
        "1.1.1.1\n",
        "1..1.1",
        "::1",
        "",
        None,
    ]
    result_df = create_lines_df(spark, [*valid, *invalid]).select(
        "line", addresses.ipv4_to_long("line")
    )
    assert dict(result_df.collect()) == {**valid, **dict.fromkeys(invalid)}


def test_ipv6_validation_matches_stdlib(spark):
    def is_ipv6(text):
        try:
            return bool(ipaddress.IPv6Address(text))
        except ValueError:
            return False

    rng = random.Random(1)
    groups = ["0", "ab", "FFFF", "1"] * 4 + [
        "",
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.256",
    ]
    candidates = {
        ":".join(rng.choices(groups, k=rng.randint(1, 10))) for _ in range(30_000)
    }
    expected = {text: is_ipv6(text) for text in candidates}
    assert sum(expected.values()) > 1000
    assert apply_column_function(spark, addresses.is_ipv6, [*candidates, None]) == {
        **expected,
        None: False,
    }


def test_network_bounds_match_stdlib(spark):
    networks = [f"203.0.113.77/{prefix_length}" for prefix_length in range(33)]
    malformed = [
        "10.0.0.0/33",
        "10.0.0.0/008",
        "10.0.0.0/",
        "10.0.0.0",
        "10.0.0/8",
        "10.0.0.0/8/8",
        None,
    ]
    bounds_df = with_network_bounds(
        create_lines_df(spark, [*networks, *malformed]).toDF("network")
    )
    parsed = {cidr: ipaddress.ip_network(cidr, strict=False) for cidr in networks}
    expected = [
        (cidr, int(network[0]), int(network[-1])) for cidr, network in parsed.items()
    ]
    expected += [(cidr, None, None) for cidr in malformed]
    assert_rows_equal(bounds_df.select("network", "ip_start", "ip_end"), expected)


def test_timestamp_functions_match_stdlib(spark):
    timestamps = [
        "2024-02-29 23:59:59-0330",
        "1969-12-31 23:59:59+0000",
        "1500-01-01 00:00:00+1800",
    ]
    timestamps += [
        "2024-03-10 02:30:00-0000",
        "2024-03-10 02:30:00-0030",
        "9999-12-30 10:00:00-1800",
    ]
    parsed = {
        text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z") for text in timestamps
    }
    seconds = {text: int(instant.timestamp()) for text, instant in parsed.items()}
    assert apply_column_function(
        spark, times.epoch_seconds, timestamps + INVALID_TIMESTAMPS
    ) == {**seconds, **dict.fromkeys(INVALID_TIMESTAMPS)}
    offsets = {
        text: instant.utcoffset().total_seconds() / 60
        for text, instant in parsed.items()
    }
    assert apply_column_function(
        spark, times.offset_minutes, timestamps + INVALID_TIMESTAMPS
    ) == {**offsets, **dict.fromkeys(INVALID_TIMESTAMPS)}
    assert apply_column_function(
        spark, lambda column: times.utc_text(times.epoch_seconds(column)), timestamps
    ) == {
        text: f"{instant.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S%z}"
        for text, instant in parsed.items()
    }


def test_parse_event_date_uses_first_date_in_line(spark):
    expected = {
        "Kettle,1,2024-03-19 23:30:00-0500": "2024-03-19",
        "Diary 2023-1-5,1,2024-03-19 10:00:00+0000": "2023-01-05",
        "Bolt 40-18-6,1,2024-03-19 10:00:00+0000": None,
        "12024-03-245": "2024-03-24",
        "2023-02-29": None,
        "": None,
    }
    assert (
        apply_column_function(
            spark, lambda line: parse_event_date(line).cast("string"), expected
        )
        == expected
    )


def test_fields_are_parsed_by_position_regardless_of_ansi_mode(spark):
    expected = {
        ' "a\\ , 1.98E3 ,t,,ip,extra': (6, ' "a\\ ', 1980.0, "t", "", "ip"),
        "a,NaN,t,c,": (5, "a", None, "t", "c", ""),
        "a,1e39": (2, "a", None, None, None, None),
        "": (1, "", None, None, None, None),
    }
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert_rows_equal(
                parse_complete_lines(create_lines_df(spark, expected)),
                [(line, *fields) for line, fields in expected.items()],
            )
