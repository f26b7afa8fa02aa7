"""A small retail dataset of edge cases. All rows, valid or malformed, are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_PRICE = pa.float32()
_INSTANT = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "purchases": dict(
        product_name=_TEXT,
        price=_PRICE,
        purchase_dt=_TEXT,
        category=_TEXT,
        ip_address=_TEXT,
        dt=_TEXT,
    ),
    "purchase_lines": dict(line_id=_ID, run_id=_ID, received_at=_INSTANT, line=_TEXT),
    "feed_runs": dict(
        run_id=_ID, sender=_TEXT, started_at=_INSTANT, expected_lines=pa.int32()
    ),
    "product_catalog": dict(
        product_code=_TEXT, product_name=_TEXT, category=_TEXT, price=_PRICE
    ),
    "ip_blocks": dict(network=_TEXT, alt_country_id=_ID, country_id=_ID),
    "geo_locations": dict(
        country_id=_ID,
        locale_code=_TEXT,
        continent_code=_TEXT,
        continent_name=_TEXT,
        country_code=_TEXT,
        country_name=_TEXT,
        in_bloc=pa.int32(),
    ),
    "block_file_lines": dict(line_no=_ID, line=_TEXT),
    "location_file_lines": dict(line_no=_ID, line=_TEXT),
}

CATALOG = [
    ("K1", "Kettle", "HOME", 20.0),
    ("K2", "Kettle", "HOME", 25.0),
    ("K3", "Kettle", "OUTDOOR", 30.0),
    ("K4", "Kettle ", "HOME", 20.0),
    ("L1", 'Lamp 12" \\ "Duo"', "HOME", 10.5),
    ("T1", "Tält Ölä", "OUTDOOR", 100.0),
    ("T2", "\U0001f3d5" * 100, "OUTDOOR", 7.0),
    ("R1", "Radio " + "x" * 100, "AUDIO", 40.0),
    ("N1", "Never sold", "EMPTY_SHELF", 1.0),
]
PRODUCT_NAMES = [name for _, name, _, _ in CATALOG[:-1]] * 3 + [
    *(
        "",
        " ",
        "kettle",
        " KETTLE ",
        "Ketle",
        "Kxttlxx",
        "Talt Öla",
        "Ta\u0308lt Ölä",
        '"',
        "#1",
        "\ufeffKettle",
    ),
    *(
        "Diary 2023-11-5",
        "Bolt 40-18-6",
        "Tag 12024-03-245",
        "Tab\tand\u2028break",
        "null",
        "y" * 3000,
    ),
]
CATEGORIES = ["HOME", "OUTDOOR", "AUDIO"] * 4 + [
    "",
    "home",
    "HOME ",
    "C" * 40,
    "C" * 41,
    "\U0001f3d5" * 40,
    '"Q"',
]
PRICES = [20.0, 25.0, 10.5, 100.0, 7.0, 0.0, -0.0, -5.25, 1e7, 0.125]
PRICE_STRINGS = ["20.0", "25", "10.5"] * 4 + [
    *(
        " 7.0 ",
        "+1.98E3",
        "-0",
        "0",
        "1e39",
        "NaN",
        "Infinity",
        "",
        ".5",
        "5.",
        "1f",
        "0x10",
        "\u0663",
        "1.2.3",
    ),
]
IP_ADDRESSES = ["10.1.2.3"] * 12 + [
    *(
        "10.1.2.4",
        "010.001.002.003",
        "10.1.2.255",
        "10.1.3.0",
        "10.0.0.0",
        "10.255.255.255",
        "9.255.255.255",
    ),
    *(
        "10.2.0.1",
        "10.3.0.1",
        "10.4.0.1",
        "11.0.0.0",
        "20.0.0.7",
        "20.0.1.7",
        "30.0.0.1",
        "40.0.0.1",
        "50.1.0.0",
    ),
    *(
        "0.0.0.0",
        "255.255.255.255",
        "",
        " 10.1.2.3",
        "10.1.2",
        "10.1.2.256",
        "10.1.2.3.",
        "10.1.2.3\u2028",
    ),
    *(
        "::",
        "2001:DB8::1",
        "::ffff:10.1.2.3",
        "1:2:3:4:5:6:7::",
        "1:2:3:4::5:6:7:8",
        "1::2::3",
        "unknown",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        "",
        "2024-03-20",
        "2024-02-30 10:00:00+0000",
        "2024-03-20 24:00:00+0000",
        "2024-03-20 10:00:60+0000",
    ),
    *(
        "2024-03-20 10:00:00+1801",
        "2024-03-20 10:00:00+0160",
        "2024-3-20 10:00:00+0000",
        "24-03-20 10:00:00+0000",
    ),
    *(
        "2024-03-20T10:00:00+0000",
        "2024-03-20 10:00:00+00:00",
        "2024-03-20 10:00:00+0000 ",
    ),
]
IP_BLOCK_ROWS = [
    *(
        ("10.0.0.0/8", 1),
        ("10.0.0.0/8", 1),
        ("10.1.0.0/16", 2),
        ("10.1.2.77/24", 4),
        ("10.1.2.0/24", 3),
    ),
    *(
        ("10.1.2.4/32", 1),
        ("10.2.0.0/16", None),
        ("10.3.0.0/16", 99),
        ("10.4.0.0/15", 1),
        ("10.255.255.255/32", 5),
    ),
    *(
        ("20.0.0.0/24", 5),
        ("20.0.1.0/24", 5),
        ("20.0.2.0/23", 6),
        ("30.0.0.0/08", None),
        ("50.0.0.0/15", 7),
    ),
    *(
        ("50.2.0.0/17", 7),
        ("40.0.0.0/33", 1),
        ("40.0.0/8", 1),
        ("40.0.0.0", 1),
        ("", 1),
        (None, 1),
    ),
]
LOCATIONS = [
    (1, "en", "NO", "North", "AA", "Aland", 1),
    (2, "en", "NO", "North", "BB", 'Bay, "Old" and \\ New', 0),
    (3, "en", None, None, None, None, 0),
    (4, "en", "SO", "South", "DD", "Dürland", None),
    (5, "en", "SO", "South", "EE", "Aland", 0),
    (6, "en", "SO", "South", "FF", "", 0),
    (7, "en", "SO", "South", "GG", "G" * 41, 0),
]
BLOCK_LINES = [
    *(
        "0.0.0.0/1,,2",
        "10.0.0.0/9,7,1,,0,0",
        "10.128.0.0/9,,1,,0,0",
        "10.1.2.3/24,,3,,0,0",
        "",
        "20.0.0.0/24,5",
    ),
    *(
        "20.0.0.0/23,,5",
        "20.0.0.0/23,,6",
        "20.0.2.0/24,6,,,0,0",
        "20.0.3.0/24,,x6",
        "20.0.4.0/24,, 6",
        "bad,,1",
    ),
    *(
        "30.0.0.0/8,,1234567890123456789",
        "30.0.0.0/8,,98",
        "30.0.0.9/8,,001",
        "255.255.255.254/31,,4",
    ),
]
LOCATION_LINES = [
    *(
        "id,locale,continent,continent name,code,name,flag",
        "1,en,NO,North,AA,Aland,1",
        "",
        "2,en,NO",
    ),
    *(
        '2,en,NO,"North",BB,"Bay, ""Old"" and \\ New",0',
        "3,en,,,,,0",
        "4,en,SO,South,DD,Old name,0",
    ),
    *(
        '4,en,SO,South,DD," Dürland ",2',
        "5,en,SO,South,EE,One,Two,0",
        '"8",en,SO,South,HH,O"Hara,"1"',
        '9,,,,,"",',
    ),
    *("-6,en,SO,South,FF,Minus,0", '6,en,SO,South,FF,"Open,0'),
]
FEED_START = datetime(2024, 3, 25, tzinfo=timezone.utc)


def format_timestamp(timestamp: datetime, offset_minutes: int = 0) -> str:
    return timestamp.astimezone(timezone(timedelta(minutes=offset_minutes))).strftime(
        "%Y-%m-%d %H:%M:%S%z"
    )


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str:
    if rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    return format_timestamp(timestamp, rng.choice([0, 0, 60, -210, 1080, -1080]))


def _generate_purchases(rng: random.Random) -> list[tuple]:
    days = [
        datetime(2024, 2, 17, tzinfo=timezone.utc) + timedelta(n)
        for n in (0, 7, 8, 9, 14, 21, 22, 28, 29, 35, 36)
    ]
    rows = []
    for _ in range(1500):
        day = rng.choice([*days, *days[:1] * 8])
        event_time = day + timedelta(
            seconds=rng.choice([-30, -1, 0, 0, 29, 30, 59, 60, 1860, 3661, 5461, 40000])
        )
        purchase_dt = _random_timestamp_string(rng, event_time)
        values = [
            rng.choice(PRODUCT_NAMES),
            rng.choice(PRICES),
            purchase_dt,
            rng.choice(CATEGORIES),
            rng.choice(IP_ADDRESSES),
        ]
        rows.append(
            (
                *(None if rng.random() < 0.04 else value for value in values),
                day.date().isoformat(),
            )
        )
    wrong_partition_row = (
        "Kettle",
        20.0,
        "2024-03-24 10:00:00+0000",
        "HOME",
        "10.1.2.3",
        "2023-12-31",
    )
    pre_epoch_row = (
        "Kettle",
        None,
        "1969-12-31 23:59:59+0000",
        "ONLY_NULL_PRICES",
        "20.0.2.1",
        "2024-02-17",
    )
    return [
        *rows,
        *rows[:60],
        wrong_partition_row,
        pre_epoch_row,
        (None, None, None, None, None, "2024-03-20"),
    ]


def _generate_purchase_lines(rng: random.Random) -> list[tuple]:
    week_seconds = 7 * 86400
    rows = []
    for _ in range(900):
        received_at = FEED_START + timedelta(seconds=rng.randrange(0, 3 * 86400, 900))
        delay = rng.choice(
            [
                0,
                0,
                1,
                1800,
                1801,
                86400,
                3 * 86400,
                week_seconds,
                week_seconds + 1,
                -1,
                -30 * 86400,
            ]
        )
        purchase_dt = _random_timestamp_string(
            rng, received_at - timedelta(seconds=delay)
        )
        address = rng.choice([*IP_ADDRESSES, "10.9.9.1", "10.9.9.2", "new buyer"])
        fields = [
            rng.choice([*PRODUCT_NAMES, "\\N"]),
            rng.choice(PRICE_STRINGS),
            purchase_dt,
            rng.choice(CATEGORIES),
            address,
        ]
        line = ",".join(
            [*fields, "", "x"][: rng.choice([5] * 20 + [0, 1, 2, 3, 4, 6, 7])]
        )
        received_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        rows.append((rng.choice([1, 1, 1, 2, 3, 4, 99, None]), received_at, line))
    redelivered = [
        (run_id, received_at + timedelta(hours=rng.choice([0, 30])), line)
        for run_id, received_at, line in rows[:90]
    ]
    already_loaded = (
        5,
        FEED_START,
        "Kettle,2.0e1,2024-03-24 10:00:00+0000,HOME,10.1.2.4",
    )
    rows = [*rows, *redelivered, already_loaded, already_loaded]
    return [
        (line_id, *row)
        for line_id, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
    ]


def odd_shop() -> dict[str, list[tuple]]:
    """Return the edge-case rows for all input tables, keyed by table name."""
    rng = random.Random(7)
    runs = [
        (1, "shop-a", 200),
        (2, "shop-a", 3000),
        (3, None, 1),
        (4, "", None),
        (5, "shop-b", 2),
        (6, "shop-c", 0),
    ]
    existing_purchase = (
        "Kettle",
        20.0,
        "2024-03-24 10:00:00+0000",
        "HOME",
        "10.1.2.4",
        "2024-03-24",
    )
    return {
        "purchases": [*_generate_purchases(rng), existing_purchase],
        "purchase_lines": _generate_purchase_lines(rng),
        "feed_runs": [
            (run_id, sender, FEED_START + timedelta(hours=9 * run_id), expected_lines)
            for run_id, sender, expected_lines in runs
        ],
        "product_catalog": CATALOG,
        "ip_blocks": [
            (network, 4, country_id) for network, country_id in IP_BLOCK_ROWS
        ],
        "geo_locations": LOCATIONS,
        "block_file_lines": [
            (10 * index - 20, line) for index, line in enumerate(BLOCK_LINES)
        ],
        "location_file_lines": list(enumerate(LOCATION_LINES, start=1)),
    }


def write_rows(path, table: str, rows) -> None:
    """Write rows to a Parquet file using the given input table's schema."""
    schema = pa.schema(TABLE_SCHEMAS[table].items())
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_dataset(output_dir, **overrides) -> None:
    """Write all edge-case tables as Parquet. Keyword arguments override the rows of the named tables."""
    for table, rows in {**odd_shop(), **overrides}.items():
        write_rows(f"{output_dir}/{table}.parquet", table, rows)
