"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tillworks.llm.queries import equivalent_sql

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "component_id content copies count digest hash host id ids kept keep_id label lot node origin path row row_key "
    "rows score size spans start target vector verdict"
).split()

LONG_TEXT = "\n".join(
    f"Line number {i} of a very long text, with a few more words."
    for i in range(20_000)
)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "The same row stands here twice."),
    (5, "The same row stands here twice."),
    (5, "And its id has a second text."),
    (None, "A row without an id."),
    (None, None),
    (
        -6,
        "Ünïcödé İ ΟΔΟΣ \U0001f3d5 漢字\u00a0e\u0301 \x00\x1c \u2028 it's <|endoftext|>  \n\n end ",
    ),
    (2**62, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING")
    ).repartition(partitions)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def sentence(draw: random.Random, words: int = 12) -> str:
    return " ".join(random_words(draw, words)).capitalize() + "."


def assert_matches_equivalent_sql(query, spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(equivalent_sql(query))
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
