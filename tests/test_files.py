"""Tests for daily partition directories, text files and the catalog tables defined over them."""

import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import settings
from tillworks.plans.index import equivalent_sql
from tillworks.sources.text_files import read_numbered_lines

ROLL_SIZE = 1000
LINES = [f"Tält {i},1.0,2024-03-01 10:00:00+0000" for i in range(100)] + [
    "2024-3-2"
] * 5


def test_lines_are_numbered_across_splits(spark, tmp_path, as_if_large):
    lines = [f"line {i}" * (i % 3) for i in range(500)]
    (tmp_path / "blocks.csv").write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_rows_equal(
            read_numbered_lines(spark, str(tmp_path / "blocks.csv")),
            enumerate(lines, start=1),
        )
