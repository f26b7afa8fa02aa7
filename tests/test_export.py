"""Tests for the JDBC export, using an embedded database, and the end-to-end CLI job."""

import pytest
from tests.helpers import settings
from tillworks.cli import main
from tillworks.sources.database import SETTINGS_PREFIX, Database
from tillworks.workspace import unique_name

LINE = "Kettle,20.0,2024-03-01 10:00:00+0000,HOME,10.0.0.1\n"
REPORT_SCHEMA = "category STRING, product_name STRING, c BIGINT"
ROWS = [
    ("A", "x", 1),
    ("A", "x ", 1),
    ("A", "X", 1),
    (None, "", 2),
    ("", None, 2),
    ("\U0001f3d5" * 40, "it's", 3),
]


def test_repr_hides_credentials(spark):
    # These are dummy credentials for the test.
    jdbc_conf = {
        f"{SETTINGS_PREFIX}url": "jdbc:mysql://db.invalid/shop",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_settings(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)


class ExportHarness:
    """Run CLI commands against test storage and a database, each with a fresh catalog to simulate a new process."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.database = Database.in_memory(spark, unique_name("shop"))
        (base_dir / "blocks").write_text("10.0.0.0/8,2,1,,0,0\n")
        (base_dir / "locations").write_text('1,en,NO,North,AA,"Aland, Upper",0\n')

    def deliver(self, path: str, text: str) -> None:
        (self.folder / path).parent.mkdir(exist_ok=True)
        (self.folder / path).write_text(text)

    def run(self, *command: str, **paths: str) -> None:
        options = [f"--{name}={self.folder / path}" for name, path in paths.items()]
        options += [f"--catalog-database={unique_name('test')}"] * ("storage" in paths)
        with settings(self.spark, {f"{SETTINGS_PREFIX}url": self.database.url}):
            main([*command, *options])

    def report(self, edition: str) -> None:
        paths = {name: name for name in ("landing", "storage", "blocks", "locations")}
        self.run("report", "--edition", edition, **paths)
