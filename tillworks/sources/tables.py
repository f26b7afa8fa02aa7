"""Parquet tables stored as plain directories, readable with ``spark.read.parquet``."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.times import validate_date_string
from tillworks.operators.joins import join_null_safe
from tillworks.sources.staging import Change, Notes, StagedFolder
from tillworks.sources.storage import escape_glob_path
from tillworks.workspace import materialize, materialize_and_measure

_ROWS = "rows"


def store(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write a new immutable table and read it back. Fail if the location already exists."""
    rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by ``dt`` for writing, so small partitions get one file and large ones are split across tasks."""
    return rows.hint("rebalance", "dt")


class ParquetFolder(StagedFolder):
    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        super().__init__(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if nothing has been written yet."""
        if not self.count_matches("[^_.]*"):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location)
            .select(*self.schema.names)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.option("mapreduce.output.basename", self.own_prefix)

    def _upserted(
        self, existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        unchanged_df = join_null_safe(existing_df, rows.select(*keys), keys, "anti")
        return unchanged_df.unionByName(rows.select(*self.schema.names))


class Table(ParquetFolder):
    """An unpartitioned table. `replace` and `upsert` rewrite the whole table, so they suit small datasets."""

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self.recover()
        with self.change() as change:
            self._stage(rows, change)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.recover()
        with self.change(label) as change:
            change.retire = [str(file) for file in self.glob("*.parquet")]
            self._stage(rows, change)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Update or insert one row per key."""
        self.recover()
        self.replace(self._upserted(self.read(), materialize(rows), keys), label)

    def _stage(self, rows: DataFrame, change: Change) -> None:
        self._writer(rows.select(*self.schema.names)).parquet(change.stage.path(_ROWS))
        change.install = {
            str(file): file.name for file in change.stage.glob(f"{_ROWS}/*.parquet")
        }


class DayTable(ParquetFolder):
    """A table partitioned by ``dt``. Each write modifies only the affected partitions.

    Writes are shuffled with `rebalance_by_day`. Pass ``shuffle=False`` if the input is already partitioned by day.
    """

    def days(self) -> list[str]:
        """Return the partition dates in ascending order."""
        return [partition.name.removeprefix("dt=") for partition in self.glob("dt=*")]

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the partitions for the given days without listing files in other partitions."""
        return self._read_paths(
            [self.path(f"dt={day}") for day in sorted(set(days) & set(self.days()))]
        )

    def read_files(self, uris: Iterable[str]) -> DataFrame:
        """Read specific data files, given their URIs as returned by ``DataFrame.inputFiles``."""
        return self._read_paths(
            [escape_glob_path(unquote(uri)) for uri in sorted(uris)]
        )

    def read_between(self, first_day: str, last_day: str) -> DataFrame:
        """Read the partitions from ``first_day`` to ``last_day``, inclusive."""
        start = validate_date_string(first_day)
        end = validate_date_string(last_day)
        return self.read_days(day for day in self.days() if start <= day <= end)

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: Notes | None = None,
        shuffle: bool = True,
    ) -> None:
        """Append ``rows`` to their partitions as new files, leaving existing files unchanged."""
        self.recover()
        existing_days = set(self.days())
        with self.change(label) as change:
            change.notes = notes or {}
            for day in self._stage(rows, change, shuffle):
                if day in existing_days:
                    files = change.stage.glob(f"{_ROWS}/dt={day}/*.parquet")
                    change.install |= {
                        str(file): f"dt={day}/{file.name}" for file in files
                    }
                else:
                    change.install[f"{_ROWS}/dt={day}"] = f"dt={day}"

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[str] = (),
        label: str | None = None,
        notes: Notes | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any other partitions listed in ``days``."""
        self.recover()
        with self.change(label) as change:
            change.notes = notes or {}
            staged_days = self._stage(rows, change, shuffle)
            change.retire = [
                f"dt={day}" for day in sorted({*staged_days, *days} & set(self.days()))
            ]
            change.install = {f"{_ROWS}/dt={day}": f"dt={day}" for day in staged_days}

    def drop_days(self, days: Iterable[str], label: str | None = None) -> None:
        """Drop the partitions for the given days."""
        self.recover()
        with self.change(label) as change:
            change.retire = [
                f"dt={day}" for day in sorted(set(days) & set(self.days()))
            ]

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Update or insert one row per key, rewriting only affected partitions. A key's ``dt`` must not change."""
        self.recover()
        rows, metrics = materialize_and_measure(rows, days=F.collect_set("dt"))
        if days := metrics["days"]:
            self.replace_days(
                self._upserted(self.read_days(days), rows, keys), days, label
            )

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*self.schema.names)

    def _stage(self, rows: DataFrame, change: Change, shuffle: bool) -> list[str]:
        rows = rows.select(*self.schema.names)
        self._writer(rebalance_by_day(rows) if shuffle else rows).partitionBy(
            "dt"
        ).parquet(change.stage.path(_ROWS))
        return [
            partition.name.removeprefix("dt=")
            for partition in change.stage.glob(f"{_ROWS}/dt=*")
        ]
