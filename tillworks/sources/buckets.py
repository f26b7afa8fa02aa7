"""A hash-bucketed state table for streaming jobs, with update cost proportional to the batch size."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.joins import GrowingLookup
from tillworks.sources.storage import list_files, escape_glob_path
from tillworks.sources.tables import ParquetFolder, empty_dataframe
from tillworks.workspace import materialize_and_measure

_SMALL_FILE_BYTES = 8 * 1024 * 1024
_SMALL_FILES_PER_FOLDER = 16


@dataclass(frozen=True)
class Selection:
    """Matched ``rows``, the ``files`` containing them, and the unmatched rows in those files (``others``)."""

    rows: DataFrame
    files: list[str]
    others: DataFrame


class BucketedTable(ParquetFolder):
    """A Parquet table partitioned by a hash of ``key``, then by date if the schema has ``dt``.

    The number of ``buckets`` is fixed by the first commit. Key lookups read only the matching buckets.
    Updates rewrite only the affected files (copy-on-write) and compact small files as they accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: str,
        buckets: int,
    ):
        super().__init__(spark, location, schema)
        self._key, self._buckets = key, int(
            min(self.notes_on("buckets"), default=buckets)
        )
        self._levels = ["bucket", "dt"] if "dt" in self.schema.names else ["bucket"]

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``."""
        lookup = self._wanted(keys_df.select(self._key))
        return lookup.join_to(
            self._read(self._folders(lookup)), [self._key], "semi"
        ).drop("file")

    def select(
        self, keys_df: DataFrame, condition: Column | None = None, start_date: str = ""
    ) -> Selection:
        """Select rows from ``start_date`` onward that match ``keys_df`` on the key and optional join ``condition``."""
        lookup = self._wanted(keys_df)
        matched_df = lookup.join_to(
            self._read(self._folders(lookup, start_date)),
            [self._key],
            "semi",
            condition,
        )
        matched_df, metrics = materialize_and_measure(
            matched_df, files=F.collect_set("file")
        )
        files = [self._relative(unquote(uri)) for uri in metrics["files"]]
        unmatched_df = lookup.join_to(self._read(files), [self._key], "anti", condition)
        return Selection(matched_df.drop("file"), files, unmatched_df.drop("file"))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` as new files."""
        empty_df = empty_dataframe(self.spark, self.schema)
        self.replace(Selection(empty_df, [], empty_df), rows, label)

    def replace(
        self, selection: Selection, rows: DataFrame, label: str | None = None
    ) -> None:
        """Replace the selected rows with ``rows``. Unmatched rows in the same files are copied without a shuffle."""
        self.recover()
        new_df = self._placed(rows).hint("rebalance", *self._levels)
        folders = self._swap(
            selection.files, new_df.unionByName(self._placed(selection.others)), label
        )
        to_compact = [
            path
            for path in folders
            if self.count_matches(f"{path}/*.parquet") > _SMALL_FILES_PER_FOLDER
        ]
        if to_compact:
            self._merge_small_files(to_compact)

    def _merge_small_files(self, folders: list[str]) -> None:
        files_df = list_files(self.spark, [self.path(folder) for folder in folders])
        small_files = [
            self._relative(f.path)
            for f in files_df.filter(F.col("length") < _SMALL_FILE_BYTES).collect()
        ]
        if len(small_files) > _SMALL_FILES_PER_FOLDER * len(folders):
            self._swap(
                small_files,
                self._placed(self._read(small_files)).hint("rebalance", *self._levels),
            )

    def _swap(
        self, files: list[str], bucketed_df: DataFrame, label: str | None = None
    ) -> set[str]:
        """Replace ``files`` with rows that have a ``bucket`` column; return the partition directories written to."""
        with self.change(label) as change:
            change.retire = files
            change.notes = (
                {} if self.notes_on("buckets") else {"buckets": [str(self._buckets)]}
            )
            self._writer(bucketed_df).partitionBy(*self._levels).parquet(
                change.stage.path("rows")
            )
            staged_files = change.stage.glob(
                "/".join(["rows", *(f"{col}=*" for col in self._levels), "*.parquet"])
            )
            change.install = {
                str(file): self._relative(str(file)) for file in staged_files
            }
        return {str(file.parent.relative_to("rows")) for file in staged_files}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._bucket().alias("bucket"))

    def _wanted(self, keys_df: DataFrame) -> GrowingLookup:
        self.recover()
        return GrowingLookup.of(keys_df, buckets=F.collect_set(self._bucket()))

    def _folders(self, lookup: GrowingLookup, start_date: str = "") -> list[str]:
        dt_glob = "/dt=*" * ("dt" in self._levels)
        folders = (
            folder
            for bucket in lookup.measures["buckets"]
            for folder in self.glob(f"bucket={bucket}{dt_glob}")
        )
        return [
            str(folder)
            for folder in folders
            if not dt_glob or folder.name >= f"dt={start_date}"
        ]

    def _relative(self, file: str) -> str:
        return "/".join(file.split("/")[-len(self._levels) - 1 :])

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read the given directories or files, adding each row's source path as the ``file`` column."""
        paths = [escape_glob_path(self.path(path)) for path in relative_paths]
        if not paths:
            return empty_dataframe(self.spark, self.schema).withColumn(
                "file", F.lit("")
            )
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        return df.select(*self.schema.names, F.col("_metadata.file_path").alias("file"))
