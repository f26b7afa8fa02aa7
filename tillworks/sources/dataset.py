"""Input tables for a single shop, stored as ``<folder>/<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its explicit schema. A table may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))

    @property
    def purchases(self) -> DataFrame:
        """The purchase history, one row per purchase."""
        return self._read("purchases", schemas.PURCHASES)

    @property
    def purchase_lines(self) -> DataFrame:
        """The raw feed, one row per line received."""
        return self._read("purchase_lines", schemas.PURCHASE_LINES)

    @property
    def feed_runs(self) -> DataFrame:
        """The uploads declared by senders, with their expected line counts."""
        return self._read("feed_runs", schemas.FEED_RUNS)

    @property
    def product_catalog(self) -> DataFrame:
        """The product catalog, which also defines the valid categories."""
        return self._read("product_catalog", schemas.PRODUCT_CATALOG)

    @property
    def ip_blocks(self) -> DataFrame:
        """The current IP block reference data."""
        return self._read("ip_blocks", schemas.IP_BLOCKS)

    @property
    def geo_locations(self) -> DataFrame:
        """The current country reference data."""
        return self._read("geo_locations", schemas.GEO_LOCATIONS)

    @property
    def block_file_lines(self) -> DataFrame:
        """The numbered lines of the next release of the IP blocks file."""
        return self._read("block_file_lines", schemas.NUMBERED_LINES)

    @property
    def location_file_lines(self) -> DataFrame:
        """The numbered lines of the next release of the locations file."""
        return self._read("location_file_lines", schemas.NUMBERED_LINES)
