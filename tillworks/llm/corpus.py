"""Corpus tables and helpers shared by all document operators.

Documents are rows with ``doc_id`` and ``text``. Operators select only the columns they need, so extra
columns never cause name collisions. Null text is treated as empty.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import GrowingLookup
from tillworks.sources.tables import store
from tillworks.workspace import scratch_folder


@dataclass(frozen=True)
class Corpus:
    """Tables stored as ``<folder>/<table>.parquet``, each either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id`` and ``quality`` (1 good, 0 bad)."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def doc_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Hash the id and text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder so that it is computed only once."""
    return store(df, scratch_folder(df.sparkSession, purpose))


def filter_by_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the unchanged rows of ``docs_df`` marked as kept in ``decisions_df`` (``doc_id``, ``row_key``, ``kept``).

    Kept rows are deduplicated by id and text. Only the keys of dropped or duplicated rows are joined, so the
    texts are not shuffled as long as those keys fit in a broadcast.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id")
    grouped_df = decisions_df.groupBy(non_null_id, "row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    exceptions = GrowingLookup.of(
        grouped_df.filter(~F.col("kept") | (F.col("rows") > 1)),
        matches="rows",
        repeated=F.count_if("kept"),
    )
    joined_df = exceptions.join_to(
        docs_df.select(non_null_id, row_key(), F.struct("*").alias("row")),
        ["id", "row_key"],
        "left",
    )
    retained_df = joined_df.filter(F.col("kept").isNull())
    if exceptions.measures["repeated"]:
        retained_df = retained_df.unionByName(
            joined_df.filter("kept").dropDuplicates(["id", "row_key"])
        )
    return retained_df.select("row.*")
