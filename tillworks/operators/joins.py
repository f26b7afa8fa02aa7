"""Joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillworks.workspace import materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.tillworks.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
HOT_KEY_ROWS = 1_000_000
SALTS_FOR_HOT_KEYS = 1024
MIN_SALT_BUCKETS = 16
_WORD_BYTES = 8


def _row_bytes(schema: StructType) -> Column:
    size = F.lit(_WORD_BYTES * (len(schema) + 2)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once with a size estimate.

    It is broadcast if its estimated size is within ``spark.tillworks.broadcastLimitBytes``.
    Otherwise it uses a salted shuffle join, whose partitions adaptive query execution may split further.
    """

    share_of_limit: ClassVar[float] = 1.0

    rows: DataFrame
    size_bytes: int
    matches: str | None
    measures: Mapping[str, Any]

    @classmethod
    def of(
        cls, rows: DataFrame, matches: str | None = None, **aggregates: Column
    ) -> Lookup:
        """Materialize ``rows``, estimate its size, and store the results of any ``aggregates`` in ``measures``.

        ``matches`` names a column holding each key's row count on the larger side. When it is set,
        only hot keys are salted, which suits lookups that grow with the input.
        """
        hot_key_count = F.count_if(
            F.col(matches) > HOT_KEY_ROWS if matches else F.lit(False)
        )
        size = F.sum(_row_bytes(rows.schema))
        rows, metrics = materialize_and_measure(
            rows, size_bytes=size, hot_keys=hot_key_count, **aggregates
        )
        return cls(rows, metrics.pop("size_bytes") or 0, matches, metrics)

    @property
    def fits_in_memory(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit) * self.share_of_limit

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join to batch or streaming ``facts`` on the shared join ``keys`` and an optional ``where`` condition.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``, with ``facts`` on the left.
        """
        if self.fits_in_memory:
            lookup_df = F.broadcast(self.rows)
        else:
            facts, lookup_df = self._salted(facts, keys)
            keys = [*keys, "_salt"]
        lookup_keys = {key: f"_lookup_{key}" for key in keys}
        conditions = [
            F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
        ]
        if where is not None:
            conditions.append(where)
        joined = facts.join(lookup_df.withColumnsRenamed(lookup_keys), conditions, how)
        return joined.drop("_salt", *lookup_keys.values())

    def _salts_for_all_keys(self) -> int:
        """Return enough salt buckets to keep tasks within a few times the average if a key has a third of the rows."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(max(num_partitions // 8, MIN_SALT_BUCKETS), SALTS_FOR_HOT_KEYS)

    def _salted(
        self, facts: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        fact_salt_buckets = lookup_salt_buckets = F.lit(
            1 if self.matches else self._salts_for_all_keys()
        )
        if self.measures["hot_keys"]:
            is_hot = F.col(self.matches) > HOT_KEY_ROWS
            hot_keys = Lookup.of(
                self.rows.filter(is_hot).select(*keys, F.lit(True).alias("_hot"))
            )
            facts = hot_keys.join_to(facts, keys, "left")
            fact_salt_buckets = F.when(F.col("_hot"), SALTS_FOR_HOT_KEYS).otherwise(1)
            lookup_salt_buckets = F.when(is_hot, SALTS_FOR_HOT_KEYS).otherwise(1)
        facts = facts.withColumn(
            "_salt", F.spark_partition_id() % fact_salt_buckets
        ).drop("_hot")
        lookup_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), lookup_salt_buckets - 1))
        )
        return facts, lookup_df.hint("merge")


class GrowingLookup(Lookup):
    """A `Lookup` with up to one row per input row, such as a table's duplicate keys.

    Jobs hold several of these at once, so each is capped at a quarter of the broadcast limit. Above that, only
    the hot keys identified by ``matches`` are salted, since the lookup is too large to replicate per salt bucket.
    """

    share_of_limit = 0.25

    def _salts_for_all_keys(self) -> int:
        return 1


class ShuffledLookup(GrowingLookup):
    """A `Lookup` nearly as large as the fact table, so not worth broadcasting. Hot keys are salted."""

    share_of_limit = 0.0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, keeping one copy of each key column."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())
