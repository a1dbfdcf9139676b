"""Log tables partitioned by key range, so that a run reads only the partitions containing its keys."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.storage.tables import LogTable, Version

# A range holds the IDs that share this many leading bits and spans at least 2**16 IDs. As a sequence grows,
# its recent IDs therefore fall in ranges covering under 1% of history, with at most a few thousand ranges in total.
LEADING_BITS = 8
MIN_RANGE_BITS = 16
# Longer IDs, and strings other than a prefix plus a number, are treated as non-sequential and hashed into buckets.
MAX_COUNTER_DIGITS = 15
UNORDERED_RANGES = 8
# For reads of up to this many ranges, each range's min/max key is also pushed down to the Parquet reader.
MAX_BOUNDED_RANGES = 32
# Each range is hashed into this many slices per core. Spark coalesces small slices, so small writes produce few files.
SLICES_PER_CORE = 4


def key_range_sql(key: str, key_type: str) -> str:
    """Return SQL for a key's range partition: the month for a date, or the ID range for a numeric or string ID."""
    if key_type == "date":
        return f"bigint(year({key}) * 100 + month({key}))"
    numeric_id = rf"bigint(nullif(regexp_extract(string({key}), r'\A\D*+(\d{{1,{MAX_COUNTER_DIGITS}}})\z'), ''))"
    low_bits = f"greatest(length(bin({numeric_id})) - {LEADING_BITS}, {MIN_RANGE_BITS})"
    return f"coalesce({numeric_id} & shiftleft(-1L, {low_bits}), -1 - pmod(xxhash64({key}), {UNORDERED_RANGES}))"


@dataclass(frozen=True)
class ClusteredLog(LogTable):
    """A log table with each version partitioned by ``key_range`` and each file sorted by ``key``.

    A run's keys often all fall in one range, so each range is split across tasks to parallelise writes and reads.
    """

    partition_by: tuple[str, ...] = ("key_range",)
    key: str = field(kw_only=True)

    def near(self, keys: DataFrame, before: Version | None = None) -> DataFrame:
        """Read a superset of the rows matching ``keys``, pruned by range. A very late key adds only its own range."""
        if self.latest(before) is None:
            return self.read(before)
        by_range = keys.dropna(subset=self.key).groupBy(F.expr(self._range()))
        bounds = by_range.agg(F.min(self.key), F.max(self.key)).collect()
        predicate = F.col("key_range").isin([range_id for range_id, _, _ in bounds])
        if 0 < len(bounds) <= MAX_BOUNDED_RANGES:
            predicate &= reduce(
                or_,
                (
                    F.col(self.key).between(F.lit(low), F.lit(high))
                    for _, low, high in bounds
                ),
            )
        return self.read(before, where=predicate)

    def with_keys(self, keys: DataFrame, before: Version | None = None) -> DataFrame:
        """Read the rows whose key appears in ``keys``. Assumes few rows per key."""
        return self.near(keys, before).join(
            keys.select(self.key).distinct(), self.key, "left_semi"
        )

    def on_days(
        self, date_keys: Iterable[str], before: Version | None = None
    ) -> DataFrame:
        """Read the rows for one or more dates from a log keyed by date."""
        date_literals = [f"DATE '{key}'" for key in date_keys]
        months = ", ".join(
            key_range_sql(date_literal, "date") for date_literal in date_literals
        )
        return self.read(
            before,
            where=F.expr(
                f"key_range IN ({months}) AND {self.key} IN ({', '.join(date_literals)})"
            ),
        )

    def _range(self) -> str:
        return key_range_sql(
            self.key, StructType.fromDDL(self.schema)[self.key].dataType.simpleString()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        ranged_df = super()._laid_out(df).withColumn("key_range", F.expr(self._range()))
        num_slices = SLICES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return (
            ranged_df.withColumn(
                "key_slice", F.pmod(F.xxhash64(self.key), F.lit(num_slices))
            )
            .hint("rebalance", "key_range", "key_slice")
            .drop("key_slice")
            .sortWithinPartitions("key_range", self.key)
        )

    def _stored_schema(self) -> str:
        return f"{self.schema}, key_range bigint"
