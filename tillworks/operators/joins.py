"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.storage.scratch import checkpoint

# Approximate number of salt buckets per shuffle partition, so hot keys are distributed evenly.
SALT_BUCKETS_PER_PARTITION = 8

# Fraction of rows sampled to detect hot keys. This affects only partitioning, never the join result.
SKEW_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return skewed keys, including nulls, as ``hot_key`` structs with their salt bucket count in ``pieces``.

    A hot key holds more than one bucket's share of the rows, so there are fewer hot keys than
    ``SALT_BUCKETS_PER_PARTITION`` times the number of shuffle partitions, regardless of data size.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = (
        df.select(F.struct(*on).alias("hot_key"))
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("hot_key")
        .count()
    )
    row_fraction = F.try_divide("count", key_counts.agg(F.sum("count")).scalar())
    hot_keys = key_counts.select(
        "hot_key", F.ceil(row_fraction * total_buckets).alias("pieces")
    ).filter("pieces > 1")
    return checkpoint(hot_keys.repartition(1))


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a dimension that has few rows per key.

    ``how`` is ``inner``, ``left``, ``right``, ``left_semi`` or ``left_anti``. A regular join is used
    if the broadcast side is within the session's threshold or there are no hot keys. Otherwise
    the hot keys are salted.

    ``key_source`` is a cheaper DataFrame to sample for hot keys, typically the source table of
    ``df``, and avoids computing ``df`` twice. For a right join, it must not contain keys that
    are missing from ``df``.

    ``tasks`` sets the minimum parallelism for a fan-out join. Spark would otherwise size the tasks
    by their input rather than their output.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(df if how == "right" else dimension):
        return _maybe_repartition(df, tasks).join(dimension, on, how)
    hot_keys = find_hot_keys(df if key_source is None else key_source, on)
    if hot_keys.isEmpty():
        return _maybe_repartition(df, tasks, *on).join(dimension, on, how)
    return salted_join(df, dimension, on, how, hot_keys, tasks)


def _maybe_repartition(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df if tasks is None else df.repartition(tasks, *keys)


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str,
    hot_keys: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Join by splitting ``hot_keys`` across salt buckets and replicating their dimension rows to each bucket.

    The salt is the row hash plus the source partition ID. This also distributes exact duplicates
    evenly, and a retried task assigns each row to the same bucket as its first attempt.
    """
    is_hot_key = F.struct(*on) == F.col("hot_key")
    keys_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in on))
    salt = F.pmod(
        F.pmod(F.xxhash64(*df.columns), "pieces") + F.spark_partition_id(), "pieces"
    )
    salted = df.join(F.broadcast(hot_keys), is_hot_key, "left").select(
        *df.columns,
        F.coalesce(salt, F.lit(0)).alias("salt"),
        F.lit(True).alias("has_row"),
    )
    replicated_dim = dimension.join(
        F.broadcast(hot_keys), is_hot_key & keys_not_null, "left"
    ).withColumn("salt", F.expr("explode(sequence(0L, coalesce(pieces, 1) - 1))"))
    joined = _maybe_repartition(salted, tasks, *on, "salt").join(
        replicated_dim, [*on, "salt"], how
    )
    if how == "right":
        # Hot keys always exist on the left, so drop unmatched replicas, which are only a side effect of salting.
        joined = joined.filter("has_row OR pieces IS NULL")
    return joined.drop("salt", "has_row", "hot_key", "pieces")
