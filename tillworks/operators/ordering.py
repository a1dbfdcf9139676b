"""Compute running totals and exact percentiles without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.storage.scratch import checkpoint

# Percentiles are first narrowed down to a histogram bucket (band) of 2**12 consecutive values.
BAND_BITS = 12


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a grand total ``<name>_overall`` for each non-null amount.

    ``order_by`` must have no ties. Rows are range-partitioned; each partition is summed independently
    and offset by the total of the preceding partitions. Only those totals, one row per shuffle
    partition, are processed in a single task and broadcast. Checkpointing fixes the range boundaries,
    which Spark would otherwise resample for each consumer. Spark chooses ``num_partitions`` if omitted.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *order_by)
    )
    partitioned = checkpoint(partitioned.withColumn("range_no", F.spark_partition_id()))
    ordered_window = Window.orderBy("range_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("range_no")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "range_no",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "range_no")
        .withColumns(
            {
                name: F.col(name) + F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            }
        )
        .drop("range_no")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's count ``n`` of non-null integer values and a ``p<percentile>`` column per percentile.

    Uses the nearest-rank method: the value at rank ``ceil(percentile * n / 100)``, so 100 gives the
    maximum. Histogram bucket counts locate that rank, and only the bucket containing it is sorted.
    ``weight`` names an optional column of frequency weights.
    """
    histogram = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(F.struct(*keys).alias("group"), F.col(value_column).alias("value"))
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .withColumn("band", F.shiftright("value", BAND_BITS))
    )
    group_window = Window.partitionBy("group")
    target_buckets = (
        histogram.groupBy("group", "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("n", F.sum("in_band").over(group_window))
        .withColumn(
            "below",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("position", F.expr("(percent * n + 99) DIV 100 - below"))
        .filter("position BETWEEN 1 AND in_band")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "band", "percent").orderBy("value")
    )
    return (
        histogram.join(target_buckets, ["group", "band"])
        .withColumn("reached", cumulative_count)
        .filter("reached >= position")
        .groupBy("group", "n")
        .agg(
            *(
                F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}")
                for p in percentiles
            )
        )
        .select("group.*", "n", *(f"p{p}" for p in percentiles))
    )
