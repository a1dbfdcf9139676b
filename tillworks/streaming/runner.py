"""Shared helpers for streaming jobs: starting queries, unioning streams and deduplicating rows.

Each micro-batch's ID (``trigger``) is the version of every table that it writes. Spark retries a
micro-batch with the same ID and the same rows, so each row takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.storage.tables import LogTable, schema_of
from tillworks.storage.warehouse import Warehouse

# Unbounded state outgrows the executor heap, so store it on disk in RocksDB with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_STORE_DEFAULTS`` not set on the session. A query copies them when it starts."""
    missing_conf = {
        name: value
        for name, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def start_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID, resuming from the ``name`` checkpoint.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it processes the
    available data and stops, which suits scheduled runs.
    """
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    with _use_state_store_defaults(stream.sparkSession):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.path(f"{name}/progress"))
            .trigger(**trigger_options)
            .foreachBatch(handler)
            .start()
        )


def start_logged_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[LogTable, int], None],
    interval: str | None,
    key: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a log table, then call ``handler`` with that table and the micro-batch ID.

    The handler can then read the rows repeatedly without re-running the stream's stateful operators.
    With a ``key``, the table is a ``ClusteredLog`` in which the handler can look up earlier rows.
    """
    table_spec = (f"{name}/arrivals", schema_of(stream))
    log_table = (
        warehouse.clustered_log(*table_spec, key) if key else warehouse.log(*table_spec)
    )

    def log_and_handle(rows: DataFrame, trigger: int) -> None:
        append_trigger(log_table, rows, trigger)
        handler(log_table, trigger)

    return start_query(warehouse, name, stream, log_and_handle, interval)


def append_trigger(table: LogTable, rows: DataFrame, trigger: int) -> None:
    """Append a micro-batch idempotently. A retry is still evaluated, as Spark only commits state on evaluation."""
    if table.has_reached(trigger):
        rows.write.format("noop").mode("append").save()
    else:
        table.write(rows, trigger)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, wrapping each in its own struct column. Exactly one column is non-null in each row."""
    wrapped = (
        stream.selectExpr(f"struct(*) AS {name}") for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def extract_stream(combined: DataFrame, name: str) -> DataFrame:
    """Return the named stream's rows from the output of ``union_streams``."""
    return combined.filter(f"{name} IS NOT NULL").select(f"{name}.*")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, keeping the row with the lowest ``batch_no`` and breaking ties by the greatest values.

    Batches must arrive complete and in ascending order, but one micro-batch may contain several. Unlike
    ``dropDuplicates``, an aggregation is deterministic regardless of row order within a micro-batch, and
    combines duplicates before the shuffle. A key is new if all its rows arrived in the current
    micro-batch. State never expires, since a row may be redelivered at any time.
    """
    value_cols = [name for name in stream.columns if name not in (*keys, "batch_no")]
    first_row_aggs = [
        F.max(
            F.struct(F.bitwise_not("batch_no").alias("earliness"), *value_cols)
        ).alias("first")
    ]
    return (
        stream.withColumn("trigger_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("trigger_time") == F.max("trigger_time")).alias("is_new"),
            F.min("batch_no").alias("batch_no"),
            *(first_row_aggs if value_cols else []),
        )
        .filter("is_new")
        .selectExpr(
            *(
                f"first.{name}" if name in value_cols else name
                for name in stream.columns
            )
        )
    )
