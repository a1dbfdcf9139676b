"""DataFrame helpers shared by the operators: row keys and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.storage.scratch import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each write's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so the data survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of ``text``."""
    # Match the type read back from storage. A mismatch would add a cast to joins and cause an extra shuffle.
    stored_type = (
        f"struct<doc_id: {docs.select('doc_id').dtypes[0][1]}, text_hash: bigint>"
    )
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"])).cast(stored_type)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing invalid UTF-8 sequences in the text."""
    return docs.select(
        row_key(docs).alias("key"), F.make_valid_utf8("text").alias("text")
    )


def digest(column: Column | str) -> Column:
    """Return the SHA-256 hash of a string column, truncated to 16 bytes."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def select_document_result(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and expand the ``result`` struct into top-level columns."""
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")
