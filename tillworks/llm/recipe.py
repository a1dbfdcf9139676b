"""Production settings for the corpus jobs, which read from a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.domains import (
    DomainClassifier,
    fit_domain_classifier,
    sample_labelled_docs,
)
from tillworks.llm.encoding import Vocabulary
from tillworks.llm.mixing import MixtureConfig
from tillworks.llm.token_store import read_token_store, write_token_store
from tillworks.storage.scratch import new_scratch_path

LOW_QUALITY = "low_quality"

# 50% English, no low-quality text and no upsampling. These constraints allow a mix of 70% of the corpus tokens.
TRAINING_MIX = MixtureConfig(
    {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, LOW_QUALITY: 0.0},
    size=0.7,
    max_rate=1.0,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Arrow batches are up to 64 MB by default, and the JVM and Python each hold several off-heap copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets it. Does not affect results."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_training_domains(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit the ``TRAINING_MIX`` domain classifier on labelled documents: one low-quality domain, the rest by language."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    return fit_domain_classifier(
        sample_labelled_docs(docs, labels).withColumn("domain", domain),
        list(TRAINING_MIX.weights),
    )


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a token store, by default to shared scratch storage, and read back each document's location and checksum."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_store(
        docs,
        folder,
        Vocabulary.from_file(TOKENIZER_FILE, END_OF_DOCUMENT_ID, word_by_word=True),
    )
    return read_token_store(spark, folder, with_ids=False)
