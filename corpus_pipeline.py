"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last returns document rows with the schema unchanged, including any extra
columns. Texts are never truncated, null text is treated as empty, rows with null or duplicate IDs
are distinguished by their text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <token store>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.frames import checkpoint_to_storage
from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.mixing import mix_documents
from tillworks.llm.quality import drop_low_quality
from tillworks.llm.recipe import (
    TRAINING_MIX,
    export_tokens,
    limit_arrow_batch_size,
    table,
    fit_training_domains,
)
from tillworks.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or match no known language, including null and empty texts."""
    limit_arrow_batch_size(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster (Jaccard similarity >= 80% on 5-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table, verbatim or with substituted values."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the training mix using domains fitted on ``labels``, or uniformly if no document is labelled."""
    return mix_documents(
        docs, fit_training_domains(docs, table(spark, sf_dir, "labels")), TRAINING_MIX
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store and return each stored row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    limit_arrow_batch_size(spark)
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing intermediate results to shared storage as Parquet.

    The token store is written to ``output`` if given, otherwise to the shared checkpoint directory.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token store."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output", help="new folder for the token store")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.tables, args.output)
    n_documents, n_tokens = encoded_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{n_documents} documents, {n_tokens} tokens in {args.output}")


if __name__ == "__main__":
    main()
