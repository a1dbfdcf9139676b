"""Predict product categories with naive Bayes over name tokens and product attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import PRODUCTS
from tillworks.operators.versions import get_latest_rows
from tillworks.storage.scratch import materialize

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.02


def _distinct_tokens() -> Column:
    """Build name and attribute tokens, deduplicated so that very long names do not dominate the features."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"([\p{L}\p{M}\p{N}]+)")
    )
    attributes = {
        "brand": F.col("brand"),
        "department": F.col("department"),
        "price_band": F.floor(F.log2("retail_price")),
        "cost_share": F.floor(
            10 * F.try_divide(F.col("cost").cast("double"), "retail_price")
        ),
    }
    attribute_tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in attributes.items()
        )
    )
    return F.array_union(
        F.array_except(name_tokens, F.array(F.lower("brand"))), attribute_tokens
    )


def impute_categories(products: DataFrame) -> DataFrame:
    """Train on the labelled products from the first batch and predict a category for all other products."""
    in_first_batch = F.col("first_batch_no") == products.agg(F.min("batch_no")).scalar()
    is_training = in_first_batch & F.col("category").isNotNull()
    latest_products = get_latest_rows(
        products, PRODUCTS, *PRODUCTS.columns[1:], "first_batch_no"
    )
    examples = materialize(
        latest_products.select(
            "id",
            "category",
            _distinct_tokens().alias("tokens"),
            is_training.alias("known"),
        )
    )
    training_df = examples.filter("known")
    scoring_df = examples.filter("NOT known")
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            "id", "category", "string(NULL) AS predicted_category"
        )

    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
        training_df
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
        label_indexer.transform(training_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    return label_decoder.transform(model.transform(scoring_df)).select(
        "id", "category", "predicted_category"
    )
