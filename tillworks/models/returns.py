"""Predict item returns with logistic regression on features available at the time of sale."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.status import returned_flag
from tillworks.operators.enrichment import join_items_to_products
from tillworks.storage.scratch import checkpoint

FEATURES = ["category", "department", "log_price"]
NUM_HASH_FEATURES = 2**14

# L2 penalty, as the precision of a Gaussian prior on each coefficient. Shrinks rare categories towards their department.
PRIOR_PRECISION = 2.0


def _build_examples(items: DataFrame, products: DataFrame) -> DataFrame:
    sales = join_items_to_products(
        items,
        products,
        ["status", "created_at", "sale_price"],
        ["category", "department"],
    )
    return sales.select(
        "id",
        utc_day("created_at").alias("day"),
        returned_flag().alias("returned"),
        # Normalise case and whitespace so that variants of a category map to the same feature.
        F.lower(F.trim("category")).alias("category"),
        "department",
        F.round(F.ln("sale_price"), 1).alias("log_price"),
    )


def train_return_model(
    items: DataFrame, products: DataFrame, cutoff: date, model_path: str
) -> None:
    """Train on items sold before ``cutoff`` and save the model to ``model_path``, which must not exist yet.

    Identical examples are aggregated into one weighted row, so optimiser iterations do not scale with the
    number of items or depend on their order. One synthetic example per class keeps the fit
    well-defined for any training data.
    """
    synthetic_examples = items.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS returned", "1L AS count"
    )
    examples = checkpoint(
        _build_examples(items, products)
        .filter(F.col("day") < cutoff)
        .groupBy(*FEATURES, "returned")
        .count()
        .sortWithinPartitions(*FEATURES, "returned")
        .unionByName(synthetic_examples, allowMissingColumns=True)
    )
    total_weight, median_log_price = examples.agg(
        F.sum("count"), F.percentile("log_price", 0.5, F.col("count"))
    ).first()
    # The hasher treats a missing price as zero, so centring effectively imputes the median.
    price_centring = SQLTransformer(
        statement=f"SELECT *, log_price - {median_log_price or 0.0}D AS relative_price FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=["category", "department", "relative_price"],
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="returned",
        weightCol="count",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=50,
    )
    Pipeline(stages=[price_centring, hasher, regression]).fit(examples).save(model_path)


def score_returns(
    items: DataFrame, products: DataFrame, since: date, model_path: str
) -> DataFrame:
    """Score items sold on or after ``since`` with the saved model, giving the actual label and return probability."""
    scored = PipelineModel.load(model_path).transform(
        _build_examples(items, products).filter(F.col("day") >= since)
    )
    return scored.select(
        "id",
        "returned",
        vector_to_array(F.col("probability"))[1].alias("return_probability"),
    )
