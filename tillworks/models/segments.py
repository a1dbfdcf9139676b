"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS
from tillworks.functions.dates import utc_day
from tillworks.functions.money import sum_or_zero
from tillworks.operators.versions import get_latest_rows
from tillworks.storage.scratch import checkpoint

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def compute_rfm_features(items: DataFrame) -> DataFrame:
    """Compute each customer's recency (in days, as of the latest purchase overall), order count and revenue."""
    customers = checkpoint(
        get_latest_rows(items, ITEMS)
        .filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(
            utc_day(F.max("created_at")).alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("sale_price").alias("revenue"),
        )
    )
    as_of_date = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    return customers.withColumn(
        "recency_days", F.datediff(as_of_date, "last_day")
    ).select("user_id", *RFM_FEATURES)


def segment_customers(
    items: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers on standardised log RFM features. The log transform limits the influence of heavy buyers."""
    customers = compute_rfm_features(items)
    log_features = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
        for feature in RFM_FEATURES
    ]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if None in means:
        return customers.withColumn("segment", F.lit(0))

    standardised = [
        (column - mean) / (stddev or 1.0)
        for column, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
