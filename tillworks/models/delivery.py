"""Predict delivery time as a sum of median effects. Medians minimise absolute error and are robust to outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import MICROS_PER_SECOND, micros_between, utc_day
from tillworks.operators.enrichment import join_items_to_products
from tillworks.operators.joins import lookup_join
from tillworks.storage.scratch import materialize

# Each term is fitted to the residuals of the preceding terms.
EFFECT_TERMS = (("weekday",), ("department",), ("department", "weekday"))

# Group size at which an effect is shrunk by half; smaller groups are shrunk further towards zero.
SHRINKAGE_ITEMS = 20


def _add_effect(df: DataFrame, term: tuple[str, ...], effects: DataFrame) -> DataFrame:
    """Add a term's effect to the estimate. The struct join key is null-safe, so null departments match too."""
    joined = lookup_join(df.withColumn("group", F.struct(*term)), effects, "group")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("group", "effect")


def predict_delivery_hours(
    items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Train on items delivered before ``cutoff`` and predict delivery hours for items sold on or after it.

    Durations are pre-aggregated into 0.1-hour bins. The count-weighted medians are exact, so they do
    not depend on row order, and their cost does not grow with the number of items.
    """
    examples = materialize(
        join_items_to_products(
            items, products, ["created_at", "delivered_at"], ["department"]
        ).select(
            "id",
            "department",
            F.weekday(utc_day("created_at")).alias("weekday"),
            (
                micros_between("created_at", "delivered_at")
                / (3600 * MICROS_PER_SECOND)
            ).alias("actual_hours"),
            (utc_day("delivered_at") < cutoff).alias("for_training"),
            (utc_day("created_at") >= cutoff).alias("for_scoring"),
        )
    )
    training_df = materialize(
        examples.filter("for_training AND actual_hours IS NOT NULL")
        .groupBy("department", "weekday", F.round("actual_hours", 1).alias("hours"))
        .count()
    )
    global_median = (
        training_df.agg(F.percentile("hours", 0.5, F.col("count"))).first()[0] or 0.0
    )
    training_df = training_df.withColumn("estimate", F.lit(global_median))
    scoring_df = examples.filter("for_scoring").withColumn(
        "estimate", F.lit(global_median)
    )

    median_residual = F.percentile(
        F.col("hours") - F.col("estimate"), 0.5, F.col("count")
    )
    effect = median_residual * F.sum("count") / (F.sum("count") + SHRINKAGE_ITEMS)
    for term in EFFECT_TERMS:
        effects = materialize(
            training_df.groupBy(F.struct(*term).alias("group")).agg(
                effect.alias("effect")
            )
        )
        training_df = _add_effect(training_df, term, effects)
        scoring_df = _add_effect(scoring_df, term, effects)
    return scoring_df.select(
        "id",
        "actual_hours",
        F.greatest("estimate", F.lit(0.0)).alias("predicted_hours"),
    )
