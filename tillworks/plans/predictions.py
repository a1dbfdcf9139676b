"""Queries that train models on the earlier part of the shop's history and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    categories,
    delivery,
    forecast,
    recommend,
    returns,
    segments,
)
from tillworks.sources.shop import Shop
from tillworks.storage.scratch import new_scratch_path


def predict_item_returns(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 5)
) -> DataFrame:
    """Predict the return probability of each item sold on or after ``cutoff``.

    Returns lag sales by days, so the return rate for recent days can only be estimated.
    """
    shop = Shop(spark, folder)
    model_path = new_scratch_path(spark, "return-model")
    returns.train_return_model(shop.items, shop.products, cutoff, model_path)
    return returns.score_returns(shop.items, shop.products, cutoff, model_path)


def predict_delivery_hours(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 5)
) -> DataFrame:
    """Predict the delivery time in hours for each item sold on or after ``cutoff``.

    The model uses only features known at the time of sale, so it can also score items still in transit.
    """
    shop = Shop(spark, folder)
    return delivery.predict_delivery_hours(shop.items, shop.products, cutoff)


def forecast_category_revenue(
    spark: SparkSession, folder: str, start: date = date(2024, 3, 4)
) -> DataFrame:
    """Return forecast and actual revenue per category for the two weeks beginning at ``start``.

    The week before ``start`` is included as a naive baseline for evaluating the forecast.
    """
    shop = Shop(spark, folder)
    return forecast.forecast_revenue(shop.items, shop.products, start)


def impute_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for products that have none or were added to the catalogue later.

    Sales of uncategorised products are missing from the category KPIs.
    """
    return categories.impute_categories(Shop(spark, folder).products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, order count and revenue (RFM), and their segment.

    Customers with similar purchasing behaviour are grouped into five segments for targeted marketing.
    """
    return segments.segment_customers(Shop(spark, folder).items)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 2, 19)
) -> DataFrame:
    """Recommend ten new products for each customer, based on sales before ``cutoff``.

    Candidates are products that others bought with the customer's purchases; best sellers fill any gaps.
    """
    return recommend.recommend_products(Shop(spark, folder).items, cutoff)
