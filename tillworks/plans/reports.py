"""Exact and approximate reports on orders, sales and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import baskets, orders, sales, sketches
from tillworks.jobs.orphan_screen import OrderBloomFilter
from tillworks.sources.shop import ID_TYPE, Shop
from tillworks.storage.warehouse import Warehouse


def order_kpis_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order KPIs per week, per month and overall.

    They are recomputed from source rows, as summing daily KPIs would double-count customers active on several days.
    """
    shop = Shop(spark, folder)
    return orders.compute_kpis_by_period(shop.orders, shop.items)


def rolling_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute orders, customers and revenue over trailing 7-day and 28-day windows.

    Whole-week windows smooth out day-of-week seasonality. Each customer is counted once per window.
    """
    shop = Shop(spark, folder)
    return orders.compute_rolling_kpis(shop.orders, shop.items)


def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shipping, delivery and return durations per order week.

    Exact medians and 90th percentiles are used because a few outliers can skew a mean and mask a slow week.
    """
    return orders.fulfilment_times(Shop(spark, folder).orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention and revenue per cohort, defined by the week of a customer's first order.

    This separates returning customers from new ones.
    """
    shop = Shop(spark, folder)
    return orders.compute_cohort_retention(shop.orders, shop.items)


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, margin, orders and returns by department, category and brand.

    All levels are returned in one table for drill-down, each with its own exact order count.
    """
    shop = Shop(spark, folder)
    return sales.margin_rollup(shop.items, shop.products)


def category_margin_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue and margin per category, using the catalogue as of each item's arrival.

    The point-in-time lookup prevents later cost or category changes from restating past margins.
    """
    shop = Shop(spark, folder)
    return sales.compute_margin_as_of_arrival(shop.items, shop.products)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month.

    Returns are reported too, because revenue includes returned items.
    """
    shop = Shop(spark, folder)
    return sales.find_top_products(shop.items, shop.products)


def category_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly revenue, revenue share and growth per category.

    The share distinguishes a category's own trend from the shop-wide trend.
    """
    shop = Shop(spark, folder)
    return sales.compute_weekly_trend(shop.items, shop.products)


def net_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and cumulative net revenue (sales minus refunds).

    The published revenue includes returned items; this query deducts each one on its return date.
    """
    return sales.compute_net_revenue(Shop(spark, folder).items)


def product_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    Class A covers the first 80% of revenue and class B the next 15%, which helps prioritise stock and effort.
    """
    return sales.assign_abc_classes(Shop(spark, folder).items)


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days with an anomalous spike or drop in a category's revenue.

    Each day is compared with the same weekday in the previous four weeks. An anomaly can indicate a
    duplicated or missing batch.
    """
    shop = Shop(spark, folder)
    return sales.detect_revenue_anomalies(shop.items, shop.products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders.

    A lift above 1 means the products sell together more often than their individual popularity predicts.
    """
    return baskets.find_copurchase_pairs(Shop(spark, folder).items)


def copurchase_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products that are linked by co-purchases, directly or transitively.

    Clusters are based only on sales, so they can span catalogue categories.
    """
    return baskets.cluster_products(Shop(spark, folder).items)


def copurchase_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph.

    A high rank means the product is central to many baskets, regardless of its own revenue.
    """
    return baskets.compute_product_pagerank(Shop(spark, folder).items)


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of up to four categories bought in the same order.

    These are candidates for bundles and joint promotions.
    """
    shop = Shop(spark, folder)
    return baskets.find_frequent_category_sets(shop.items, shop.products)


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique customers per day, week, month and overall from stored daily sketches.

    Daily sketches are mergeable, so longer periods do not require rescanning the orders.
    """
    shop = Shop(spark, folder)
    daily_sketches_df = sketches.build_daily_customer_sketches(shop.orders, shop.items)
    return sketches.estimate_customers_by_period(
        Warehouse.scratch(spark).publish("customer_sketches", daily_sketches_df)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category and month.

    A few very large orders skew the published average, so it does not represent a typical order.
    """
    shop = Shop(spark, folder)
    return sketches.estimate_order_value_quantiles(shop.items, shop.products)


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: products that account for at least 0.1% of the item feed.

    A sketch finds them in a single pass with fixed memory, without shuffling the items.
    """
    return sketches.find_best_sellers(Shop(spark, folder).items)


def approx_orphan_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find order IDs that are referenced by items but were definitely never received.

    The Bloom filter needs a few bytes per known order. It can miss some orphans but never flags a known order.
    """
    shop = Shop(spark, folder)
    bloom_filter = OrderBloomFilter(
        Warehouse.scratch(spark, ID_TYPE), capacity=shop.orders.count()
    )
    bloom_filter.extend(shop.orders, version=0)
    return bloom_filter.screen(shop.items)


def sample_items_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a uniform, deterministic sample of 500 items per batch.

    Unlike taking the first rows of a file, this gives every item the same chance of being selected.
    """
    return sketches.audit_sample(Shop(spark, folder).items)
