"""Revenue and margin by product, category and day. All reports use the latest version of each row.

Where measures are additive, items are pre-aggregated by product before the join to the product catalogue,
which avoids data skew from best sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.datasets import ITEMS, PRODUCTS
from tillworks.functions.dates import month_start, utc_day, week_start
from tillworks.functions.money import to_money, percent, ratio, total, sum_or_zero
from tillworks.functions.status import is_returned
from tillworks.operators.enrichment import get_current_products, join_items_to_products
from tillworks.operators.ordering import running_totals
from tillworks.operators.versions import get_latest_rows, version_as_of, build_timelines
from tillworks.storage.scratch import checkpoint

PRODUCT_HIERARCHY = ("department", "category", "brand")


def _priced_sales(items: DataFrame) -> DataFrame:
    return get_latest_rows(items, ITEMS).filter(
        "created_at IS NOT NULL AND sale_price IS NOT NULL"
    )


def _aggregate_by_product(sales: DataFrame, *group_by: Column | str) -> DataFrame:
    return sales.groupBy("product_id", *group_by).agg(
        F.sum("sale_price").alias("revenue"),
        F.count("*").alias("item_count"),
        F.count("sale_price").alias("priced_items"),
        F.count_if(is_returned()).alias("returned_items"),
    )


def compute_category_daily_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue per non-null category and day with sales; revenue is zero if no item has a price."""
    sales = get_latest_rows(items, ITEMS).filter("created_at IS NOT NULL")
    return (
        _aggregate_by_product(sales, utc_day("created_at").alias("day"))
        .join(
            get_current_products(products, "category").filter("category IS NOT NULL"),
            "product_id",
        )
        .groupBy("category", "day")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )


def margin_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales over the product hierarchy; ``depth`` distinguishes a subtotal null from a missing value.

    Distinct orders are counted by sorting each order's rows by the hierarchy and counting only its first row
    in each group at each depth. These counts are additive, so the rollup runs on brand-level totals and does
    not need to track order IDs at every level.
    """
    depths = range(len(PRODUCT_HIERARCHY) + 1)
    previous_path = F.lag(F.struct(*PRODUCT_HIERARCHY)).over(
        Window.partitionBy("order_id").orderBy(*PRODUCT_HIERARCHY)
    )

    def count_orders_at_depth(depth: int) -> Column:
        same_group = " AND ".join(
            [
                "previous IS NOT NULL",
                *(f"previous.{name} <=> {name}" for name in PRODUCT_HIERARCHY[:depth]),
            ]
        )
        return F.expr(
            f"count_if(order_id IS NOT NULL AND NOT ({same_group})) AS orders_{depth}"
        )

    return (
        join_items_to_products(
            items,
            products,
            ["order_id", "status", "sale_price"],
            [*PRODUCT_HIERARCHY, "cost"],
        )
        .groupBy("order_id", *PRODUCT_HIERARCHY)
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_returned()).alias("returned_items"),
            F.sum("sale_price").alias("revenue"),
            F.sum(F.col("sale_price") - F.col("cost")).alias("margin"),
        )
        .withColumn("previous", previous_path)
        .groupBy(*PRODUCT_HIERARCHY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("item_count", "returned_items", "revenue", "margin")
            ),
            *map(count_orders_at_depth, depths),
        )
        .rollup(*PRODUCT_HIERARCHY)
        .agg(
            (len(PRODUCT_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("item_count").alias("item_count"),
            F.array(*(F.sum(f"orders_{depth}") for depth in depths)).alias("orders"),
            F.sum("returned_items").alias("returned_items"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
        )
        .withColumn("order_count", F.get("orders", "depth"))
        .select(
            "depth",
            *PRODUCT_HIERARCHY,
            "item_count",
            "order_count",
            "returned_items",
            "revenue",
            "margin",
        )
    )


def compute_margin_as_of_arrival(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly category revenue and margin using the product version as of each item's first batch."""
    sales = get_latest_rows(
        items,
        ITEMS,
        "product_id",
        "status",
        "created_at",
        "sale_price",
        "first_batch_no",
    )
    timelines = build_timelines(
        products, PRODUCTS, "category", "cost"
    ).withColumnRenamed("id", "product_id")
    is_recategorised = ~F.col("version.category").eqNullSafe(
        F.try_element_at("timeline", F.lit(-1))["category"]
    )
    return (
        _aggregate_by_product(
            sales, "first_batch_no", month_start(utc_day("created_at")).alias("month")
        )
        .join(timelines, "product_id", "left")
        .withColumn("version", version_as_of("first_batch_no"))
        .groupBy("version.category", "month")
        .agg(
            F.sum("item_count").alias("item_count"),
            total("revenue").alias("revenue"),
            total(
                F.col("revenue") - F.col("priced_items") * F.col("version.cost")
            ).alias("margin"),
            F.sum(F.when(is_recategorised, F.col("item_count")).otherwise(0)).alias(
                "recategorised_items"
            ),
        )
    )


def find_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category and month, breaking ties by lowest product ID."""
    rank_window = Window.partitionBy("category", "month").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        _aggregate_by_product(
            _priced_sales(items), month_start(utc_day("created_at")).alias("month")
        )
        .join(
            get_current_products(products, "category", "name").filter(
                "category IS NOT NULL"
            ),
            "product_id",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .withColumn("revenue", to_money("revenue"))
        .select(
            "category",
            "month",
            "position",
            "product_id",
            "name",
            "revenue",
            "item_count",
            "returned_items",
        )
    )


def compute_weekly_trend(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's weekly revenue, share of the weekly total, week-over-week growth and running total."""
    weekly_revenue = (
        _aggregate_by_product(
            _priced_sales(items), week_start(utc_day("created_at")).alias("week_start")
        )
        .join(get_current_products(products, "category"), "product_id", "left")
        .groupBy("category", "week_start")
        .agg(total("revenue").alias("revenue"))
    )
    by_category = Window.partitionBy("category").orderBy(F.unix_date("week_start"))
    week_total = to_money(F.sum("revenue").over(Window.partitionBy("week_start")))
    previous = F.col("previous_revenue")
    return (
        weekly_revenue.withColumn("share_pct", percent("revenue", week_total))
        .withColumn(
            "previous_revenue",
            to_money(
                F.zeroifnull(F.max("revenue").over(by_category.rangeBetween(-7, -7)))
            ),
        )
        .withColumn(
            "growth_pct",
            F.when(previous > 0, percent(F.col("revenue") - previous, previous)),
        )
        .withColumn("revenue_to_date", to_money(F.sum("revenue").over(by_category)))
    )


def compute_net_revenue(items: DataFrame) -> DataFrame:
    """Compute daily net revenue, booking sales on the sale date and refunds on the return date."""
    refund_day = F.when(is_returned(), utc_day(F.greatest("created_at", "returned_at")))
    is_sale = F.col("is_sale")
    daily_revenue = (
        _priced_sales(items)
        .groupBy(
            utc_day("created_at").alias("sale_day"), refund_day.alias("refund_day")
        )
        .agg(F.count("*").alias("items"), F.sum("sale_price").alias("amount"))
        .selectExpr(
            "items",
            "amount",
            "stack(2, true, sale_day, false, refund_day) AS (is_sale, book_date)",
        )
        .filter("book_date IS NOT NULL")
        .groupBy("book_date")
        .agg(
            F.sum(F.when(is_sale, F.col("items")).otherwise(0)).alias("sold_items"),
            sum_or_zero(F.when(is_sale, F.col("amount"))).alias("gross_revenue"),
            F.sum(F.when(~is_sale, F.col("items")).otherwise(0)).alias(
                "returned_items"
            ),
            sum_or_zero(F.when(~is_sale, F.col("amount"))).alias("refunds"),
        )
        .withColumn("net_revenue", to_money(F.col("gross_revenue") - F.col("refunds")))
    )
    # The unpartitioned window is safe: it holds one row per calendar day, regardless of the number of items.
    return daily_revenue.withColumn(
        "net_to_date", to_money(F.sum("net_revenue").over(Window.orderBy("book_date")))
    )


def assign_abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first ``a_percent`` of revenue, B up to ``b_percent`` and C the remainder.
    """
    product_revenue = (
        get_latest_rows(items, ITEMS, "product_id", "sale_price")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(total("sale_price").alias("revenue"))
        .filter("revenue > 0")
    )
    measures = {"position": F.lit(1), "running_revenue": F.col("revenue")}
    preceding_x100 = (F.col("running_revenue") - F.col("revenue")) * 100
    grand_total = F.col("running_revenue_overall")
    revenue_class = (
        F.when(preceding_x100 < grand_total * a_percent, "A")
        .when(preceding_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return running_totals(
        product_revenue, [F.desc("revenue"), "product_id"], measures
    ).select(
        "product_id",
        "revenue",
        "position",
        to_money("running_revenue").alias("running_revenue"),
        revenue_class.alias("revenue_class"),
    )


def detect_revenue_anomalies(
    items: DataFrame, products: DataFrame, factor: int = 2
) -> DataFrame:
    """Find days on which a category's revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median of the same weekday over the previous four weeks. Each day's revenue is
    exploded to the later dates whose baseline it contributes to, which also produces rows for days with no sales.
    """
    daily_revenue = checkpoint(compute_category_daily_revenue(items, products))
    prior_revenue = F.when(
        (F.col("weeks_ago") > 0) & (F.col("revenue") > 0), F.col("revenue")
    )
    revenue = F.col("revenue")
    baseline = F.col("baseline")
    direction = F.when(revenue > baseline * factor, "spike").when(
        revenue * factor < baseline, "drop"
    )
    return (
        daily_revenue.withColumn("weeks_ago", F.explode(F.lit([0, 1, 2, 3, 4])))
        .groupBy(
            "category", F.date_add("day", F.col("weeks_ago") * 7).alias("order_date")
        )
        .agg(
            sum_or_zero(F.when(F.col("weeks_ago") == 0, revenue)).alias("revenue"),
            ratio(
                F.sum(prior_revenue) - F.min(prior_revenue) - F.max(prior_revenue),
                F.lit(2),
            ).alias("baseline"),
            F.count(prior_revenue).alias("positive_weeks"),
        )
        .filter(
            (F.col("positive_weeks") == 4)
            & (F.col("order_date") <= daily_revenue.agg(F.max("day")).scalar())
        )
        .select(
            "category",
            "order_date",
            "revenue",
            "baseline",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
