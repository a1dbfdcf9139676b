"""Tests that models are competitive with simple baselines on held-out data and have no target leakage."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests import odd_shop
from tests.comparing import row_multiset, run_duckdb_query, fetch_sql_rows
from tests.examples import frame, make_item, make_product, parse_utc
from tillworks.datasets import ITEMS, PRODUCTS
from tillworks.models import recommend
from tillworks.models.delivery import predict_delivery_hours
from tillworks.models.forecast import forecast_revenue
from tillworks.models.recommend import recommend_products
from tillworks.plans import predictions
from tillworks.plans.sql import with_shared_views
from tillworks.sources.shop import Shop


def sql_to_pandas(query: str, folder: str) -> pd.DataFrame:
    return run_duckdb_query(with_shared_views(query), folder).to_pandas()


def join_with_expected(
    result_df, expected_pdf: pd.DataFrame, join_key: str
) -> pd.DataFrame:
    """Join the actual and expected rows, asserting a one-to-one match on ``join_key``."""
    actual_pdf = result_df.toArrow().to_pandas()
    assert sorted(actual_pdf[join_key]) == sorted(expected_pdf[join_key])
    return actual_pdf.merge(
        expected_pdf, on=join_key, suffixes=("", "_expected"), validate="1:1"
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["sf0.01", "sf0.1", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_return_model_auc_is_within_tolerance_of_category_rate_baseline(spark, folder):
    expected_pdf = sql_to_pandas(
        """SELECT id, label, coalesce(avg(known) OVER (PARTITION BY category), avg(known) OVER ()) AS baseline
           FROM (SELECT *, (status IS NOT DISTINCT FROM 'returned')::INT AS label,
                        CASE WHEN day < '2024-02-05' THEN label END AS known FROM sold_items)
           QUALIFY day >= '2024-02-05'""",
        folder,
    )
    pdf = join_with_expected(
        predictions.predict_item_returns(spark, folder), expected_pdf, "id"
    )
    assert (pdf.returned == pdf.label).all() and pdf.return_probability.between(
        0, 1
    ).all()
    if min(pdf.label.sum(), (1 - pdf.label).sum()) >= 200:
        assert (
            area_under_roc(pdf.label, pdf.return_probability)
            >= area_under_roc(pdf.label, pdf.baseline) - 0.03
        )


def test_delivery_model_mae_is_within_tolerance_of_group_median_baseline(spark, folder):
    expected_pdf = sql_to_pandas(
        """SELECT id, hours,
                  coalesce(median(known) OVER (PARTITION BY department, isodow(day)), median(known) OVER ()) AS baseline
           FROM (SELECT *, CASE WHEN delivered_at >= created_at
                                THEN (epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9 END AS hours,
                        CASE WHEN delivered_at < '2024-02-05' THEN hours END AS known FROM sold_items)
           QUALIFY day >= '2024-02-05'""",
        folder,
    )
    pdf = join_with_expected(
        predictions.predict_delivery_hours(spark, folder), expected_pdf, "id"
    )
    np.testing.assert_allclose(pdf.actual_hours, pdf.hours)
    assert np.isfinite(pdf.predicted_hours).all() and (pdf.predicted_hours >= 0).all()
    if pdf.hours.count() >= 1000:
        assert (pdf.predicted_hours - pdf.hours).abs().mean() <= 1.05 * (
            pdf.baseline - pdf.hours
        ).abs().mean()


def test_delivery_predictions_are_independent_of_partitioning(
    spark, folders, configure
):
    shop, results = Shop(spark, folders["sf0.01"]), []
    configure("spark.sql.adaptive.enabled", False)
    for num_partitions in (1, 5):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(
            row_multiset(
                predict_delivery_hours(shop.items, shop.products, date(2024, 2, 5))
            )
        )
    assert results[0] == results[1]


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, folder):
    sales_sql = "SELECT category, day, coalesce(sum(sale_price), 0), count(*) FROM sold_items GROUP BY ALL"
    daily_sales = {
        (category, day): metrics
        for category, day, *metrics in fetch_sql_rows(sales_sql, folder)
    }
    train_categories = fetch_sql_rows(
        "SELECT DISTINCT category FROM sold_items WHERE category NOT NULL AND day < '2024-03-04'",
        folder,
    )
    rows = list(row_multiset(predictions.forecast_category_revenue(spark, folder)))
    assert Counter(row[:1] for row in rows) == dict.fromkeys(train_categories, 14)
    assert all(
        row[2] == daily_sales.get(row[:2], [0])[0] and 0 <= row[4] < np.inf
        for row in rows
    )
    if sum(daily_sales[row[:2]][1] for row in rows if row[:2] in daily_sales) >= 1000:
        actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
        assert np.abs(forecast - actual).sum() <= 1.05 * np.abs(baseline - actual).sum()


def test_forecast_uses_history_older_than_60_days(spark):
    start = date(2024, 3, 4)

    def forecast_total_revenue(old_price: int) -> float:
        prices = {
            age: old_price if age > 60 else 100 + age * age % 41
            for age in range(1, 200)
        }
        sales = [
            make_item(1, f"i{n}", "o", "p", "", str(start - timedelta(n)), str(price))
            for n, price in prices.items()
        ]
        forecast_df = forecast_revenue(
            frame(spark, ITEMS, sales),
            frame(spark, PRODUCTS, [make_product(1, "p", "Toys")]),
            start,
        )
        return sum(row.forecast_revenue for row in forecast_df.collect())

    assert forecast_total_revenue(1) != pytest.approx(
        forecast_total_revenue(500), rel=0.005
    )


def test_association_rules_are_kept_for_product_with_many_tied_copurchases(spark):
    orders = [("hub", f"partner{order_no % 300}") for order_no in range(600)] + [
        ("hub",),
        *[("filler",)] * 3,
    ]
    sales = [
        (
            f"{order_no}{product}",
            f"o{order_no}",
            f"u{order_no}",
            product,
            "",
            parse_utc("2024-01-01"),
            None,
            None,
            None,
            Decimal(1),
            1,
        )
        for order_no, products in enumerate(orders)
        for product in products
    ]
    recommendations_df = recommend_products(
        frame(spark, ITEMS, sales), date(2024, 2, 1), places=40
    ).where("user_id = 'u600'")
    top_products = sorted(f"partner{n}" for n in range(300))[:40]
    assert row_multiset(recommendations_df, "position", "product_id") == Counter(
        enumerate(top_products, start=1)
    )


def test_partition_count_scales_with_candidates_without_changing_recommendations(
    spark, configure, monkeypatch, capsys
):
    # Synthetic skewed sales: a guest account places every fifth order.
    orders = [
        (f"u{n % 40}" if n % 5 else "guest", {n % 7, n * n % 61, n * 13 % 97})
        for n in range(150)
    ]
    sales = [
        (
            f"{order_no}-{product}",
            f"o{order_no}",
            user,
            f"p{product}",
            "",
            parse_utc("2024-01-01"),
            None,
            None,
            None,
            Decimal(1),
            1,
        )
        for order_no, (user, products) in enumerate(orders)
        for product in products
    ]
    expected = row_multiset(
        recommend_products(frame(spark, ITEMS, sales), date(2024, 2, 1))
    )
    assert expected.total() == 330

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(recommend, "ROWS_PER_TASK", 200)
    recommendations_df = recommend_products(
        frame(spark, ITEMS, sales), date(2024, 2, 1)
    )
    recommendations_df.explain()
    repartition_match = re.search(
        r"hashpartitioning\(user_id\S+ piece\S+ (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert (
        int(repartition_match[1]) >= 25
        and "Aggregate" not in repartition_match.string[repartition_match.end() :]
    )
    assert row_multiset(recommendations_df) == expected


def test_pairs_occurring_only_in_large_orders_are_fully_counted(spark):
    orders = [
        ("hub", "twin", *(f"{prefix}{n:03}" for n in range(150))) for prefix in "ab"
    ]
    orders += [("hub",), *[("filler",)] * 3]
    sales = [
        (
            f"{order_no}{product}",
            f"o{order_no}",
            f"u{order_no}",
            product,
            "",
            parse_utc("2024-01-01"),
            None,
            None,
            None,
            Decimal(1),
            1,
        )
        for order_no, products in enumerate(orders)
        for product in products
    ]
    recommendations_df = recommend_products(
        frame(spark, ITEMS, sales), date(2024, 2, 1)
    ).where("user_id = 'u2'")
    scores = {
        product: 1 / 308 + 0.05 / 332
        for products in orders[:2]
        for product in products[2:]
    }
    scores |= {"twin": 2 / 308 + 1.05 / 332, "filler": 3 / 308}
    top_products = sorted(scores, key=lambda product: (-scores[product], product))[:10]
    assert row_multiset(recommendations_df, "position", "product_id") == Counter(
        enumerate(top_products, start=1)
    )


def test_category_imputation_outperforms_department_mode_baseline(spark, folder):
    products_pdf = sql_to_pandas(
        """SELECT id, category, coalesce(department, '(none)') AS department,
                  category IS NOT NULL AND first_batch_no = (SELECT min(batch_no) FROM products) AS known
           FROM current_products""",
        folder,
    )
    train_pdf = products_pdf[products_pdf.known]
    pdf = join_with_expected(
        predictions.impute_product_category(spark, folder),
        products_pdf[~products_pdf.known],
        "id",
    )
    assert pdf.predicted_category.isin(train_pdf.category).all()
    if pdf.category.count() >= 100:
        baseline = pdf.department.map(
            train_pdf.groupby("department").category.agg(
                lambda categories: categories.mode().min()
            )
        )
        assert (pdf.predicted_category == pdf.category).sum() > (
            baseline == pdf.category
        ).sum()


def test_segments_are_compact_clusters(spark, folder):
    expected_pdf = sql_to_pandas(
        """SELECT user_id, max(max(day)) OVER () - max(day) AS recency_days, count(DISTINCT order_id) AS order_count,
                  coalesce(sum(sale_price), 0) AS revenue
           FROM current_items WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id""",
        folder,
    )
    feature_cols = ["recency_days", "order_count", "revenue"]
    pdf = join_with_expected(
        predictions.customer_segments(spark, folder), expected_pdf, "user_id"
    )
    assert (
        all((pdf[name] == pdf[f"{name}_expected"]).all() for name in feature_cols)
        and pdf.segment.between(0, 4).all()
    )
    if len(pdf) >= 100:
        log_features = np.log1p(pdf[feature_cols].astype(float).clip(lower=0))
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(pdf.segment).mean().to_numpy()
        distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            len(centroids) == 5
            and (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
        )
        assert (
            distances[pdf.index, pdf.segment].sum()
            <= (scaled_features**2).to_numpy().sum() / 2
        )


@pytest.mark.parametrize("customers", [1, 3])
def test_fewer_customers_than_segments_yields_singleton_clusters(
    spark, tmp_path, customers
):
    items = [
        row | {"user_id": n % customers}
        for n, row in enumerate(
            odd_shop.generate_edge_case_tables(seed=3)["order_items"]
        )
    ]
    segments_df = predictions.customer_segments(
        spark, odd_shop.write(tmp_path, {"order_items": items})
    )
    assert list(row_multiset(segments_df, "segment").values()) == [1] * customers


def test_recommendations_exclude_past_purchases_and_meet_best_seller_hit_rate(
    spark, folder
):
    purchases = fetch_sql_rows(
        "SELECT DISTINCT user_id, product_id, day < '2024-02-19' FROM current_items",
        folder,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for user, product, is_train in (
        purchase for purchase in purchases if None not in purchase
    ):
        (train if is_train else holdout)[user].add(product)
    for user, position, product in row_multiset(
        predictions.recommend_products(spark, folder)
    ):
        recommended[user][product] = position
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    evaluable_users = hits = baseline_hits = 0
    for user, purchased in train.items():
        best_sellers = list(
            islice(
                (product for product in popular_products if product not in purchased),
                10,
            )
        )
        assert sorted(recommended[user].values()) == list(
            range(1, len(best_sellers) + 1)
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommended[user]
        )
        evaluable_users += any(
            product in buyer_counts for product in holdout[user] - purchased
        )
        hits += not holdout[user].isdisjoint(recommended[user])
        baseline_hits += not holdout[user].isdisjoint(best_sellers)
    assert recommended.keys() == train.keys()
    assert evaluable_users < 500 or hits >= baseline_hits


@pytest.mark.parametrize(
    ("query", "since", "outcomes", "estimates"),
    [
        (
            predictions.predict_item_returns,
            "2024-02-05",
            {"status": "returned"},
            ["id", "return_probability"],
        ),
        (
            predictions.predict_delivery_hours,
            "2024-02-05",
            {"delivered_at": None},
            ["id", "predicted_hours"],
        ),
        (
            predictions.forecast_category_revenue,
            "2024-03-04",
            {"sale_price": Decimal(1)},
            ["forecast_revenue"],
        ),
        (
            predictions.recommend_products,
            "2024-02-19",
            {"product_id": 5},
            ["user_id", "position", "product_id"],
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, tmp_path_factory, query, since, outcomes, estimates
):
    tables = odd_shop.generate_edge_case_tables(seed=2)
    items = list(
        {row["id"]: row for row in tables["order_items"] if row["created_at"]}.values()
    )
    modified_items = [
        row | outcomes if row["created_at"] >= parse_utc(since) else row
        for row in items
    ]
    variants = [tables | {"order_items": rows} for rows in (items, modified_items)]
    shop_dirs = [
        odd_shop.write(tmp_path_factory.mktemp("shop"), variant) for variant in variants
    ]
    original, modified = (
        sorted(row_multiset(query(spark, shop_dir), *estimates).elements())
        for shop_dir in shop_dirs
    )
    np.testing.assert_allclose(original, modified, rtol=1e-6)
