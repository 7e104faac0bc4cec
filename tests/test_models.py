"""Tests for the models using holdout periods, simple baselines and degenerate training data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starhouse.models import jobs
from starhouse.models.clusters import cluster_customers
from starhouse.models.demand import forecast_demand
from starhouse.models.jobs import BACKTEST_CUTOFF
from starhouse.models.recommendations import recommend
from starhouse.models.repeat_purchase import score_repeat_purchases
from starhouse.silver.jobs import read_silver
from starhouse.warehouse.tables import PRODUCTS, SALES
from tests.support import collect_multiset, make_df, run_sql

TRAIN_FILTER = "sls_order_dt <= DATE '2025-06-30'"
HOLDOUT_FILTER = "sls_order_dt BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'"


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_best_kmeans_cost(points, num_clusters):
    rng, costs = np.random.default_rng(1), []
    for _ in range(40):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


@pytest.mark.parametrize(
    ("spends", "clusters"), [([], 0), ([5, 5], 1), ([-3, 0, 9, 10**6], 3)]
)
def test_small_input_gets_one_cluster_per_distinct_feature_vector(
    spark, spends, clusters
):
    schema = "customer_key bigint, recency_months int, order_count bigint, total_sales bigint"
    report_df = make_df(
        spark, schema, [(key, 7, 1, spend) for key, spend in enumerate(spends)]
    )
    rows = cluster_customers(report_df).collect()
    assert {row.cluster_id for row in rows} == set(range(clusters))
    assert all(row.recency_z == row.orders_z == 0 for row in rows)


def test_repeat_purchase_scores_beat_recency_and_constant_baselines(spark, folder):
    ground_truth_pdf = run_sql(
        folder,
        f"""
        SELECT sls_cust_id AS customer_id, max(sls_order_dt) FILTER ({TRAIN_FILTER}) AS latest,
            bool_or({HOLDOUT_FILTER}) AS came_back
        FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1 HAVING latest IS NOT NULL
        """,
    ).to_pandas()
    scores_pdf = jobs.repeat_purchase_scores(spark, folder).toPandas()
    joined_pdf = scores_pdf.merge(ground_truth_pdf, how="outer", validate="one_to_one")
    assert joined_pdf.probability.between(0, 1).all()
    assert list(joined_pdf.bought_again) == list(joined_pdf.came_back)

    if len(joined_pdf) >= 1000:
        labels = joined_pdf.came_back.to_numpy()
        recency_auc = area_under_curve(pd.to_datetime(joined_pdf.latest), labels)
        assert area_under_curve(joined_pdf.probability, labels) > recency_auc
        assert ((joined_pdf.probability - labels) ** 2).mean() < labels.var()


@pytest.mark.parametrize(
    ("source", "first_day", "cutoff"),
    [
        ("medium_folder", date(2025, 1, 1), BACKTEST_CUTOFF),
        ("large_folder", date(2025, 1, 1), BACKTEST_CUTOFF),
        ("large_folder", date(1800, 1, 1), date(2021, 6, 30)),
    ],
)
def test_repeat_purchase_scores_beat_baselines_with_six_months_of_history(
    spark, request, source, first_day, cutoff
):
    order_date = F.col("sls_order_dt")
    sales_df = read_silver(spark, request.getfixturevalue(source))[SALES].where(
        order_date >= first_day
    )
    latest_order_df = (
        sales_df.where(order_date <= cutoff)
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(F.max(F.unix_date(order_date)).alias("latest"))
    )
    scores_pdf = (
        score_repeat_purchases(sales_df, cutoff)
        .join(latest_order_df, "customer_id")
        .toPandas()
    )
    labels = scores_pdf.bought_again.to_numpy()
    assert len(scores_pdf) >= 1000
    recency_auc = area_under_curve(scores_pdf.latest, labels)
    assert area_under_curve(scores_pdf.probability, labels) > recency_auc
    assert ((scores_pdf.probability - labels) ** 2).mean() < labels.var()


def test_sales_after_cutoff_do_not_leak_into_scores_or_recommendations(
    spark, small_folder
):
    silver = read_silver(spark, small_folder)
    all_sales_df = silver[SALES]
    train_df = all_sales_df.where(F.col("sls_order_dt") <= BACKTEST_CUTOFF)

    def collect_scores(sales_df):
        return dict(
            score_repeat_purchases(sales_df, BACKTEST_CUTOFF)
            .drop("bought_again")
            .collect()
        )

    def collect_recommendations(sales_df):
        return collect_multiset(recommend(sales_df, silver[PRODUCTS], BACKTEST_CUTOFF))

    assert collect_scores(all_sales_df) == pytest.approx(
        collect_scores(train_df), abs=1e-9
    )
    assert collect_recommendations(all_sales_df) == collect_recommendations(train_df)


def test_forecast_extrapolates_trend_without_target_year_leakage(spark):
    monthly_quantity_by_year = {2021: 100, 2022: 200, 2023: 300, 2024: 400, 2025: 9}
    months = range(1, 13)
    rows = [
        ("Tents", date(year, month, 1), n)
        for year, n in monthly_quantity_by_year.items()
        for month in months
    ]
    sales_df = make_df(spark, "category string, sales_date date, quantity int", rows)
    forecast = [row[2:] for row in forecast_demand(sales_df, 2025).collect()]
    assert forecast == [(9, pytest.approx(500))] * 12


def assert_valid_recommendations(rows, purchases_by_customer, top_k=10):
    """Assert that each customer gets ``top_k`` unpurchased products, ranked by descending score.

    Customers with fewer than ``top_k`` unpurchased products must get all of them.
    """
    all_products = set().union(*purchases_by_customer.values())
    recommendations_by_customer = defaultdict(list)
    for row in sorted(rows):
        recommendations_by_customer[row.customer_id].append(row)
    assert set(recommendations_by_customer) <= set(purchases_by_customer)
    for customer_id, purchased in purchases_by_customer.items():
        recommendations = recommendations_by_customer[customer_id]
        expected_count = min(top_k, len(all_products - purchased))
        assert [row.offer_rank for row in recommendations] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {row.product_number for row in recommendations}
                & (all_products - purchased)
            )
            == expected_count
        )
        assert [row.score for row in recommendations] == sorted(
            (row.score for row in recommendations), reverse=True
        )


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    product_numbers = [f"P{n:04}" for n in range(1200)]
    purchases_by_customer = {
        1: set(product_numbers),
        2: set(product_numbers[:-3]),
        3: set(product_numbers[2:1100]),
        4: {product_numbers[0]},
    }
    sales = [
        (customer_id, n, date(2025, 1, 1))
        for customer_id, purchased in purchases_by_customer.items()
        for n in purchased
    ]
    recommendations_df = recommend(
        make_df(
            spark, "sls_cust_id bigint, sls_prd_key string, sls_order_dt date", sales
        ),
        make_df(
            spark,
            "prd_key string, cat_id string, prd_end_dt date",
            [(number, f"F{number[-1]}_XX", None) for number in product_numbers],
        ),
        BACKTEST_CUTOFF,
    )
    assert_valid_recommendations(recommendations_df.collect(), purchases_by_customer)
