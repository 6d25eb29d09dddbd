"""Compare the models with simple baselines on holdout data and check for data leakage."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, date_add, lit, trunc, when

from salesmart.models import recommendations
from salesmart.models.churn import churn_scores
from salesmart.models.clusters import (
    BEHAVIOUR_FEATURES,
    cluster_centres,
    cluster_customers,
)
from salesmart.models.forecast import revenue_forecast
from salesmart.models.losses import loss_classifier
from salesmart.models.recommendations import product_recommendations
from salesmart.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    data_dir,
    run_duckdb_query,
    get_executed_plan,
    create_dataframe,
    line,
    texts,
)

CUTOFF = date(2025, 1, 1)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    return read_table(spark, folder, "order_lines")


@pytest.fixture(scope="module")
def known(folder):
    return pd.read_parquet(f"{folder}/order_lines.parquet").dropna(
        subset=["order_date"]
    )


def compute_roc_auc(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~labels).sum())


def test_loss_classifier_beats_discount_baseline(lines, known):
    holdout = known[known.order_date >= CUTOFF].drop_duplicates("row_id")
    scored = to_pandas(loss_classifier(lines, CUTOFF))
    assert sorted(scored.row_id) == sorted(holdout.row_id)
    scored = scored.merge(holdout, on="row_id").dropna(subset=["is_loss"])
    baseline_auc = compute_roc_auc(
        scored.discount.astype(float).fillna(0), scored.is_loss
    )
    assert (
        compute_roc_auc(scored.loss_probability, scored.is_loss) > baseline_auc + 0.05
    )
    assert scored.loss_probability.mean() == pytest.approx(
        scored.is_loss.mean(), abs=0.02
    )


def assert_churn_ranks_like_recency_and_beats_the_base_rate(lines, lines_pdf):
    scored = to_pandas(churn_scores(lines, CUTOFF)).set_index("customer_id")
    last_seen = (
        lines_pdf[lines_pdf.order_date < CUTOFF].groupby("customer_id").order_date.max()
    )
    retained_ids = lines_pdf[
        lines_pdf.order_date.between(CUTOFF, date(2025, 6, 30))
    ].customer_id
    assert scored.recency_days.to_dict() == {
        c: (CUTOFF - day).days for c, day in last_seen.items()
    }
    assert (scored.churned != scored.index.isin(retained_ids)).all()
    baseline_auc = compute_roc_auc(scored.recency_days, scored.churned)
    assert (
        compute_roc_auc(scored.churn_probability, scored.churned) > baseline_auc - 0.02
    )
    brier_score = ((scored.churn_probability - scored.churned) ** 2).mean()
    assert brier_score < scored.churned.var(ddof=0)


def assert_forecast_beats_repeating_last_year(lines, lines_pdf):
    months = lines_pdf.order_date.map(lambda day: day.replace(day=1))
    revenue = (
        lines_pdf.groupby(["region", "sub_category", months]).sales.sum().to_dict()
    )
    forecasts = revenue_forecast(lines, CUTOFF).collect()
    assert len(forecasts) == 6 * len({key[:2] for key in revenue if key[2] < CUTOFF})
    error = baseline_error = 0
    for region, sub_category, month, forecast, actual in forecasts:
        assert actual == revenue.get((region, sub_category, month), 0) and forecast >= 0
        error += abs(forecast - float(actual))
        last_year = revenue.get((region, sub_category, month.replace(year=2024)), 0)
        baseline_error += abs(last_year - actual)
    assert error < 0.9 * float(baseline_error)


def with_backlog(lines):
    """Append a copy of all early lines, dated on a single day, to simulate a backlog."""
    backlog_df = lines.where(lines.order_date < date(2024, 3, 3)).withColumns(
        {"row_id": -lines.row_id, "order_date": lit(date(2024, 3, 3))}
    )
    return lines.union(backlog_df)


def with_sale_days(lines):
    """Move all March, November and December orders to the 15th of their month."""
    order_date = lines.order_date
    sale_day = when(
        F.month(order_date).isin(3, 11, 12), date_add(trunc(order_date, "month"), 14)
    )
    return lines.withColumn("order_date", sale_day.otherwise(order_date))


@pytest.mark.parametrize("alter", [None, with_backlog, with_sale_days])
@pytest.mark.parametrize(
    "assert_good",
    [
        assert_churn_ranks_like_recency_and_beats_the_base_rate,
        assert_forecast_beats_repeating_last_year,
    ],
)
def test_churn_and_forecast_beat_baselines(lines, assert_good, alter):
    input_df = alter(lines) if alter else lines
    assert_good(input_df, input_df.dropna(subset=["order_date"]).toArrow().to_pandas())


def test_clusters_are_compact_and_converged(lines):
    clustered_df = cluster_customers(lines)
    customers = to_pandas(clustered_df)
    points = np.log1p(customers[list(BEHAVIOUR_FEATURES)].astype(float).clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(customers.cluster).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    assert len(centres) == 5
    assert (
        distances[customers.index, customers.cluster].sum()
        <= 0.35 * (points**2).sum().sum()
    )
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.95
    sizes = dict(cluster_centres(clustered_df).select("cluster", "customers").collect())
    assert sizes == Counter(customers.cluster)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    lines, known
):
    purchased = (
        known[known.order_date < CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
    )
    holdout = known[known.order_date >= CUTOFF]
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs = defaultdict(dict)
    for customer, position, product in product_recommendations(lines, CUTOFF).collect():
        recs[customer][position] = product
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        baseline = list(
            islice((product for product in best_sellers if product not in products), 5)
        )
        assert sorted(recs[customer]) == list(range(1, len(baseline) + 1))
        assert len(set(recs[customer].values()) - products) == len(baseline)
        hits += sum(
            (customer, product) in holdout_pairs for product in recs[customer].values()
        )
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in baseline
        )
    assert hits > baseline_hits


def test_recommendation_partitions_scale_with_candidate_count(spark, monkeypatch):
    baskets = [["P-1", "P-2"]] * 3 + [["P-1"]] + [["P-3"]] * 4 + [["P-4"]] * 2
    items = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    rows = [
        line(
            row_id,
            order_id=f"O-{customer}",
            customer_id=f"C-{customer}",
            product_id=product,
        )
        for row_id, (customer, product) in enumerate(items)
    ]
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 2, raising=False)
    recs_df = product_recommendations(create_dataframe(spark, rows), CUTOFF, n=1)
    # For the customer who bought only P-1, the rule P-1 -> P-2 outweighs the popularity of P-3.
    expected = ["P-3"] * 3 + ["P-2"] + ["P-1"] * 6
    assert sorted(texts(recs_df)) == [
        (f"C-{i}", 1, product) for i, product in enumerate(expected)
    ]
    # 7 rule-based candidates, 23 popularity-based candidates and 13 purchases need 22 tasks.
    keys = re.findall(
        r"customer_id#\d+, (\w+)#\w+, 22\), REPARTITION", get_executed_plan(recs_df)
    )
    assert set(keys) == {"first", "product_id"}


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (loss_classifier, ["row_id"], "loss_probability"),
        (churn_scores, ["customer_id"], "churn_probability"),
        (revenue_forecast, ["region", "sub_category", "month_start"], "forecast"),
        (product_recommendations, ["customer_id", "product_id"], "position"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, model, key, prediction):
    lines = read_table(spark, data_dir("sf0.001"), "order_lines")
    holdout_overrides = {
        "profit": -lines.profit,
        "sales": lines.sales * 3,
        "customer_id": lit("someone"),
        "order_id": lit("one order"),
    }
    perturbed_df = lines.withColumns(
        {
            name: when(lines.order_date >= CUTOFF, value).otherwise(lines[name])
            for name, value in holdout_overrides.items()
        }
    )
    original_predictions, perturbed_predictions = (
        to_pandas(model(df, CUTOFF)).set_index(key)[prediction].to_dict()
        for df in (lines, perturbed_df)
    )
    assert original_predictions == pytest.approx(perturbed_predictions, abs=1e-6)


@pytest.mark.parametrize("growth", [0.25, 1.5, 3])
def test_forecast_extrapolates_trend_and_seasonality_despite_outlier_date(
    spark, growth
):
    monthly_sales = {month: 16 * month for month in range(1, 13)} | {3: 16_000}
    rows = [
        line(
            year * 12 + month,
            order_date=date(2022 + year, month, 9),
            sales=sales * growth**year,
        )
        for year in range(3)
        for month, sales in monthly_sales.items()
    ]
    rows.append(line(0, order_date="0025-01-09", sales=1))
    forecasts = (
        revenue_forecast(create_dataframe(spark, rows), CUTOFF)
        .orderBy("month_start")
        .collect()
    )
    expected = [monthly_sales[month] * growth**3 for month in range(1, 7)]
    assert [row.forecast for row in forecasts] == pytest.approx(expected)


def test_models_handle_minimal_training_data(spark):
    lines = create_dataframe(
        spark,
        [
            line(1, order_date="2024-12-30", sales=0),
            line(
                2, order_date="2024-12-30", sales=0, customer_id="C-2", product_id="P-2"
            ),
            line(
                3,
                order_date="2025-02-01",
                profit=None,
                sub_category=None,
                customer_id=None,
            ),
        ],
    )
    assert texts(loss_classifier(lines, CUTOFF)) == [(3, 0.25, None)]
    assert {row[1:] for row in texts(churn_scores(lines, CUTOFF))} == {(2, 0.5, True)}
    assert [row.forecast for row in revenue_forecast(lines, CUTOFF).collect()] == [
        0
    ] * 6
    assert [row.cluster for row in cluster_customers(lines).collect()] == [0, 0]
    recs = sorted(texts(product_recommendations(lines, CUTOFF)))
    assert recs == [("C-1", 1, "P-2"), ("C-2", 1, "P-1")]


def test_models_score_expected_rows_on_edge_case_data(spark, awkward_dir):
    lines = read_table(spark, awkward_dir, "order_lines")
    loss_sql = f"""SELECT DISTINCT row_id, profit < 0 FROM order_lines
        WHERE order_date >= '{CUTOFF}'"""
    churn_sql = f"""SELECT customer_id,
            DATE '{CUTOFF}' - max(order_date) FILTER (order_date < '{CUTOFF}') AS recency,
            NOT bool_or(order_date BETWEEN '{CUTOFF}' AND '2025-06-30')
        FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency > 0"""
    forecast_sql = f"""SELECT region, sub_category, make_date(2025, month, 1) AS start,
            coalesce(sum(sales) FILTER (date_trunc('month', order_date) = start), 0)
        FROM (SELECT *, unnest(range(1, 7)) AS month FROM order_lines)
        WHERE region || sub_category || sales IS NOT NULL
        GROUP BY 1, 2, 3 HAVING min(order_date) < '{CUTOFF}'"""
    for model, prediction, upper_bound, sql in [
        (loss_classifier, "loss_probability", 1, loss_sql),
        (churn_scores, "churn_probability", 1, churn_sql),
        (revenue_forecast, "forecast", 1e18, forecast_sql),
    ]:
        result_df = model(lines, CUTOFF)
        assert_same_rows(
            result_df.drop(prediction).collect(), run_duckdb_query(awkward_dir, sql)
        )
        assert all(0 <= row[prediction] <= upper_bound for row in result_df.collect())


def test_recommends_up_to_n_unpurchased_products_on_edge_case_data(spark, awkward_dir):
    purchases_sql = f"""SELECT customer_id, list(DISTINCT product_id) FROM order_lines
        WHERE customer_id || product_id IS NOT NULL AND order_date < '{CUTOFF}' GROUP BY 1"""
    purchased = dict(run_duckdb_query(awkward_dir, purchases_sql))
    catalogue = set().union(*purchased.values())
    recs_df = product_recommendations(
        read_table(spark, awkward_dir, "order_lines"), CUTOFF, n=18
    )
    recs = dict(
        recs_df.groupBy("customer_id").agg(collect_list("product_id")).collect()
    )
    assert recs.keys() <= purchased.keys()
    for customer, products in purchased.items():
        unpurchased = catalogue - set(products)
        recommended = recs.get(customer, [])
        assert (
            len(recommended)
            == len(set(recommended) & unpurchased)
            == min(18, len(unpurchased))
        )
