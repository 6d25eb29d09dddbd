"""Tests for analytical queries on small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from salesmart.queries import named_queries
from tests.support import assert_same_rows, line, texts, write_tables

QUERIES = named_queries()


@pytest.fixture
def check(spark, tmp_path):
    """Run a named query on the given tables and assert that it returns the expected rows."""

    def assert_query_result(name, expected, **tables):
        assert_same_rows(
            texts(QUERIES[name](spark, write_tables(tmp_path, tables))), expected
        )

    return assert_query_result


def lines(columns, *rows):
    """Build order lines numbered from 1, overriding the defaults for the given columns."""
    return [
        line(n, **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows, start=1)
    ]


def star(*sales):
    """Build a star schema from (date, customer, product, amount); each fact has quantity 2, profit 1."""
    dates = [date.fromisoformat(day) for day, *_ in sales]
    products = {
        "P-1": ("Tables", "Oak"),
        "P-2": ("Tables", "Pine"),
        "P-3": ("Chairs", "Stool"),
    }
    return {
        "dim_date": [
            {"date_id": n, "full_date": day, "year": day.year, "month": day.month}
            for n, day in enumerate(dates)
        ],
        "dim_customer": [
            {"customer_id": customer, "segment": "Consumer"} for customer in "ABCD"
        ],
        "dim_product": [
            {
                "product_id": key,
                "category": "Furniture",
                "sub_category": sub_category,
                "product_name": name,
            }
            for key, (sub_category, name) in products.items()
        ],
        "fact_sales": [
            {
                "sales_id": n,
                "date_id": n,
                "customer_id": customer,
                "product_id": product,
            }
            | {"order_id": f"O-{n}", "sales_amount": amount, "quantity": 2, "profit": 1}
            for n, (_, customer, product, amount) in enumerate(sales)
        ],
    }


def test_price_outliers_differ_from_lower_median_by_more_than_3x(check):
    # The unit prices are 3.33, 10, 10, 12, 30 and 30.01; the last line has no price.
    rows = [
        (10, 3, 0),
        (16, 2, "0.2"),
        (10, 1, 0),
        (12, 1, 0),
        (30, 1, 0),
        ("30.005", 1, 0),
    ]
    expected = [
        (1, "P-1", "3.33", "10.00", "low"),
        (6, "P-1", "30.01", "10.00", "high"),
    ]
    order_lines = lines("sales quantity discount", *rows, (0, 1, 1))
    check("price_outliers", expected, order_lines=order_lines)


def test_shipping_delays_use_discrete_percentiles_of_valid_lines(check):
    ship_dates = [("2024-01-06",), ("2024-01-07",), ("2024-01-10",), ("2024-01-26",)]
    order_lines = lines("ship_date", *ship_dates, ("2024-01-05",), (None,))
    check(
        "shipping_delays",
        [("First Class", "East", 4, 2, 1, 20, 20)],
        order_lines=order_lines,
    )


def test_losses_by_discount(check):
    order_lines = lines(
        "discount sales profit", ("0.5", 10, -4), ("0.5", 20, 2), (None, 0, None)
    )
    expected = [
        (
            "Furniture",
            "Consumer",
            "0.5000",
            2,
            1,
            "30.0000",
            "-2.0000",
            "10.0000",
            "-6.67",
        ),
        ("Furniture", "Consumer", None, 1, 0, "0.0000", "0.0000", "0.0000", None),
    ]
    check("loss_by_discount", expected, order_lines=order_lines)


def test_product_rollup_computes_share_of_parent(check):
    amounts = {"P-1": 10, "P-2": 20, "P-3": 10, "unknown": 99}
    expected = [
        (0, None, None, None, 6, "40.00", "3.00", None),
        (1, "Furniture", None, None, 6, "40.00", "3.00", "100.00"),
        (2, "Furniture", "Tables", None, 4, "30.00", "2.00", "75.00"),
        (2, "Furniture", "Chairs", None, 2, "10.00", "1.00", "25.00"),
        (3, "Furniture", "Tables", "Oak", 2, "10.00", "1.00", "33.33"),
        (3, "Furniture", "Tables", "Pine", 2, "20.00", "1.00", "66.67"),
        (3, "Furniture", "Chairs", "Stool", 2, "10.00", "1.00", "100.00"),
    ]
    tables = star(*(("2020-01-01", "A", *sale) for sale in amounts.items()))
    check("product_rollup", expected, **tables)


def test_year_to_date_resets_annually_and_compares_only_with_prior_year(check):
    monthly_sales = {
        "2019-01": 10,
        "2019-03": 30,
        "2020-02": 5,
        "2020-03": 20,
        "2021-01": 7,
    }
    expected = [
        ("P-1", 2019, 1, "10.00", "10.00", None, None),
        ("P-1", 2019, 3, "30.00", "40.00", None, None),
        ("P-1", 2020, 2, "5.00", "5.00", None, None),
        ("P-1", 2020, 3, "20.00", "25.00", "30.00", "-33.33"),
        ("P-1", 2021, 1, "7.00", "7.00", None, None),
    ]
    tables = star(
        *(
            (f"{month}-15", "A", "P-1", amount)
            for month, amount in monthly_sales.items()
        )
    )
    check("year_to_date", expected, **tables)


def test_revenue_bridge_breaks_down_yearly_change_by_customer_activity(check):
    sales = [(2019, "A", 10), (2019, "B", 20), (2019, "C", 40), (2022, "A", 99)]
    sales += [(2020, "A", 13), (2020, "B", 15), (2020, "D", 100)]
    expected = [
        ("Consumer", 2020, "70.00", "100.00", "40.00", "3.00", "5.00", "128.00")
    ]
    tables = star(
        *(
            (f"{year}-05-01", customer, "P-1", amount)
            for year, customer, amount in sales
        )
    )
    check("revenue_bridge", expected, **tables)


def test_rolling_active_customers_uses_30_day_window(check):
    rows = [("2024-01-01", "A", 1), ("2024-01-30", "B", 2), ("2024-01-31", "B", 4)]
    order_lines = lines("order_date customer_id sales", *rows, ("2024-03-01", None, 8))
    expected = [
        ("East", "2024-01-01", "1.0000", 1),
        ("East", "2024-01-30", "3.0000", 2),
        ("East", "2024-01-31", "6.0000", 1),
        ("East", "2024-03-01", "8.0000", 0),
    ]
    check("rolling_active_customers", expected, order_lines=order_lines)


def test_order_history_ranks_by_earliest_date_then_order_id(check):
    rows = [("b", "2024-01-05", 1), ("b", "2024-01-01", 2), ("a", "2024-01-04", 4)]
    order_lines = lines("order_id order_date sales", *rows, ("Z", "2024-01-04", None))
    expected = [
        ("C-1", "b", "2024-01-01", 2, "3.0000", 1, None, "3.0000"),
        ("C-1", "Z", "2024-01-04", 1, "0.0000", 2, 3, "3.0000"),
        ("C-1", "a", "2024-01-04", 1, "4.0000", 3, 0, "7.0000"),
    ]
    check("order_history", expected, order_lines=order_lines)


def test_rfm_scores_count_strictly_lower_ranked_customers(check):
    rows = [("A", "2024-01-01", 5), ("B", "2024-01-11", 5), ("C", "2024-01-09", 1)]
    order_lines = lines("customer_id order_date sales", *rows, ("C", "2024-01-02", 2))
    expected = [
        ("A", 10, 1, "5.0000", 1, 1, 2),
        ("B", 0, 1, "5.0000", 4, 1, 2),
        ("C", 2, 2, "3.0000", 2, 4, 1),
    ]
    check("customer_rfm", expected, order_lines=order_lines)


def test_cohort_retention_uses_calendar_months(check):
    orders = [("2019-12-31", "A"), ("2019-12-01", "B"), ("2019-12-05", "C")]
    orders += [("2020-01-01", "A"), ("2020-01-20", "A"), ("2020-01-02", "D")]
    expected = [
        ("Consumer", "2019-12-01", 0, 3, 3, "100.00", "30.00"),
        ("Consumer", "2019-12-01", 1, 1, 3, "33.33", "20.00"),
        ("Consumer", "2020-01-01", 0, 1, 1, "100.00", "10.00"),
    ]
    check(
        "cohort_retention", expected, **star(*((*order, "P-1", 10) for order in orders))
    )


def test_abc_class_thresholds_are_inclusive(check):
    amounts = {"P-1": 80, "P-2": 15, "P-4": "2.5", "P-3": "2.5", "P-5": 0}
    expected = [
        ("P-1", "80.00", 1, "80.00", "A"),
        ("P-2", "15.00", 2, "95.00", "B"),
        ("P-3", "2.50", 3, "97.50", "C"),
        ("P-4", "2.50", 4, "100.00", "C"),
    ]
    tables = star(*(("2020-01-01", "A", *sale) for sale in amounts.items()))
    check("product_abc", expected, **tables)


def test_reverted_product_name_starts_new_version(check):
    rows = [("2024-01-02", "Old"), ("2024-01-02", "New"), ("2024-01-02", "Old")]
    order_lines = lines("order_date product_name", *rows, ("2024-01-01", "Old"))
    expected = [
        ("P-1", 1, "Old", "2024-01-01", "2024-01-02", 2),
        ("P-1", 2, "New", "2024-01-02", "2024-01-02", 1),
        ("P-1", 3, "Old", "2024-01-02", None, 1),
    ]
    check("product_name_history", expected, order_lines=order_lines * 2)


def test_renamed_product_revenue_is_attributed_to_first_name(check):
    rows = [("P-1", "Old", 1), ("P-1", "New", 2), ("P-2", "New", 4), ("P-3", "Same", 8)]
    expected = [
        ("Old", "1.0000", "3.0000", "2.0000"),
        ("New", "6.0000", "4.0000", "-2.0000"),
    ]
    order_lines = lines("product_id product_name sales", *rows)
    check("renamed_product_impact", expected, order_lines=order_lines)


def test_margin_regression_crosses_zero_at_break_even_discount(check):
    rows = [
        ("Tables", 0, 30),
        ("Tables", "0.2", -10),
        ("Tables", "0.4", -50),
        ("Tables", 2, 99),
    ]
    order_lines = lines(
        "sub_category discount profit", *rows, ("Paper", "0.1", 5), ("Paper", "0.1", 9)
    )
    expected = [("Tables", 3, 0.3, -2.0, 0.15), ("Paper", 2, None, None, None)]
    check("discount_margin_model", expected, order_lines=order_lines)


def test_reconciliation_tolerates_rounding_but_flags_address_join_fanout(check):
    rows = [("2024-01-06", "Salem", "Testland", "0.005")] * 2
    rows += [(None, "Alba", "Testland", 10), (None, "Alba", "Otherland", None)]
    expected = [
        ("2024-01-01", 2, 2, "0.01", "0.02", "0.01", True),
        (None, 2, 4, "10.00", "20.00", "10.00", False),
    ]
    check(
        "reconcile_load",
        expected,
        branch_lines=lines("order_date city country sales", *rows),
    )


def test_grain_violations_count_all_rows_after_first_as_duplicates(check):
    order_lines = lines("order_id sales", ("twice", 1), ("twice", 2), ("once", 4))
    check(
        "grain_violations",
        [("twice", "P-1", 3, 2, 1, "3.0000")],
        order_lines=order_lines + order_lines[:1],
    )


def test_labels_are_suggested_only_for_case_and_space_mismatches(check):
    branch_lines = lines(
        "region", (" east ",), (" east ",), ("East\t",), ("",), (None,), ("West",)
    )
    expected = [("region", " east ", 2, "East"), ("region", "East\t", 1, None)]
    check(
        "unexpected_labels",
        [*expected, ("region", "", 1, None)],
        branch_lines=branch_lines,
    )


def test_column_domains_count_empty_string_but_not_null_as_distinct_value(check):
    order_lines = lines(
        "ship_mode sales discount",
        ("", "0.0001", None),
        (None, 7, None),
        ("a", 7, None),
    )
    constant_columns = ["segment", "country", "region", "category", "sub_category"]
    expected = [
        *((name, 1, 0, None, None) for name in constant_columns),
        ("ship_mode", 2, 1, None, None),
        ("sales", 2, 0, "0.0001", "7.0000"),
        ("quantity", 1, 0, "1.0000", "1.0000"),
        ("discount", 0, 3, None, None),
        ("profit", 1, 0, "10.0000", "10.0000"),
    ]
    check("column_domains", expected, order_lines=order_lines)


def test_max_lengths_count_code_points_and_padding(spark, tmp_path):
    branch_lines = lines(
        "city state ship_mode", ("😀😀😀", " N ", None), ("Aß", "", None)
    )
    tables_dir = write_tables(tmp_path, {"branch_lines": branch_lines})
    max_lengths = dict(QUERIES["max_lengths"](spark, tables_dir).collect())
    assert [max_lengths[name] for name in ("city", "state", "ship_mode")] == [
        3,
        3,
        None,
    ]
