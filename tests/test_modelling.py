"""Tests for dimension and fact tables built from hand-verified sample data."""

from salesmart.operators import modelling
from tests.support import create_dataframe, line, texts


def test_dimensions_use_lowest_row_id_not_earliest_date(spark):
    lines_df = create_dataframe(
        spark,
        [
            line(9, order_date="2020-01-01", product_name="Old", city="Alba"),
            line(
                2,
                order_date="2024-01-01",
                product_name=None,
                category="Garden",
                city="Reno",
            ),
        ],
    )
    assert texts(modelling.product_dimension(lines_df)) == [
        ("P-1", None, "Garden", "Tables")
    ]
    assert modelling.date_dimension(lines_df).filter("date_id = 1").first().year == 2024
    regions_df = modelling.region_dimension(lines_df, after=10)
    assert regions_df.filter("region_id = 11").first().city == "Reno"
