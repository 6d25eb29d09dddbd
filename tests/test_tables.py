"""Tests for catalog table reads and JDBC connection settings."""

import pytest
from salesmart.sources import jdbc, tables
from tests.support import data_dir, texts


def test_read_table_selects_only_requested_columns(spark):
    df = tables.read_table(
        spark, data_dir("sf0.001"), "dim_date", ["date_id", "full_date"]
    )
    assert df.dtypes == [("date_id", "bigint"), ("full_date", "date")]


def test_database_requires_url_and_hides_password_in_repr(monkeypatch):
    with pytest.raises(jdbc.MissingSettingsError):
        jdbc.Database.from_settings({"spark.salesmart.jdbc.user": "clerk"})
    # The JDBC URL and password are dummy values for this test.
    monkeypatch.setenv(jdbc.PASSWORD_ENV_VAR, "made-up")
    database = jdbc.Database.from_settings(
        {"spark.salesmart.jdbc.url": "jdbc:example:shop"}
    )
    assert database.spark_options["password"] == "made-up"
    assert "made-up" not in repr(database)
