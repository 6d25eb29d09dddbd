"""Shared fixtures: a Spark session and a small shop dataset with hand-calculated results."""

import pytest
from salesmart.operators.modelling import build_star
from salesmart.session import build_session
from salesmart.sources.csv import read_raw_csv
from salesmart.sources.scratch import materialize
from tests.awkward import build_edge_case_tables
from tests.shop import EXPORT_CSV
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session without auto broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def shop_export(tmp_path_factory):
    path = tmp_path_factory.mktemp("exports") / "shop.csv"
    path.write_bytes(EXPORT_CSV.encode("latin-1"))
    return str(path)
