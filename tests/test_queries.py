"""Compare each named query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from salesmart.queries import expected_sql, named_queries
from salesmart.sources.scratch import materialize
from tests.support import assert_matches_sql, data_dir, get_executed_plan, write_tables

QUERIES, SQL = named_queries(), expected_sql()
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


@dataclass
class QueryResult:
    columns: list
    types: str
    rows: list
    plan: str

    def collect(self):
        return self.rows


def run(name, session, folder):
    result_df = QUERIES[name](session, folder)
    types = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
    return QueryResult(
        result_df.columns, types, result_df.collect(), get_executed_plan(result_df)
    )


def assert_no_slow_operator(plan):
    assert not [operator for operator in SLOW_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module")
def checked_writes():
    """Patch DataFrameWriter so that intermediate writes are also checked for slow operators."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_no_slow_operator(get_executed_plan(writer._df))
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "save", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory):
    """Map each dataset to its session and path. Edge-case data also uses adverse Spark settings."""
    edge_case_spark = spark.newSession()
    single_partition_spark = spark.newSession()
    edge_case_spark.conf.set("spark.sql.ansi.enabled", "false")
    edge_case_spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    edge_case_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edge_case_spark.conf.set("spark.sql.shuffle.partitions", "3")
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    return {
        "sample": (spark, data_dir("sf0.001")),
        "awkward": (edge_case_spark, awkward_dir),
        "empty": (
            single_partition_spark,
            write_tables(tmp_path_factory.mktemp("empty"), {}),
        ),
    }


@pytest.fixture(scope="module")
def outcomes(request, inputs, checked_writes):
    """Run the selected cases concurrently, since each is too small to saturate Spark."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {(name, data): pool.submit(run, name, *inputs[data]) for name, data in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result_without_slow_operators(
    name, data, inputs, outcomes
):
    query_result = outcomes[name, data].result()
    assert_no_slow_operator(query_result.plan)
    assert query_result.types == RESULT_TYPES[name]
    if name in SQL:
        assert_matches_sql(query_result, SQL[name], folder=inputs[data][1])
    elif data != "empty":
        assert query_result.rows


def test_cartesian_product_is_detected_in_intermediate_write(spark, checked_writes):
    with pytest.raises(AssertionError, match="Cartesian|NestedLoop"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
