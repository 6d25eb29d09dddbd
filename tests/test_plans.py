"""Test physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from salesmart.analytics import rollups
from salesmart.analytics.trends import seasonality_index
from salesmart.operators.changes import (
    repartition_by_sub_bucket,
    changes_to_versions,
    get_latest_versions,
    line_bucket,
    merge_versions,
    lines_to_versions,
)
from salesmart.operators.joins import salted_join
from salesmart.operators.modelling import lookup_region_key, with_version_count
from salesmart.operators.reports import global_kpis
from salesmart.queries import expected_sql, named_queries
from salesmart.schema import ADDRESS_COLUMNS
from salesmart.session import settings
from salesmart.sources.tables import read_table
from tests.support import assert_matches_sql, data_dir, get_executed_plan

QUERIES = named_queries()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture
def skewed(spread_spark):
    """Yield rows where a third share one key, with AQE skew thresholds lowered to detect it."""
    small_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("string")
    with settings(spread_spark, small_thresholds):
        yield spread_spark.range(0, 60_000, 1, 8).select(
            key.alias("key"), xxhash64("id")
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_revenue", ["date_id", "sales_amount"]),
        ("top_products", ["product_id", "sales_amount"]),
        (
            "sales_by_region_category",
            ["product_id", "region_id", "sales_amount", "profit"],
        ),
    ],
)
def test_report_scans_fact_table_once_with_column_pruning(spark, folder, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(QUERIES[name](spark, folder))
    )
    assert [
        re.findall(r"(\w+)#", scan) for scan in scans if "sales_amount" in scan
    ] == [columns]


@pytest.mark.parametrize(
    "name", ["check_constraints", "source_rule_checks", "null_counts"]
)
def test_all_row_checks_share_one_scan(spark, folder, name):
    assert get_executed_plan(QUERIES[name](spark, folder)).count("FileScan") == 1


def test_cleaning_needs_no_shuffle(spark, folder):
    assert "Exchange" not in get_executed_plan(QUERIES["clean_lines"](spark, folder))


@pytest.mark.parametrize(
    "name", ["sales_by_region_category", "basket_by_segment", "audit_warehouse"]
)
def test_dimension_joins_do_not_force_broadcast(spread_spark, folder, name):
    assert "Broadcast" not in get_executed_plan(QUERIES[name](spread_spark, folder))


def test_rankings_apply_partial_window_group_limit_before_shuffle(spark, folder):
    changes_df = read_table(spark, folder, "line_changes")
    top_products_df = QUERIES["top_products_per_category"](spark, folder)
    for ranked_df in (
        top_products_df,
        get_latest_versions(changes_to_versions(changes_df)),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(ranked_df))


def test_merge_shuffles_existing_lines_once(spread_spark, folder):
    changes_df = read_table(spread_spark, folder, "line_changes")
    plan = get_executed_plan(
        merge_versions(changes_to_versions(changes_df), changes_df)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["lane", "row_id"]


def test_files_per_bucket_are_bounded_with_many_shuffle_partitions(spread_spark):
    ids_df = spread_spark.range(0, 2**36, 2**13 * 31).toDF("row_id")
    with settings(spread_spark, {"spark.sql.shuffle.partitions": "100"}):
        partitions_df = repartition_by_sub_bucket(ids_df).select(
            line_bucket().alias("bucket"), spark_partition_id()
        )
        (max_files,) = (
            partitions_df.distinct()
            .groupBy("bucket")
            .count()
            .agg(F.max("count"))
            .first()
        )
    assert 1 < max_files <= 32


def test_version_count_uses_skew_join_for_hot_key(skewed):
    counted_df = with_version_count(skewed, "key")
    assert max(row.versions for row in counted_df.collect()) > 20_000
    assert "skew=true" in get_executed_plan(counted_df)


def test_salted_join_distributes_hot_key_without_aqe(spread_spark, skewed):
    lookup_df = spread_spark.range(1000).selectExpr("string(id) AS key", "id AS value")
    with settings(spread_spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, lookup_df, "key").select(
            "key", "value", spark_partition_id()
        )
        rows = joined_df.collect()
    assert len(rows) == 60_000 and all(key == str(value) for key, value, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 15_000


def test_audit_scans_fact_table_once_excluding_single_key_scans(spark, folder):
    plan = get_executed_plan(QUERIES["audit_warehouse"](spark, folder))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    fact_and_staging_scans = 2
    assert sum("," in columns for columns in scans) == fact_and_staging_scans


def test_region_lookup_uses_skew_join_for_hot_address(spread_spark, skewed):
    lines_df = skewed.withColumns(dict.fromkeys(ADDRESS_COLUMNS, col("key")))
    regions_df = spread_spark.range(1000).toDF("region_id")
    regions_df = regions_df.withColumns(
        dict.fromkeys(ADDRESS_COLUMNS, col("region_id").cast("string"))
    )
    keyed_df = lookup_region_key(lines_df, regions_df)
    assert all(str(row.region_id) == row.key for row in keyed_df.collect())
    assert "skew=true" in get_executed_plan(keyed_df)


@pytest.mark.parametrize("name", ["dashboard_cube", "geography_rollup"])
def test_rollups_stay_exact_when_cell_limit_is_exceeded(
    spark, folder, name, monkeypatch
):
    monkeypatch.setattr(rollups, "MAX_LISTED_CELLS", 0)
    assert_matches_sql(QUERIES[name](spark, folder), expected_sql()[name], folder)


@pytest.mark.parametrize("name", ["dashboard_cube", "geography_rollup"])
def test_rollups_stay_exact_when_node_limit_is_exceeded(
    spark, folder, name, monkeypatch
):
    monkeypatch.setattr(rollups, "MAX_MARKED_NODES", 0)
    assert_matches_sql(QUERIES[name](spark, folder), expected_sql()[name], folder)


def test_small_cube_computes_exact_distinct_counts_without_collect_set(spark):
    facts_df = spark.range(900).selectExpr(
        "id % 11 AS a",
        "id % 13 AS b",
        "string(id div 4) AS value",
        "1 AS revenue",
        "0 AS profit",
    )
    grouping_sets = [(), ("a",), ("b",), ("a", "b")]
    cube_df = rollups.aggregate_grouping_sets(
        facts_df, ["a", "b"], grouping_sets, {"values": "value"}
    )
    counts_df = cube_df.select("a", "b", "values")
    expected_df = facts_df.cube("a", "b").agg(count_distinct("value"))
    assert Counter(counts_df.collect()) == Counter(expected_df.collect())
    assert "collect_set" not in get_executed_plan(counts_df)


def test_lines_to_versions_shuffles_once_and_deduplicates_hot_keys_first(spark):
    lines_df = read_table(spark, data_dir("sf0.001"), "order_lines")
    versions_df = lines_to_versions(lines_df)
    assert get_executed_plan(versions_df).count("Exchange") == 1
    first_df = lines_df.filter(col("row_id") == lines_df.first().row_id)
    duplicates_df = first_df.withColumn(
        "copy", explode(sequence(lit(1), lit(999)))
    ).drop("copy")
    deduplicated_df = lines_to_versions(lines_df.union(duplicates_df))
    assert "LeftSemi" in get_executed_plan(deduplicated_df)
    assert Counter(deduplicated_df.collect()) == Counter(versions_df.collect())
    assert versions_df.count() == lines_df.distinct().count()
