"""Tests for the per-batch output and crash recovery of the streaming jobs."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from salesmart.plans.corrections import current_lines, publish_lines
from salesmart.queries import expected_sql
from salesmart.schema import LINE_CHANGES_SCHEMA
from salesmart.sources.releases import Draft, compact, open_release
from salesmart.streaming import intake, lines, sessions, totals
from salesmart.streaming.feeds import read_inbox
from salesmart.streaming.sink import start_release_sink, publish_batch
from tests.shop import RECORDS, build_export_bytes
from tests.support import (
    assert_matches_sql,
    change,
    create_dataframe,
    line,
    texts,
    write_tables,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Append changes to the inbox, run a job on all available input, and open the latest release."""
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(job, *changes):
        if changes:
            create_dataframe(session, changes, LINE_CHANGES_SCHEMA).write.mode(
                "append"
            ).parquet(input_dir)
        job(read_inbox(session, input_dir), root).awaitTermination()
        return open_release(session, root)

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_crash_recovery_is_exactly_once(deliver, monkeypatch, published):
    original_publish = Draft.publish

    def failing_publish(draft):
        if published:
            original_publish(draft)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        deliver(
            intake.gate_changes,
            change(1, "insert", 1),
            change(2, "insert", 2, quantity=0),
        )
    release = deliver(
        intake.gate_changes, change(1, "insert", 1), change(3, "delete", 1)
    )
    assert sorted(texts(release.read(intake.ACCEPTED_CHANGES).select("change_id"))) == [
        (1,),
        (3,),
    ]
    quarantined_df = release.read(intake.QUARANTINED_CHANGES).select(
        "change_id", "outcome"
    )
    assert texts(quarantined_df) == [(2, "bad_measure")]


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, root, deliver):
    release = publish_batch(
        open_release(spark, root), lambda draft, df: None, spark.range(1), 4
    )
    with pytest.raises(RuntimeError, match="saved progress"):
        publish_batch(release, lambda draft, df: None, spark.range(1), 0)
    with pytest.raises(RuntimeError, match="saved progress .* is missing"):
        deliver(intake.gate_changes, change(1, "insert", 1))


def rewritten(before, after, table):
    """Return the labels of the partitions whose files differ between two releases."""
    changed_folders = (
        before.tables[table].folders.items() ^ after.tables[table].folders.items()
    )
    return {label for label, _ in changed_folders}


def test_batch_is_deduplicated_before_single_state_store(spark, tmp_path, root):
    input_dir = str(tmp_path / "inbox")
    create_dataframe(
        spark, [change(1, "insert", 1)] * 5000, LINE_CHANGES_SCHEMA
    ).coalesce(1).write.parquet(input_dir)
    query = intake.gate_changes(read_inbox(spark, input_dir), root)
    query.awaitTermination()
    (state_op,) = query.lastProgress.stateOperators
    assert (
        state_op.numRowsUpdated,
        state_op.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)


def test_late_line_rewrites_one_sessions_partition(deliver):
    purchases = [
        change(
            n,
            "insert",
            n,
            at=f"2025-07-{1 + n % 28:02d} 10:00",
            customer_id=f"C-{n % 9}",
        )
        for n in range(100)
    ]
    before = deliver(sessions.track_sessions, *purchases)
    late_change = change(100, "insert", 100, at="2025-07-02 10:10")
    after = deliver(sessions.track_sessions, late_change)
    assert len(rewritten(before, after, sessions.SESSIONS)) == 1
    assert len(after.parts(sessions.SESSIONS)) == 10
    assert after.read(sessions.SESSIONS).agg(count("*"), F.sum("lines")).first() == (
        100,
        101,
    )


def test_late_line_rewrites_only_affected_windows_and_category(deliver):
    sales = [
        change(
            n,
            "insert",
            n,
            at=f"2025-07-{1 + n // 2 * 5:02d} 10:00",
            category="AB"[n % 2],
        )
        for n in range(4)
    ]
    before = deliver(totals.track_top_products, *sales)
    after = deliver(totals.track_top_products, change(9, "insert", 9, category="A"))
    for table in (totals.WINDOW_REVENUE, totals.TOP_PRODUCTS):
        assert (len(rewritten(before, after, table)), len(after.parts(table))) == (
            7,
            24,
        )


def test_new_product_name_rewrites_one_bucket_and_keeps_initial_bucket_count(deliver):
    changes = [
        change(n, "insert", n, product_id=f"P-{n // 2}", product_name=f"name {n % 2}")
        for n in range(80)
    ]
    before = deliver(partial(totals.watch_product_names, buckets=6), *changes)
    after = deliver(
        partial(totals.watch_product_names, buckets=5), change(80, "update", 1)
    )
    for table in (totals.PRODUCT_NAMES, totals.PRODUCT_CONFLICTS):
        assert (len(rewritten(before, after, table)), len(after.parts(table))) == (1, 6)
    conflicts_df = after.read(totals.PRODUCT_CONFLICTS)
    assert texts(conflicts_df.filter("product_id = 'P-1'")) == [
        ("P-1", "name 0", 3, 2, 3)
    ]


def test_salted_join_spreads_corrections_for_one_line_across_tasks(deliver):
    def start_job(changes_df, root):
        pairs_df = intake.quick_corrections(changes_df, 1, salts=8).select(
            spark_partition_id()
        )
        return start_release_sink(
            pairs_df.toDF("task"), root, lambda draft, df: draft.append({"tasks": df})
        )

    updates = [change(n, "update", 1) for n in range(1, 201)]
    tasks_df = deliver(start_job, change(0, "insert", 1), *updates).read("tasks")
    assert tasks_df.agg(count("*"), count_distinct("task")).first() == (200, 2)


def test_insert_is_replicated_only_to_salt_buckets_with_corrections(
    spark, tmp_path, root
):
    input_dir = str(tmp_path / "inbox")
    changes = [*(change(n, "insert", n) for n in range(100)), change(100, "update", 7)]
    create_dataframe(spark, changes, LINE_CHANGES_SCHEMA).write.parquet(input_dir)
    query = intake.pair_quick_corrections(read_inbox(spark, input_dir), root)
    query.awaitTermination()
    join_ops = [
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    ]
    insert_rows, salt_day_rows, pair_rows = 100, 2, 2
    assert (
        sum(op.numRowsUpdated for op in join_ops)
        == insert_rows + salt_day_rows + pair_rows
    )


def test_edge_case_changes_are_paired_once_across_batches(deliver, tmp_path):
    next_day = "2025-07-02 09:00"
    batches = [
        [
            change(1, "update", 1),
            change(2, "insert", 2, sales=None),
            change(3, "insert", None),
        ],
        [change(4, "insert", 1), change(5, "update", None), change(6, "UPDATE", 2)] * 2,
        [
            change(n, "update", 1 + n % 2, at=next_day, sales=None)
            for n in range(10, 50)
        ],
        [
            change(1, "update", 1),
            change(7, "insert", 1, at=next_day),
            change(8, "delete", 1),
        ],
    ]
    for batch in batches:
        release = deliver(intake.pair_quick_corrections, *batch)
    tables_dir = write_tables(tmp_path, {"line_changes": sum(batches, [])})
    pairs_df = release.read(intake.QUICK_CORRECTIONS)
    assert_matches_sql(pairs_df, expected_sql()["stream_quick_corrections"], tables_dir)
    assert pairs_df.count() == 62


def test_state_store_disk_preallocation_is_disabled(spark, tmp_path, root):
    input_dir = str(tmp_path / "inbox")
    create_dataframe(
        spark, [change(1, "insert", 1)], LINE_CHANGES_SCHEMA
    ).write.parquet(input_dir)
    query = intake.gate_changes(read_inbox(spark, input_dir), root)
    query.awaitTermination()
    query_conf = query._jsq.streamingQuery().lastExecution().sparkSession().conf()
    assert (
        query_conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true")
        == "false"
    )


def test_stream_resumes_after_table_compaction(spark, deliver, root):
    deliver(intake.gate_changes, change(1, "insert", 1))
    uncompacted_release = deliver(intake.gate_changes, change(2, "insert", 2))
    assert compact(spark, root).number == uncompacted_release.number
    assert len(compact(spark, root, max_folders=1).parts(intake.ACCEPTED_CHANGES)) == 1
    release = deliver(
        intake.gate_changes, change(2, "insert", 2), change(3, "insert", 3)
    )
    accepted_rows = release.read(intake.ACCEPTED_CHANGES).collect()
    assert sorted(row.change_id for row in accepted_rows) == [1, 2, 3]


def test_net_revenue_applies_corrections_on_top_of_stored_extract(spark, deliver, root):
    def run_and_collect(*changes):
        revenue_df = deliver(lines.track_net_revenue, *changes).read(lines.NET_REVENUE)
        return sorted(texts(revenue_df.select("region", "lines", "revenue")))

    publish_lines(
        create_dataframe(spark, [line(10**6, region="South", sales="0.005")]), root
    )
    south_row = ("South", 1, "0.01")
    assert run_and_collect(change(2, "insert", 1), change(9, "delete", 2)) == [
        ("East", 1, "100.00"),
        south_row,
    ]
    region_update = change(3, "update", 1, region="West", sales=40)
    assert run_and_collect(region_update, change(1, "insert", 2)) == [
        south_row,
        ("West", 1, "40.00"),
    ]
    assert current_lines(open_release(spark, root)).count() == 2


def test_late_line_merges_sessions_across_week_boundary(deliver):
    def run_and_collect(*changes):
        sessions_df = deliver(sessions.track_sessions, *changes).read(sessions.SESSIONS)
        return sorted(
            texts(sessions_df.select("session_start", "session_end", "lines"))
        )

    earlier = "2025-06-01 09:00:00"
    sunday = "2025-07-06 23:40:00"
    monday = "2025-07-07 00:40:00"
    unmerged = run_and_collect(
        *(
            change(n, "insert", n, at=ts)
            for n, ts in enumerate([earlier, sunday, monday])
        )
    )
    assert unmerged == [(earlier, earlier, 1), (sunday, sunday, 1), (monday, monday, 1)]
    late_change = change(7, "insert", 7, at="2025-07-07 00:10:00")
    assert run_and_collect(late_change) == [(earlier, earlier, 1), (sunday, monday, 3)]


def test_late_data_adjusts_daily_revenue_long_after_close(deliver):
    on_time_change = change(
        1, "insert", 1, at="2025-07-01 08:00", sent="2025-07-02 23:59:59.999999"
    )
    deliver(
        totals.track_daily_revenue,
        on_time_change,
        change(2, "insert", 2, at="2027-01-01 08:00"),
    )
    late_change = change(
        3, "insert", 3, at="2025-07-01 23:00", sent="2025-07-03 00:00", sales=5
    )
    daily_df = deliver(totals.track_daily_revenue, late_change, on_time_change).read(
        totals.DAILY_REVENUE
    )
    assert min(texts(daily_df)) == ("2025-07-01", "East", 2, 1, "100.0000", "5.0000")


def test_correction_arriving_before_its_insert_is_paired(deliver):
    within_window = change(2, "delete", 1, at="2025-07-02 23:00:00", sales=70)
    outside_window = change(3, "update", 1, at="2025-07-02 23:00:00.000001")
    deliver(intake.pair_quick_corrections, within_window, outside_window)
    insert = change(1, "insert", 1, at="2025-07-01 23:00:00")
    pairs_df = deliver(intake.pair_quick_corrections, insert, within_window).read(
        intake.QUICK_CORRECTIONS
    )
    assert texts(pairs_df) == [(1, 2, 1, "delete", "-100.0000")]


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, root):
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    # The last record is intentionally malformed.
    (input_dir / "a [1].csv").write_bytes(build_export_bytes(*RECORDS, "cut,short"))
    query = intake.ingest_folder(spark, str(input_dir), root, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "b.csv").write_bytes(build_export_bytes())
        (input_dir / "b.csv").hardlink_to(tmp_path / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    release = open_release(spark, root)
    ledger_rows = sorted(texts(release.read(intake.FILE_LEDGER).drop("file_id")))
    assert ledger_rows == [("a [1].csv", 8, 1, "1500.0000"), ("b.csv", 0, 0, "0.0000")]
    assert release.read(intake.LANDED_LINES).count() == 8
    assert texts(release.read(intake.MALFORMED_LINES).drop("file_id")) == [
        (10, "cut,short")
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
