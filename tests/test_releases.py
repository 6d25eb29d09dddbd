"""Test read isolation and file cleanup for releases and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from salesmart.session import run_concurrently
from salesmart.sources import scratch
from salesmart.sources.releases import compact, open_release, publish_tables
from tests.support import table, texts


def create_bucket_name_df(spark, *rows):
    return table(spark, "bucket int, name string", rows)


def test_draft_is_invisible_until_published(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        open_release(spark, root).read("left")
    publish_tables(
        {
            "left": create_bucket_name_df(spark, (1, "old")),
            "right": create_bucket_name_df(spark, (1, "old")),
        },
        root,
    )
    draft = open_release(spark, root).draft()
    draft.replace({"left": create_bucket_name_df(spark, (1, "new"))})
    draft.append(
        {"right": create_bucket_name_df(spark, (2, "more")).select("name", "bucket")}
    )
    assert texts(open_release(spark, root).read("left")) == [(1, "old")]

    draft.publish()
    first = open_release(spark, root, 1)
    second = open_release(spark, root)
    assert texts(second.read("left")) == [(1, "new")]
    assert sorted(texts(second.read("right"))) == [(1, "old"), (2, "more")]
    assert texts(second.added_since(first, "right")) == [(2, "more")]
    assert texts(first.read("left")) == [(1, "old")]
    assert second.unused_folders() == [
        f"{root}/left/{write_id}" for write_id in first.parts("left")
    ]


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    stale_draft = open_release(spark, str(tmp_path)).draft()
    stale_draft.replace({"names": create_bucket_name_df(spark, (1, "slower"))})
    publish_tables(
        {"names": create_bucket_name_df(spark, (1, "faster"))}, str(tmp_path)
    )
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert texts(open_release(spark, str(tmp_path)).read("names")) == [(1, "faster")]


def test_only_listed_partitions_are_replaced(spark, tmp_path):
    draft = open_release(spark, str(tmp_path)).draft()
    bucket = col("bucket")
    draft.replace_parts(
        "names",
        create_bucket_name_df(spark, (1, "kept"), (2, "old"), (3, "emptied")),
        bucket,
    )
    original_files = draft.read("names", {"1"}).inputFiles()
    draft.replace_parts(
        "names", create_bucket_name_df(spark, (2, "new")), bucket, {"2", "3"}
    )
    assert sorted(texts(draft.read("names"))) == [(1, "kept"), (2, "new")]
    assert draft.read("names", {"1"}).inputFiles() == original_files
    with pytest.raises(ValueError, match="outside"):
        draft.replace_parts(
            "names", create_bucket_name_df(spark, (1, "stray")), bucket, {"2"}
        )
    assert draft.publish() == compact(spark, str(tmp_path), max_folders=1)


def test_unused_folders_lists_replaced_partitions_of_partially_referenced_write(
    spark, tmp_path
):
    df = create_bucket_name_df(spark, *((i, "name") for i in range(10)))
    bucket = col("bucket")
    draft = open_release(spark, str(tmp_path)).draft()
    draft.replace_parts("names", df, bucket)
    old_folders = draft.tables["names"].folders
    replaced = set("123456789")
    draft.replace_parts("names", df.filter(bucket > 0), bucket, replaced)
    assert draft.publish().unused_folders() == sorted(
        f"{tmp_path}/{old_folders[n]}" for n in replaced
    )


def test_views_expose_appended_partitioned_and_empty_tables(spark, tmp_path):
    draft = open_release(spark, f"{tmp_path}/a b").draft()
    df = create_bucket_name_df(spark, (1, "a"), (2, "b"))
    draft.create("nothing", df.schema)
    draft.replace_parts("parted", df, col("bucket"))
    draft.replace_parts("parted", df.filter("bucket = 2"), col("bucket"), {"2"})
    for bucket in (1, 2):
        draft.append({"appended": df.filter(col("bucket") == bucket)})
    draft.publish().create_views("viewed")
    for name, expected in {
        "nothing": [],
        "parted": texts(df),
        "appended": texts(df),
    }.items():
        assert spark.table(f"viewed.{name}").dtypes == df.dtypes
        assert sorted(texts(spark.table(f"viewed.{name}"))) == expected


def test_upsert_matches_null_keys(spark, tmp_path):
    draft = open_release(spark, str(tmp_path)).draft()
    schema = "bucket int, name string, n int"
    for rows in ([(1, None, 1), (1, "a", 1), (2, "b", 1)], [(1, None, 5)]):
        counts_df = table(spark, schema, rows)
        updated_partitions = draft.upsert(
            "counts", counts_df, ["bucket", "name"], col("bucket")
        )
    assert updated_partitions == {"1"}
    assert set(texts(draft.read("counts"))) == {(1, None, 5), (1, "a", 1), (2, "b", 1)}


def test_temporary_tables_use_shared_folder_and_are_cleaned_up_on_error(spark):
    def write_scratch_table():
        df = scratch.materialize(spark.range(1))
        return Path(urlparse(df.inputFiles()[0]).path).parent

    shared_dir = Path(urlparse(scratch.shared_folder(spark)).path)
    unscoped_dir = write_scratch_table()
    with pytest.raises(KeyError), scratch.temporary_tables():
        folders = [
            write_scratch_table(),
            *run_concurrently(spark, [write_scratch_table]),
        ]
        assert all(
            folder.exists() and shared_dir in folder.parents for folder in folders
        )
        raise KeyError
    assert unscoped_dir.exists() and not any(folder.exists() for folder in folders)


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result_until_freed(
    spark,
):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0]

    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    result_df = scratch.materialize_with_cleanup(build)
    assert result_df.count() == 3 and not exists_on_disk(intermediate_dfs[0])
    scratch.free_materialized(result_df)
    assert not exists_on_disk(result_df)


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)
