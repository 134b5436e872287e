"""Tests that tables handle retries, failed writes and lost catalog entries, and retain old files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from fadeout.session import settings, create_small_df
from fadeout.sources.tables import AppendLog, MicroBatchId, KeyedTable, VersionedTable
from tests.support import collect_sorted_rows


def pairs(spark, **values):
    return create_small_df(
        spark, ({"key": k, "n": n} for k, n in values.items()), "key string, n int"
    )


def test_overwrite_can_read_same_table_and_retains_old_files(spark, workspace):
    table = workspace.table("numbers")
    table.overwrite(spark.range(3))
    old_files = set(Path(workspace.folder).rglob("*.parquet"))
    table.overwrite(table.read().filter("id > 0"))
    assert collect_sorted_rows(spark.table(table.name)) == [(1,), (2,)]
    assert all(path.exists() for path in old_files)


def test_failed_overwrite_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.overwrite(spark.range(2))
    failing_expr = when(col("id") < 5, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(spark.range(9).select(failing_expr.alias("id")))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.overwrite(spark.range(1))) == [(0,)]


def test_read_restores_missing_catalog_entry(spark, workspace):
    table = workspace.table("pairs", "key")
    table.overwrite(pairs(spark, **{"007": 1}))
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(table.read(), "key", "n") == [("007", 1)]


def test_read_completes_interrupted_catalog_registration(spark, workspace, monkeypatch):
    def fail_partition_recovery(name: str) -> None:
        raise OSError("lost the connection")

    table = workspace.table("pairs", "key")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(spark.catalog, "recoverPartitions", fail_partition_recovery)
        table.overwrite(pairs(spark, a=1))
    assert collect_sorted_rows(table.read(), "key", "n") == [("a", 1)]


def test_overwrite_rejects_name_conflict_with_unrelated_table(spark, workspace):
    table = workspace.table("taken")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="already has a table"):
        table.overwrite(spark.range(5))
    assert spark.table(table.name).count() == 2


def test_reading_missing_table_raises_file_not_found(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("absent").read()


def test_paths_and_comments_support_spaces_and_quotes(spark, workspace):
    table_dir = workspace.path("Ann's 100% tables")
    table = VersionedTable(
        spark,
        f"{workspace.prefix}quoted",
        table_dir,
        ("key",),
        comment="Ann's \\ table",
    )
    table.create(pairs(spark).schema)
    table.append(pairs(spark, a=1))
    assert collect_sorted_rows(table.read(), "key", "n") == [("a", 1)]
    assert list(Path(table_dir).rglob("*.parquet"))
    assert spark.catalog.getTable(table.name).description == "Ann's \\ table"


def test_table_path_can_contain_words_redacted_by_spark(spark, workspace):
    table = workspace.table("hourly_tokens")
    for row_count in (1, 2):
        assert table.overwrite(spark.range(row_count)).count() == row_count


def test_retried_micro_batch_replaces_only_its_own_rows(spark, workspace):
    log = AppendLog(workspace.table("log"))
    log.create(pairs(spark).schema)
    for batch_id in [
        MicroBatchId("one", 0),
        MicroBatchId("two", 0),
        MicroBatchId("one", 0),
    ]:
        log.append(pairs(spark, a=1), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 1)]


def test_upsert_writes_only_changed_rows(spark, workspace):
    table = KeyedTable(workspace.table("keyed"), ["key"])
    table.overwrite(pairs(spark, a=1, b=1))
    assert collect_sorted_rows(table.upsert(pairs(spark, b=2, c=2))) == [
        ("b", 2),
        ("c", 2),
    ]
    table.upsert(pairs(spark, c=3))
    changes = collect_sorted_rows(table.read_changes())
    assert changes == [("a", 1, "kept"), ("b", 2, "updated"), ("c", 3, "inserted")]
    assert table.revisions.read().count() == 5


def test_compaction_preserves_current_rows(spark, workspace):
    table = KeyedTable(workspace.table("keyed"), ["key"], compact_after=2)
    table.overwrite(pairs(spark, a=0, b=0))
    for value in range(1, 6):
        table.upsert(pairs(spark, b=value))
        assert collect_sorted_rows(table.read()) == [("a", 0), ("b", value)]
        assert collect_sorted_rows(
            spark.table(f"{workspace.prefix}keyed_current")
        ) == collect_sorted_rows(table.read())
    assert table.revisions.read().count() == 3


def test_compaction_preserves_change_types(spark, workspace):
    table = KeyedTable(workspace.table("keyed"), ["key"], compact_after=1)
    table.overwrite(pairs(spark, a=0, b=0, c=0))
    for key in "bdced":
        table.upsert(pairs(spark, **{key: 1}))
    changes = [
        change
        for _, change in collect_sorted_rows(table.read_changes(), "key", "change")
    ]
    assert changes == ["kept", "updated", "updated", "inserted", "inserted"]


@pytest.mark.parametrize("partition_by", [(), ("key",), ("n",)])
def test_readers_never_see_empty_table_during_overwrite(
    spark, workspace, monkeypatch, partition_by
):
    table = workspace.table("pairs", *partition_by)
    reader = spark.newSession()
    row_counts = []
    null_row_df = create_small_df(spark, [{}], "key string, n int")
    original_sql = spark.sql
    table.overwrite(pairs(spark, **{"a/=": 1, "b": 2}).union(null_row_df))

    def sql_spy(statement: str):
        result = original_sql(statement)
        reader.catalog.refreshTable(table.name)
        row_counts.append(reader.table(table.name).count())
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    for df in (
        pairs(spark, **{"a/=": 1, "c": 3}).union(null_row_df),
        pairs(spark, d=4),
    ):
        assert collect_sorted_rows(
            table.overwrite(df), "key", "n"
        ) == collect_sorted_rows(df)
        assert all(
            table.location.removeprefix("file:") in f for f in table.read().inputFiles()
        )
    assert min(row_counts) > 0


def test_overwrite_can_change_schema(spark, workspace):
    table = workspace.table("changing")
    table.overwrite(spark.range(1))
    assert collect_sorted_rows(table.overwrite(pairs(spark, a=1))) == [("a", 1)]


def test_retention_deletes_only_versions_written_by_current_job(spark, workspace):
    workspace.table("numbers").overwrite(spark.range(1))
    table = workspace.table("numbers")
    with settings(spark, {"spark.fadeout.keepVersions": "2"}):
        for row_count in range(2, 6):
            assert table.overwrite(spark.range(row_count)).count() == row_count
    retained_versions = sorted(
        path.name for path in Path(table.folder).iterdir() if path.is_dir()
    )
    assert retained_versions == ["v000001", "v000004", "v000005"]
