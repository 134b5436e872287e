"""Tests for event table appends, merges, scans and repairs."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from fadeout.jobs.reporting import run_report_job
from fadeout.operators.events import filter_to_arrival_days, to_storage_layout
from fadeout.schema import STORED_COLUMNS
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable, scan_events
from fadeout.sources.tables import MicroBatchId
from tests.support import (
    DAY,
    at,
    make_event,
    make_events_df,
    get_physical_plan,
    collect_sorted_rows,
)

MONDAY = at("2024-12-30")
TUESDAY = at("2024-12-31")


@pytest.fixture
def table(workspace) -> EventTable:
    return EventTable(workspace.table("events"))


def misfiled(spark, *events):
    return make_events_df(spark, events).withColumn("part_date", lit("20251230"))


def count_files_per_date(table: EventTable) -> Counter:
    return Counter(
        re.search("part_date=([^/]*)", path)[1] for path in table.scan().inputFiles()
    )


def test_create_registers_table_metadata_in_catalog(spark, table):
    table_name = table.create().table.name
    partition_columns = [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]
    assert partition_columns == ["part_date"]
    assert spark.catalog.getTable(table_name).description
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())[
            "fadeout.day_boundary"
        ]
        == "UTC"
    )
    assert tuple(table.scan().columns) == STORED_COLUMNS


def test_existing_rows_are_preserved_unless_reset(spark, table):
    table.create().append(make_events_df(spark, [make_event()]))
    assert table.create().start_from(misfiled(spark)).scan().count() == 1
    assert table.create(reset=True).scan().count() == 0


def test_append_is_idempotent_and_partitions_late_events_by_event_date(spark, table):
    first_df = make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=MONDAY)])
    second_df = make_events_df(
        spark, [make_event(ts=TUESDAY), make_event(ts=MONDAY + 1), make_event(ts=None)]
    )
    table.create().append(first_df, MicroBatchId("app", 0))
    table.append_batches(
        second_df.select(*second_df.columns[::-1], lit(1).alias("batch_id")), "app"
    )
    table.append(second_df, MicroBatchId("app", 1))
    assert collect_sorted_rows(table.scan(), "ts", "part_date") == [
        (MONDAY, "20241230"),
        (MONDAY, "20241230"),
        (MONDAY + 1, "20241230"),
        (TUESDAY, "20241231"),
        (None, None),
    ]


def test_scan_prunes_partitions_and_discovers_externally_written_files(spark, table):
    table.create().append(
        make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=MONDAY - DAY)])
    )
    date_range = ("20241230", "20241231")
    assert table.scan(date_range).count() == 1
    in_range_df = to_storage_layout(
        make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=TUESDAY)])
    )
    out_of_range_df = to_storage_layout(
        make_events_df(spark, [make_event(ts=TUESDAY + DAY)])
    )
    in_range_df.union(out_of_range_df).write.mode("append").partitionBy(
        "part_date"
    ).parquet(table.table.location)

    scanned_df = scan_events(spark, table, date_range)
    assert collect_sorted_rows(scanned_df, "ts") == [(MONDAY,), (MONDAY,), (TUESDAY,)]
    assert re.search(
        r"PartitionFilters: \[.*part_date.* >= 20241230", get_physical_plan(scanned_df)
    )
    assert scan_events(spark, table.table.name, date_range).count() == 3
    assert scan_events(spark, table.table.location, date_range).count() == 3
    assert (table.scan().count(), scan_events(spark, table).count()) == (4, 5)


def test_many_micro_batches_create_one_partition_per_date(spark, table):
    batch_df = make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=TUESDAY)])
    table.create()
    for batch_id in range(50):
        table.append(batch_df, MicroBatchId("app", batch_id), may_be_retry=False)
    table.append(batch_df, MicroBatchId("app", 49))
    assert spark.sql(f"SHOW PARTITIONS {table.table.name}").count() == 2
    assert table.scan().count() == 100


def test_retry_completes_partially_written_batch(spark, table):
    batch = [
        make_event(ts=MONDAY),
        make_event(ts=MONDAY),
        make_event(ts=TUESDAY),
        make_event(ts=None),
    ]
    table.create().append(make_events_df(spark, batch[1::2]), MicroBatchId("app", 0))
    table.append(make_events_df(spark, batch), MicroBatchId("app", 0))
    assert collect_sorted_rows(table.scan(), "ts") == [
        (MONDAY,),
        (MONDAY,),
        (TUESDAY,),
        (None,),
    ]


@pytest.mark.parametrize(
    "left_under", ["", "_temporary/0/task_202412300000_0001_m_000000"]
)
def test_retry_after_writer_crash_does_not_duplicate_rows(spark, table, left_under):
    batch_df = make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=None)])
    # Simulate files not registered in the catalog, or committed task output from an uncommitted job.
    orphaned_df = to_storage_layout(batch_df).withColumn("delivery", lit("app.0"))
    orphan_dir = f"{table.create().table.location}/{left_under}"
    orphaned_df.write.mode("append").partitionBy("part_date").parquet(orphan_dir)
    table.append(batch_df, MicroBatchId("app", 0))
    assert collect_sorted_rows(table.scan(), "ts") == [(MONDAY,), (None,)]


@pytest.mark.parametrize("days", [1, 150])
def test_scan_around_reads_only_incoming_dates_and_misdated_partitions(
    spark, table, days
):
    table.start_from(misfiled(spark, make_event(ts=MONDAY)))
    table.append(
        make_events_df(
            spark,
            [make_event(ts=MONDAY), make_event(ts=MONDAY - DAY), make_event(ts=None)],
        )
    )
    incoming_df = make_events_df(
        spark, [make_event(ts=MONDAY + day * DAY) for day in range(days)]
    )
    scanned_df = table.scan_around(incoming_df)
    assert re.search(
        r"PartitionFilters: \[[^]]*part_date", get_physical_plan(scanned_df)
    )
    assert collect_sorted_rows(scanned_df, "part_date") == [
        ("20241230",),
        ("20251230",),
    ]


def test_merge_and_report_skip_unaffected_partitions(spark, workspace, table):
    table.start_from(misfiled(spark, make_event(ts=MONDAY))).append(
        make_events_df(spark, [make_event(ts=0)])
    )
    run_report_job(table, workspace.table("report"))
    # Corrupt the unaffected partition so that any attempt to read it fails.
    (unaffected_file,) = Path(table.table.folder).glob("*/part_date=19700101/*.parquet")
    unaffected_file.write_text("unreadable")

    batches_df = make_events_df(
        spark, [make_event(ts=MONDAY), make_event(ts=MONDAY + 1)]
    )
    inserted_df = table.merge(batches_df.withColumn("batch_id", lit(0)))
    report_df = run_report_job(table, workspace.table("report"), inserted_df)
    assert [
        event_count
        for _, event_count in collect_sorted_rows(report_df, "date", "events")
    ] == [1, 2]


def test_reconcile_fixes_mismatches_without_rewriting_matching_partitions(spark, table):
    intact = make_event(ts=MONDAY - DAY)
    duplicated = make_event(ts=MONDAY)
    missing = make_event(ts=TUESDAY)
    table.start_from(misfiled(spark, missing))
    table.append(
        make_events_df(
            spark,
            [intact, intact, duplicated, duplicated, duplicated, make_event(ts=None)],
        )
    )
    intact_files = {path for path in table.scan().inputFiles() if "20241229" in path}
    expected_df = make_events_df(
        spark, [intact, intact, duplicated, duplicated, *[missing] * 10_001]
    )

    assert collect_sorted_rows(table.reconcile(expected_df)) == [
        ("20241229", 2, 0, 0, 2),
        ("20241230", 3, 0, 1, 2),
        ("20241231", 0, 10_001, 0, 10_001),
        ("20251230", 1, 0, 1, 0),
        (None, 1, 0, 1, 0),
    ]
    files = set(table.scan().inputFiles())
    assert set(
        collect_sorted_rows(table.reconcile(expected_df), "restored", "removed")
    ) == {(0, 0)}
    assert intact_files < files == set(table.scan().inputFiles())


def test_merge_deduplicates_against_misdated_partitions_and_is_idempotent(spark, table):
    existing_event = make_event(ts=MONDAY)
    new_event = make_event(ts=MONDAY, artist="")
    table.start_from(misfiled(spark, existing_event, existing_event))
    batches_df = make_events_df(
        spark, [existing_event, new_event, new_event]
    ).withColumn("batch_id", lit(4))
    assert collect_sorted_rows(table.merge(batches_df), "artist", "part_date") == [
        ("", "20241230")
    ]
    assert table.merge(batches_df).count() == 0
    assert table.scan().count() == 3


def test_merge_distinguishes_events_with_nulls_in_different_columns(spark, table):
    table.start_from(misfiled(spark, make_event(artist="x")))
    batches_df = make_events_df(spark, [make_event(song="x")]).withColumn(
        "batch_id", lit(1)
    )
    assert table.merge(batches_df).count() == 1


@pytest.mark.parametrize("days", [3, 150])
def test_filter_to_arrival_days_with_predicate_and_join_strategies(spark, days):
    timestamps = [None, -(2**63), 2**63 - 1, *(2 * day * DAY for day in range(days))]
    incoming_df = make_events_df(spark, [make_event(ts=ts) for ts in timestamps])
    boundary_df = make_events_df(
        spark, [make_event(ts=ts) for ts in (-1, DAY - 1, DAY)]
    )
    filtered_df = filter_to_arrival_days(incoming_df.union(boundary_df), incoming_df)
    assert Counter(ts for (ts,) in collect_sorted_rows(filtered_df, "ts")) == Counter(
        [*timestamps, DAY - 1]
    )


def test_consecutive_day_ranges_exclude_adjacent_days(spark):
    events_df = make_events_df(
        spark, [make_event(ts=day * DAY - 1) for day in range(-2, 8)]
    )
    incoming_df = make_events_df(
        spark, [make_event(ts=day * DAY) for day in (-1, 0, 1, 3, 4)]
    )
    actual = collect_sorted_rows(filter_to_arrival_days(events_df, incoming_df), "ts")
    assert actual == [(day * DAY - 1,) for day in (0, 1, 2, 4, 5)]


def test_repair_moves_rows_compacts_files_and_keeps_retries_idempotent(spark, table):
    table.start_from(misfiled(spark, make_event(ts=MONDAY), make_event(ts=None)))
    for batch_id, ts in enumerate([MONDAY, MONDAY, MONDAY, TUESDAY], start=8):
        table.append(
            make_events_df(spark, [make_event(ts=ts)]), MicroBatchId("app", batch_id)
        )

    assert collect_sorted_rows(table.repair()) == [
        ("20241230", 3, 4, 1, 0),
        ("20241231", 1, 1, 0, 0),
        ("20251230", 2, 0, 0, 2),
        (None, 0, 1, 1, 0),
    ]
    assert count_files_per_date(table) == {
        "20241230": 1,
        "20241231": 1,
        "__HIVE_DEFAULT_PARTITION__": 1,
    }
    table.append(
        make_events_df(spark, [make_event(ts=TUESDAY)]), MicroBatchId("app", 11)
    )
    assert table.scan().count() == 6
    assert set(collect_sorted_rows(table.repair(), "moved_in", "moved_out")) == {(0, 0)}


def test_repair_splits_partition_exceeding_target_file_size(spark, table, sample_dir):
    single_day_df = (
        Dataset(spark, sample_dir).read("activity_log").withColumn("ts", lit(MONDAY))
    )
    table.create()
    for _ in range(4):
        table.append(single_day_df)
    table.repair(file_bytes=2**20)
    assert count_files_per_date(table)["20241230"] > 1
    table.repair()
    assert count_files_per_date(table) == {"20241230": 1}


def test_report_overwrites_only_partitions_with_new_events(spark, workspace):
    existing_df = make_events_df(spark, [make_event(ts=MONDAY), make_event(ts=TUESDAY)])
    late_df = make_events_df(
        spark, [make_event(ts=MONDAY + 1), make_event(ts=TUESDAY, userid="")]
    )
    target = workspace.table("report")
    files_before = set(run_report_job(existing_df, target).inputFiles())
    report_df = run_report_job(existing_df.union(late_df), target, arrivals=late_df)

    daily_rows = collect_sorted_rows(report_df, "date", "events", "active_users")
    assert [row[1:] for row in daily_rows] == [(2, 1), (1, 1)]
    (unaffected_file,) = files_before & set(report_df.inputFiles())
    assert "date=2024-12-31" in unaffected_file
