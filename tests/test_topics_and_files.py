"""Tests for export file readers, FolderTopic and the parts of KafkaTopic that need no broker."""

import gzip
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from fadeout.plans.ingest import ingest_topic_to_table, stream_bounded_intake
from fadeout.plans.ingest_sql import INGEST_TOPIC_TO_TABLE
from fadeout.session import settings, create_small_df
from fadeout.sources.dataset import Dataset
from fadeout.sources.files import read_events_json, read_lines
from fadeout.sources.topics import OFFSET_COLUMNS, FolderTopic, KafkaTopic, open_topic
from fadeout.streaming.queries import AVAILABLE_NOW, await_all, tap_stream
from tests.support import (
    assert_same_rows,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
)


def test_plain_and_gzipped_files_yield_same_rows(spark, tmp_path):
    # Synthetic data: a blank line, a truncated line, mixed line endings and no trailing newline.
    content = b'{"ts": 1}\r\n  \n{"ts": 2, "so\n{"ts":\r3}\n{"ts": 4, "song": "\xff"}\n{"ts": 1}'
    (tmp_path / "a.json").write_bytes(content)
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(content))
    events = read_events_json(spark, str(tmp_path))
    assert Counter(ts for (ts,) in collect_sorted_rows(events, "ts")) == {
        1: 4,
        3: 2,
        None: 4,
    }
    line_counts = read_lines(spark, str(tmp_path)).groupBy("file_name").count()
    assert collect_sorted_rows(line_counts) == [("a.json", 6), ("b.json.gz", 6)]


@pytest.mark.parametrize("streaming", [False, True])
def test_only_large_compressed_files_are_split_across_partitions(
    spark, workspace, tmp_path, streaming
):
    input_dir = tmp_path / "exports"
    output_dir = workspace.path("lines")
    input_dir.mkdir()
    for name, count in {"bulky.json.gz": 5_000, "small.json.gz": 3}.items():
        content = "".join(f'{{"ts": {ts}}}\n' for ts in range(count))
        (input_dir / name).write_bytes(gzip.compress(content.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        lines = read_lines(spark, str(input_dir), streaming)
    tagged_df = lines.withColumn("task", spark_partition_id())
    if streaming:
        await_all(
            tap_stream(
                tagged_df,
                workspace.checkpoint("tap"),
                AVAILABLE_NOW,
                "parquet",
                output_dir,
            )
        )
        tagged_df = spark.read.parquet(output_dir)

    file_stats = tagged_df.groupBy("file_name").agg(
        F.count("line"), count_distinct("task")
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(file_stats) == [
        ("bulky.json.gz", 5_000, parallelism),
        ("small.json.gz", 3, 1),
    ]


def test_publish_is_idempotent_and_offsets_increase(spark, workspace):
    topic = FolderTopic(spark, workspace.path("topic"))
    for payloads, batch_id in [
        ([b"a", b"b"], "x-1"),
        ([b"c"], None),
        ([b"a", b"b"], "x-1"),
    ]:
        topic.publish(make_messages_df(spark, payloads), batch_id)
    records = collect_sorted_rows(topic.read(), *OFFSET_COLUMNS, "value")
    assert [value for *_, value in records] == [b"a", b"b", b"c"]
    assert topic.end_offsets() == {0: records[-1][1] + 1}


def test_max_per_trigger_below_segment_size_is_rejected(spark, workspace):
    FolderTopic(spark, workspace.path("topic"), 10).publish(
        make_messages_df(spark, [b"a"] * 30)
    )
    with pytest.raises(ValueError, match="up to 10 messages"):
        open_topic(spark, workspace.path("topic")).stream(max_per_trigger=9)


@pytest.mark.parametrize(
    "dataset, given, cap", [("awkward_dir", 100, 100), ("sample_dir", None, None)]
)
def test_backlog_is_rate_limited_and_read_in_offset_order(
    spark, request, at_scale, dataset, given, cap
):
    data_dir = request.getfixturevalue(dataset)
    expected_offsets = collect_sorted_rows(
        Dataset(spark, data_dir).read("topic_messages"), *OFFSET_COLUMNS
    )
    ingested_rows = collect_sorted_rows(stream_bounded_intake(spark, data_dir, given))
    assert [row[:2] for row in ingested_rows] == expected_offsets

    batch_sizes = Counter(batch_id for *_, batch_id in ingested_rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= (cap or -(-len(expected_offsets) // 10))
    partition_batches = [
        (partition, batch_id) for partition, _, batch_id in ingested_rows
    ]
    assert partition_batches == sorted(partition_batches)


@pytest.mark.parametrize("files", [4, 40])
def test_micro_batch_count_scales_with_backlog_size(spark, workspace, tmp_path, files):
    input_dir = tmp_path / "exports"
    output_dir = workspace.path("lines")
    input_dir.mkdir()
    for i in range(files):
        (input_dir / f"{i}.json").write_text("{}\n")
    with settings(spark, {"spark.fadeout.maxBytesPerTrigger": "12"}):
        lines = read_lines(spark, str(input_dir), streaming=True)
    query = tap_stream(
        lines, workspace.checkpoint("tap"), AVAILABLE_NOW, "parquet", output_dir
    )
    await_all(query)
    assert query.lastProgress["batchId"] + 1 == files // 4
    assert spark.read.parquet(output_dir).count() == files


def test_archive_of_small_files_is_read_in_place(spark, workspace, awkward_dir):
    archive = Dataset(spark, awkward_dir).topic()
    topic = archive.fitted_to(1_000, workspace.path("spare"))
    assert (topic.folder, topic.segment_size) == (
        archive.folder,
        archive.read().count(),
    )


def test_archive_is_segmented_when_files_exceed_max_per_trigger(spark, awkward_dir):
    ingested_df = ingest_topic_to_table(spark, awkward_dir, max_per_trigger=100)
    assert_same_rows(ingested_df, run_sql(awkward_dir, INGEST_TOPIC_TO_TABLE))
    counts_by_batch = (
        spark.read.parquet(*ingested_df.inputFiles()).groupBy("delivery").count()
    )
    batch_sizes = [size for _, size in collect_sorted_rows(counts_by_batch)]
    assert len(batch_sizes) > 1 and max(batch_sizes) <= 100


def test_kafka_settings_map_to_reader_options(spark):
    # Placeholder broker addresses; no connection is made.
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/plays")
    options = topic.reader_options("earliest", 5000)
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("plays", "earliest")
    assert options["maxOffsetsPerTrigger"] == "5000"
    assert topic.reader_options("earliest", None)["maxOffsetsPerTrigger"] == "200"
    assert json.loads(topic.reader_options({0: 5}, None)["startingOffsets"]) == {
        "plays": {"0": 5}
    }

    ssl_topic = open_topic(
        spark, "kafka://one.example:9093/plays?kafka.security.protocol=SSL"
    )
    options = ssl_topic.reader_options("latest", None)
    assert (options["subscribe"], options["kafka.security.protocol"]) == (
        "plays",
        "SSL",
    )


def test_kafka_records_have_no_key_and_match_folder_topic_schema(spark, workspace):
    messages = make_messages_df(spark, [b"a"]).withColumn(
        "headers", expr("map('line_no', '7')")
    )
    (record,) = KafkaTopic.to_records(messages).toArrow().to_pylist()
    assert record == {"value": b"a", "headers": [{"key": "line_no", "value": b"7"}]}

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    received_df = KafkaTopic.from_records(create_small_df(spark, [], schema))
    assert (
        received_df.dtypes
        == FolderTopic(spark, workspace.path("topic")).stream().dtypes
    )
