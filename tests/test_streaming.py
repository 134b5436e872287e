"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import functools
import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fadeout.ml.models import save_model, score, train_model
from fadeout.ml.splits import Split
from fadeout.operators import activity
from fadeout.operators.events import clean_events, to_storage_layout
from fadeout.operators.features import user_features
from fadeout.operators.labels import user_status
from fadeout.operators.messages import validate_messages, parse_messages
from fadeout.plans.ingest import stream_tap_payloads
from fadeout.plans.ingest_sql import STREAM_TAP_PAYLOADS
from fadeout.schema import EVENT_COLUMNS, STORED_SCHEMA
from fadeout.sources.dataset import Dataset
from fadeout.sources.event_table import EventTable
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.files import read_events_json, read_lines
from fadeout.sources.tables import AppendLog, KeyedTable
from fadeout.sources.topics import OFFSET_COLUMNS, FolderTopic
from fadeout.streaming import ingest, live
from fadeout.streaming.queries import (
    AVAILABLE_NOW,
    TAP_SINKS,
    await_all,
    fan_out,
    start,
    tap_stream,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CHURN_PAGE,
    as_json,
    assert_same_rows,
    at,
    make_event,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def topic(spark, workspace) -> FolderTopic:
    return FolderTopic(spark, workspace.path("topic"), segment_size=200)


@pytest.fixture
def table(workspace) -> EventTable:
    return EventTable(workspace.table("events"))


@pytest.fixture
def run_roughly(spark, workspace, topic):
    """Run a job on edge-case messages in two halves, then replay its last micro-batch."""
    payloads = [
        record["value"] for record in generate_edge_case_tables()["topic_messages"]
    ]
    checkpoint = workspace.checkpoint("job")

    def run(start_job) -> None:
        for half in (payloads[::2], payloads[1::2]):
            topic.publish(make_messages_df(spark, half))
            await_all(start_job(checkpoint=checkpoint, trigger=AVAILABLE_NOW))
        # Simulate a crash between writing a micro-batch and committing it to the checkpoint.
        (commits_dir,) = Path(checkpoint).rglob("commits")
        for name in ("1", ".1.crc"):
            (commits_dir / name).unlink()
        replay = start_job(checkpoint=checkpoint, trigger=AVAILABLE_NOW)
        await_all(replay)
        assert (
            replay.lastProgress["batchId"] == 1
            and replay.lastProgress["numInputRows"] > 0
        )

    return run


def test_ingest_stores_each_message_exactly_once(run_roughly, topic, table):
    run_roughly(functools.partial(ingest.run_ingest, topic, table))
    assert_same_rows(table.scan(), to_storage_layout(parse_messages(topic.read())))


def test_ingest_resumes_from_uncommitted_micro_batch(spark, workspace, table):
    topic = FolderTopic(spark, workspace.path("topic"), segment_size=2)
    topic.publish(make_messages_df(spark, [make_event(ts=ts) for ts in range(6)]))
    batch_progress = []

    def fail_once(batch_id: int) -> None:
        batch_progress.append((batch_id, spark.table(table.table.name).count()))
        if len(batch_progress) == 2:
            raise OSError("lost the connection")

    def run() -> None:
        job_args = (topic, table, workspace.checkpoint("ingest"), AVAILABLE_NOW)
        await_all(
            ingest.run_ingest(*job_args, max_per_trigger=2, after_batch=fail_once)
        )

    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run()
    run()
    run()
    assert batch_progress == [(0, 2), (1, 4), (1, 4), (2, 6)]
    assert collect_sorted_rows(table.scan(), "ts") == [(ts,) for ts in range(6)]


def test_latest_offset_is_pinned_on_first_start_until_reset(
    spark, workspace, topic, table
):
    def run(**options) -> list[tuple]:
        job_args = (topic, table, workspace.checkpoint("ingest"), AVAILABLE_NOW)
        await_all(ingest.run_ingest(*job_args, **options))
        return collect_sorted_rows(table.scan(), "ts")

    topic.publish(make_messages_df(spark, [make_event(ts=1)]))
    assert run(start_at="latest") == []
    topic.publish(make_messages_df(spark, [make_event(ts=2)]))
    assert run(start_at="latest") == [(2,)]

    existing_files = [
        path for path in Path(workspace.folder).rglob("*") if path.is_file()
    ]
    assert run(reset=True) == run() == [(1,), (2,)]
    assert all(path.exists() for path in existing_files)


def test_new_checkpoint_does_not_overwrite_existing_batches(spark, workspace, table):
    for name, ts in [("first", 1), ("second", 2)]:
        topic = FolderTopic(spark, workspace.path(name))
        topic.publish(make_messages_df(spark, [make_event(ts=ts)]))
        await_all(
            ingest.run_ingest(topic, table, workspace.checkpoint(name), AVAILABLE_NOW)
        )
    assert collect_sorted_rows(table.scan(), "ts") == [(1,), (2,)]


def test_interrupted_reset_is_detected_and_fixed_by_another_reset(
    spark, workspace, topic, table
):
    job_args = (topic, table, workspace.checkpoint("ingest"), AVAILABLE_NOW)
    topic.publish(make_messages_df(spark, [make_event(ts=1)]))
    await_all(ingest.run_ingest(*job_args))
    # Simulate an interrupted reset: empty the table but leave the checkpoint.
    table.create(reset=True)
    with pytest.raises(ValueError, match="was emptied"):
        ingest.run_ingest(*job_args)
    await_all(ingest.run_ingest(*job_args, reset=True))
    assert table.scan().count() == 1


def test_second_checkpoint_for_same_topic_is_rejected(spark, workspace, topic, table):
    def run(name: str, reset: bool = False) -> int:
        checkpoint = workspace.checkpoint(name)
        await_all(
            ingest.run_ingest(topic, table, checkpoint, AVAILABLE_NOW, reset=reset)
        )
        return table.scan().count()

    topic.publish(make_messages_df(spark, [make_event(ts=1)]))
    run("first")
    table.repair()
    with pytest.raises(ValueError, match="another checkpoint"):
        run("second")
    assert run("first") == run("second", reset=True) == 1


def test_fan_out_isolates_sink_failures(spark, workspace, table):
    def start_failing_sink(stream, checkpoint, trigger):
        return start(
            stream.writeStream.foreachBatch(lambda *_: 1 / 0), checkpoint, trigger
        )

    topic = FolderTopic(spark, workspace.path("topic"), segment_size=1)
    topic.publish(make_messages_df(spark, [make_event(ts=ts) for ts in range(4)]))
    sinks = {
        "failing": start_failing_sink,
        "table": functools.partial(ingest.ingest_stream, table=table),
    }
    events = parse_messages(topic.stream(max_per_trigger=1))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all(
            *fan_out(
                events, sinks, workspace.checkpoint("both"), AVAILABLE_NOW
            ).values()
        )
    assert table.scan().count() == 4


def test_console_sink_prints_all_messages_untruncated(spark, workspace, topic, capsys):
    songs = [f"{i}\n" * 500 for i in range(100)]
    topic.publish(make_messages_df(spark, [make_event(song=song) for song in songs]))
    events = parse_messages(topic.stream())
    await_all(tap_stream(events, workspace.checkpoint("tap"), AVAILABLE_NOW))
    assert [
        json.loads(line)["song"] for line in capsys.readouterr().out.splitlines()
    ] == songs


@pytest.mark.parametrize("sink", TAP_SINKS[1:])
def test_tap_file_sinks_are_lossless(spark, awkward_dir, sink):
    expected = run_sql(awkward_dir, STREAM_TAP_PAYLOADS)
    assert_same_rows(stream_tap_payloads(spark, awkward_dir, sink), expected)


def test_lossy_sink_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="sink must be"):
        stream_tap_payloads(spark, awkward_dir, "csv")


def test_fan_out_sinks_stop_and_resume_independently(spark, workspace, topic, table):
    tap_dir = workspace.path("tap")
    sinks = {
        "table": functools.partial(ingest.ingest_stream, table=table),
        "tap": functools.partial(tap_stream, sink="json", path=tap_dir),
    }
    events = parse_messages(topic.stream())
    checkpoint = workspace.checkpoint("fan_out")
    queries = fan_out(events, sinks, checkpoint, "100 milliseconds")
    try:
        queries["tap"].stop()
        topic.publish(make_messages_df(spark, [make_event(song="x" * 50_000)]))
        queries["table"].processAllAvailable()
    finally:
        queries["table"].stop()
    assert table.scan().count() == 1

    await_all(*fan_out(events, sinks, checkpoint, AVAILABLE_NOW).values())
    assert_same_rows(
        spark.read.json(tap_dir, events.schema), table.scan().drop("part_date")
    )


def test_ingest_deduplicates_across_restarts(run_roughly, topic, table):
    events = parse_messages(topic.stream())
    run_roughly(functools.partial(ingest.ingest_deduplicated, events, table))
    expected = clean_events(parse_messages(topic.read())).distinct()
    assert_same_rows(table.scan().drop("part_date"), expected)


def test_every_message_is_accepted_or_quarantined(run_roughly, workspace, topic, table):
    quarantine = AppendLog(workspace.table("quarantine"))
    run_roughly(
        functools.partial(ingest.ingest_validated, topic.stream(), table, quarantine)
    )
    validated_df = validate_messages(topic.read())
    invalid_df = validated_df.filter("reason IS NOT NULL").select(
        *quarantine.read().columns
    )
    assert_same_rows(quarantine.read(), invalid_df)
    assert_same_rows(
        table.scan(), to_storage_layout(validated_df.filter("reason IS NULL"))
    )


@pytest.mark.parametrize(
    "aggregate, keys",
    [
        (user_status, ["userid"]),
        (activity.session_summaries, ["userid", "sessionid"]),
        (activity.hourly_page_counts, ["hour_start", "page"]),
        (activity.approx_daily_users, ["date"]),
    ],
)
def test_streaming_aggregates_match_batch(
    run_roughly, workspace, topic, aggregate, keys
):
    aggregate_table = KeyedTable(workspace.table("live"), keys, compact_after=2)
    stream = aggregate(clean_events(parse_messages(topic.stream())))
    run_roughly(functools.partial(live.keep_aggregate, stream, aggregate_table))
    assert_same_rows(
        aggregate_table.read(), aggregate(clean_events(parse_messages(topic.read())))
    )


def test_streaming_features_and_scores_match_batch(
    spark, run_roughly, workspace, topic, awkward_dir
):
    pages = ["Home", "NextSong"]
    model_dir = workspace.path("model")
    history = Dataset(spark, awkward_dir).clean_log().select(*EVENT_COLUMNS)
    model = train_model(Split.of(user_features(history, pages), pages))
    save_model(spark, model, model_dir)
    store = FeatureStore(workspace, "features", pages).start_from(history)
    scores = KeyedTable(workspace.table("scores"), ["userid"])

    stream = parse_messages(topic.stream())
    run_roughly(functools.partial(live.keep_scores, stream, store, model_dir, scores))

    new_events = clean_events(parse_messages(topic.read()))
    features = user_features(history.union(new_events), pages)
    assert_same_rows(store.features.read().drop("events"), features)
    expected_scores = score(
        model, features.join(new_events, "userid", "left_semi"), ["userid", "label"]
    )
    assert_same_rows(scores.read().drop("events"), expected_scores)


def test_each_cancellation_raises_one_alert(
    spark, run_roughly, workspace, topic, awkward_dir
):
    features = user_features(
        Dataset(spark, awkward_dir).clean_log().filter("userid = '208'")
    )
    history = workspace.table("features").overwrite(features)
    alerts = AppendLog(workspace.table("alerts"))
    stream = parse_messages(topic.stream(), OFFSET_COLUMNS)
    run_roughly(
        functools.partial(live.raise_cancellation_alerts, stream, history, alerts)
    )

    cancellations = clean_events(parse_messages(topic.read(), OFFSET_COLUMNS)).filter(
        f"page = '{CHURN_PAGE}'"
    )
    cancellation_rows = collect_sorted_rows(cancellations, "msg_offset", "userid")
    expected = [(offset, user == "208") for offset, user in cancellation_rows]
    assert (
        collect_sorted_rows(alerts.read(), "msg_offset", "has_history")
        == expected
        != []
    )


def test_file_stream_processes_each_file_once(spark, workspace, topic, tmp_path):
    input_dir = tmp_path / "exports"
    output_dir = workspace.path("events")
    rejects = AppendLog(workspace.table("rejects"))
    input_dir.mkdir()
    # Synthetic data: the second file has a late event and a truncated line.
    lines_by_file = {
        "a.json": [as_json(make_event(ts=at("2024-11-02")))] * 2,
        "b.json": [as_json(make_event(ts=at("2024-11-01"))), '{"ts": 1', ""],
    }
    for name, lines in lines_by_file.items():
        (input_dir / name).write_text("\n".join(lines) + "\n")
        events = read_events_json(
            spark, str(input_dir), streaming=True, max_files_per_trigger=1
        )
        raw_lines = read_lines(spark, str(input_dir), streaming=True)
        await_all(
            ingest.ingest_to_folder(
                events, output_dir, workspace.checkpoint("a"), AVAILABLE_NOW
            ),
            ingest.publish_lines(
                raw_lines, topic, rejects, workspace.checkpoint("b"), AVAILABLE_NOW
            ),
        )

    counts_by_date = (
        spark.read.schema(STORED_SCHEMA)
        .parquet(output_dir)
        .groupBy("part_date")
        .count()
    )
    assert collect_sorted_rows(counts_by_date) == [
        ("20241101", 1),
        ("20241102", 2),
        (None, 1),
    ]
    assert collect_sorted_rows(topic.read(), "headers.file_name") == [
        ("a.json",),
        ("a.json",),
        ("b.json",),
    ]
    assert collect_sorted_rows(rejects.read()) == [
        ("b.json", ""),
        ("b.json", '{"ts": 1'),
    ]


def test_multi_task_micro_batch_writes_one_file_per_small_date_partition(
    spark, workspace, topic
):
    for _ in range(4):
        topic.publish(
            make_messages_df(
                spark, [make_event(ts=at("2024-11-01")), make_event(ts=None)]
            )
        )
    events = parse_messages(topic.stream())
    output_dir = workspace.path("events")
    await_all(
        ingest.ingest_to_folder(
            events, output_dir, workspace.checkpoint("a"), AVAILABLE_NOW
        )
    )
    assert len(spark.read.parquet(output_dir).inputFiles()) == 2
