"""Tests that the feature store applies each batch exactly once across retries, crashes and compaction."""

from pathlib import Path

import pytest

from fadeout.operators.features import user_features
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.tables import MicroBatchId
from tests.support import (
    DAY,
    assert_same_rows,
    make_event,
    make_events_df,
    collect_sorted_rows,
)

PAGES = ["Home"]
HISTORY = [make_event(userid="old", ts=0), make_event(userid="quiet", ts=0)]


@pytest.fixture
def store(spark, workspace) -> FeatureStore:
    feature_store = FeatureStore(workspace, "features", PAGES, compact_after=2)
    return feature_store.start_from(make_events_df(spark, HISTORY))


def test_reinitialisation_preserves_history_and_rejects_different_pages(
    spark, workspace, store
):
    new_history_df = make_events_df(spark, [make_event(userid="new")])
    assert collect_sorted_rows(
        store.start_from(new_history_df).features.read(), "userid"
    ) == [("old",), ("quiet",)]
    with pytest.raises(ValueError, match="other pages"):
        FeatureStore(workspace, store.name, ["Help"]).start_from(new_history_df)


def test_replayed_batch_writes_no_files(spark, workspace, store):
    batch_df = make_events_df(
        spark, [make_event(userid=user, ts=5) for user in ("old", "new", "")]
    )
    updated_rows = collect_sorted_rows(store.update(batch_df, MicroBatchId("app", 0)))
    files_before = set(Path(workspace.folder).rglob("*"))

    assert (
        collect_sorted_rows(store.update(batch_df, MicroBatchId("app", 0)))
        == updated_rows
    )
    assert set(Path(workspace.folder).rglob("*")) == files_before
    counts = collect_sorted_rows(store.features.read(), "userid", "events")
    assert counts == [("new", 1), ("old", 2), ("quiet", 1)]


def test_failed_batch_can_be_retried_after_compaction(spark, store, monkeypatch):
    new_events = [
        make_event(userid="old", ts=batch_id * DAY // 2 + 1) for batch_id in range(3)
    ]

    def process_batch(batch_id: int) -> None:
        store.update(
            make_events_df(spark, [new_events[batch_id]]), MicroBatchId("app", batch_id)
        )

    def failing_upsert(rows) -> None:
        raise OSError("lost the connection")

    process_batch(0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.features, "upsert", failing_upsert)
        process_batch(1)
    process_batch(2)
    process_batch(1)
    process_batch(0)

    expected_df = user_features(make_events_df(spark, HISTORY + new_events), PAGES)
    assert_same_rows(store.features.read().drop("events"), expected_df)
    assert sorted(store.totals.deliveries.partition_values()) == ["app.1", "history.0"]


def test_update_skips_unaffected_partitions(spark, workspace):
    history = [
        make_event(ts=day * DAY + offset, length=1.5)
        for day in range(3)
        for offset in (0, 4000)
    ]
    late_events = [
        make_event(ts=DAY + 9000, length=4.0),
        make_event(ts=DAY + 1, sessionid=2),
        make_event(ts=None),
    ]
    store = FeatureStore(workspace, "features", PAGES).start_from(
        make_events_df(spark, history)
    )
    # Corrupt the unaffected partitions so that any attempt to read them fails.
    unaffected_files = list(Path(store.summaries.folder).glob("*/day=[02]/*.parquet"))
    assert [file.write_text("unreadable") for file in unaffected_files]

    for batch_id in (0, 0, 1):
        restarted_store = FeatureStore(workspace, "features", PAGES)
        restarted_store.update(
            make_events_df(spark, late_events), MicroBatchId("app", batch_id)
        )
    expected_df = user_features(
        make_events_df(spark, history + late_events + late_events), PAGES
    )
    assert_same_rows(store.features.read().drop("events"), expected_df)
