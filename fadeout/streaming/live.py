"""Tables updated from the event stream: running aggregates, features, scores and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from fadeout.ml.models import load_model, model_pages, score
from fadeout.operators.events import clean_events, filter_events
from fadeout.operators.joins import join_user_history, join_user_columns
from fadeout.schema import CHURN_PAGE, EVENT_COLUMNS
from fadeout.session import cached, settings
from fadeout.sources.feature_store import FeatureStore
from fadeout.sources.tables import AppendLog, MicroBatchId, KeyedTable
from fadeout.streaming.queries import for_each_micro_batch, start

ALERT_FEATURES = (
    "last_level",
    "registered_days",
    "avg_daily_rolladvert",
    "avg_daily_thumbsdown",
)

# State is never expired, so it is kept on disk and only its changes are checkpointed.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_aggregate(
    aggregate: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregation after each micro-batch."""
    table.create(aggregate.schema)
    writer = aggregate.writeStream.outputMode("update")
    with settings(aggregate.sparkSession, _ROCKSDB_STATE_STORE_SETTINGS):
        return start(
            writer.foreachBatch(lambda batch, _: table.upsert(batch)),
            checkpoint,
            trigger,
        )


def upsert_user_features(
    events: DataFrame, store: FeatureStore, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert feature rows for the users in each micro-batch."""
    return for_each_micro_batch(events, store.update, checkpoint, trigger)


def keep_scores(
    events: DataFrame,
    store: FeatureStore,
    model_folder: str,
    scores: KeyedTable,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Like ``upsert_user_features``, but also rescore the updated users with the saved model."""
    model = load_model(events.sparkSession, model_folder)
    if not set(model_pages(model)) <= set(store.pages):
        raise ValueError(
            f"The feature store must count the model's pages: {model_pages(model)}"
        )

    def score_users(features: DataFrame) -> DataFrame:
        return score(model, features, keep=["userid", "events", "label"])

    def rescore_batch(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        scores.upsert(score_users(store.update(batch, micro_batch_id)))

    scores.create(score_users(store.features.read().limit(0)).schema)
    return for_each_micro_batch(events, rescore_batch, checkpoint, trigger)


def raise_cancellation_alerts(
    events: DataFrame,
    features: DataFrame,
    alerts: AppendLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append an alert for each cancellation, enriched with the user's ``features``.

    Columns outside the event schema, such as the message offset, are passed through to the alert.
    """
    passthrough_columns = [name for name in events.columns if name not in EVENT_COLUMNS]
    history = features.select("userid", *ALERT_FEATURES)
    cancellations = filter_events(clean_events(events), page=CHURN_PAGE).select(
        *passthrough_columns, "userid", "ts"
    )

    def with_history(batch: DataFrame) -> DataFrame:
        # Few users cancel per batch, so filter the feature table to those users before the join.
        users = batch.select("userid").distinct()
        return join_user_history(batch, join_user_columns(history, users, "inner"))

    def append_alerts(batch: DataFrame, micro_batch_id: MicroBatchId) -> None:
        with cached(batch):
            alerts.append(with_history(batch), micro_batch_id)

    has_history_field = StructField("has_history", BooleanType())
    alerts.create(
        StructType(
            [*cancellations.schema, has_history_field, *history.drop("userid").schema]
        )
    )
    return for_each_micro_batch(cancellations, append_alerts, checkpoint, trigger)
