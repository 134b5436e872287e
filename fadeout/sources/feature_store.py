"""An incrementally updated feature table whose update cost scales with the days affected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from fadeout.operators.events import clean_events, deduplicate
from fadeout.operators.features import (
    features_from_totals,
    merge_totals,
    summarise_session_days,
    user_totals,
)
from fadeout.operators.joins import join_lookup, join_user_columns
from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.session import materialize
from fadeout.sources.folders import SharedPath
from fadeout.sources.tables import AppendLog, MicroBatchId, KeyedTable
from fadeout.sources.workspace import Workspace

_HISTORY_BATCH = MicroBatchId("history", 0)
_USER_DAY_KEYS = ["userid", "day"]


class FeatureStore:
    """Maintains ``features``, which has one row per user with features and an ``events`` count.

    Features are derived from ``totals``, to which each micro-batch appends per-user deltas.
    Computing the deltas needs only the ``summaries`` of the affected user-days, which are
    partitioned by day and sorted by user. Late events are thus merged into their sessions.

    A batch is committed once its commit marker is written. Until then it can be retried;
    afterwards, replaying it writes nothing. After ``compact_after`` batches, totals are
    compacted to one row per user.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        pages: Sequence[str] = DEFAULT_FEATURE_PAGES,
        compact_after: int = 32,
    ):
        self.name = name
        self.features = KeyedTable(workspace.table(name), ["userid"])
        self.totals = AppendLog(workspace.table(f"{name}_totals"))
        self.summaries = workspace.table(f"{name}_session_days", "day")
        self.pages = pages
        self.compact_after = compact_after
        self._receipts = SharedPath(workspace.spark, workspace.path(f"receipts/{name}"))

    def start_from(self, history: DataFrame) -> "FeatureStore":
        """Bootstrap the feature table from historical events if it does not exist yet."""
        pages_repr = repr(list(self.pages))
        if not self.features.exists():
            summary = self._summarise(history)
            self.summaries.overwrite(
                _rebalance_by_day(_to_storage_schema(summary, _HISTORY_BATCH)),
                pages=pages_repr,
            )
            self.totals.deliveries.overwrite(
                _tag_as_history(user_totals(summary, self.pages))
            )
            self.features.overwrite(
                features_from_totals(self.totals.read(), self.pages)
            )
        elif self.summaries.note("pages") != pages_repr:
            raise ValueError(f"The feature store {self.name} was built for other pages")
        return self

    def update(self, events: DataFrame, batch_id: MicroBatchId) -> DataFrame:
        """Upsert features for users with valid ``events`` and return their current rows."""
        commit_marker = self._receipts / str(batch_id)
        if commit_marker.exists():
            users = deduplicate(clean_events(events), ["userid"])
            return self.features.read().join(users, "userid")
        started_batches = set(self.totals.deliveries.partition_values()) - {
            str(_HISTORY_BATCH)
        }
        is_uncommitted = col("delivery").isin(
            [b for b in started_batches if not (self._receipts / b).exists()]
        )
        if len(started_batches) >= self.compact_after:
            totals_log = self.totals.deliveries.read()
            compacted = _tag_as_history(
                merge_totals(totals_log.filter(~is_uncommitted).drop("delivery"))
            )
            self.totals.deliveries.overwrite(
                compacted.union(totals_log.filter(is_uncommitted))
            )

        # Write totals first, because their partitions record which batches have started.
        summary = self._summarise(events)
        self.totals.append(self._change(summary, is_uncommitted), batch_id)
        rows = _to_storage_schema(summary, batch_id)
        is_retry = str(batch_id) in started_batches
        self.summaries.append(
            _rebalance_by_day(self.summaries.undelivered(rows) if is_retry else rows)
        )

        is_current_batch = col("delivery") == str(batch_id)
        valid_totals = self.totals.deliveries.read().filter(
            is_current_batch | ~is_uncommitted
        )
        users = self.totals.read(batch_id).select("userid")
        totals = merge_totals(
            join_user_columns(valid_totals.drop("delivery"), users, "inner")
        )
        updated_features = self.features.upsert(
            features_from_totals(totals, self.pages)
        )
        commit_marker.write_text("")
        return updated_features

    def _summarise(self, events: DataFrame) -> DataFrame:
        return materialize(summarise_session_days(clean_events(events), self.pages))

    def _change(self, summary: DataFrame, is_uncommitted: Column) -> DataFrame:
        """Compute the affected user-days' delta: totals with ``summary`` minus totals without it."""
        days = [day for (day,) in deduplicate(summary, ["day"]).collect()]
        committed = (
            self.summaries.read_partitions(days)
            .filter(~is_uncommitted)
            .drop("delivery")
        )
        previous = join_lookup(
            committed, deduplicate(summary, _USER_DAY_KEYS), _USER_DAY_KEYS, "inner"
        )
        signed = previous.withColumn("sign", explode(lit([1, -1]))).unionByName(
            summary.withColumn("sign", lit(1)), allowMissingColumns=True
        )
        return merge_totals(user_totals(signed, self.pages, by=["sign"]), "sign")


def _to_storage_schema(summary: DataFrame, batch_id: MicroBatchId) -> DataFrame:
    # Song lengths are additive, so need not be stored; rounding would break deduplication on retry.
    return summary.drop("length_sum").withColumn("delivery", lit(str(batch_id)))


def _rebalance_by_day(summary: DataFrame) -> DataFrame:
    return summary.hint("rebalance", "day").sortWithinPartitions("day", "userid")


def _tag_as_history(totals: DataFrame) -> DataFrame:
    return totals.withColumn("delivery", lit(str(_HISTORY_BATCH)))
