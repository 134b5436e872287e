"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative size divided by the source's target. Ordering all documents by that time
keeps every prefix of the mix at the target proportions, and the mix is truncated at the budget.

Both cumulative sums are range-partitioned, so even a very large source is distributed across the
cluster. Only ids and sizes are sorted; text is shuffled only when the mix is written out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fadeout.llm.corpus import (
    KEY,
    WORD,
    join_selected_documents,
    document_key,
    materialize_and_release_shuffle,
    sanitized_text,
)
from fadeout.operators.joins import join_lookup
from fadeout.operators.ordering import with_global_row_number, running_totals


@dataclass(frozen=True)
class Mix:
    """A mix plan: candidate ``documents`` and a ``schedule`` of selected copies with sort keys."""

    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size``, source size, source ``target`` and words ``taken``."""
        copy_counts = self.schedule.groupBy(KEY).agg(count("*").alias("copies"))
        docs_with_counts = self.documents.join(copy_counts, KEY, "left").fillna(
            {"copies": 0}
        )
        words_taken = (col("copies") * col("size")).alias("taken")
        return docs_with_counts.select(
            f"{KEY}.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows of ``docs`` unchanged, repeated and ordered as scheduled."""
        sort_keys = self.schedule.select(KEY, "turn")
        selected_docs = join_selected_documents(
            docs, sort_keys, isnull("source"), col("source")
        )
        return selected_docs.orderBy("turn").select("document.*")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in weights])[(col("position") - 1) % len(weights)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, split by per-source ``weight``.

    Each target is capped at ``epochs`` times its source's size, and the excess is redistributed to
    the other sources by weight. Documents are never truncated: the mix stops before the first one
    that would exceed the budget. Ties in finish time are broken by the seeded shuffle order, so the
    result is deterministic for the same rows and ``seed``.

    Null text has size 0, and a null source is treated as its own source. Sources with no words or
    no positive weight are not sampled; multiple weights for a source are summed. Rows are
    deduplicated on id (including null) and text, keeping the minimum source. Other columns are
    ignored, and empty input produces an empty mix.
    """
    word_count = regexp_count(sanitized_text(), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize_and_release_shuffle(
        docs.select(document_key(), "source", word_count)
        .groupBy(KEY, "size")
        .agg(F.min("source").alias("source"))
    )
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_sources = join_lookup(source_stats, source_weights, ["source"]).withColumn(
        "weight", zeroifnull("weight").cast("double")
    )
    targets, word_budget = _allocate_budget(
        materialize_and_release_shuffle(weighted_sources), budget, epochs
    )
    documents = join_lookup(doc_sizes, targets, ["source"], rows_per_key="documents")

    epoch_copies = documents.filter("target > 0").select(
        KEY,
        "source",
        "size",
        "target",
        explode(lit(list(range(epochs)))).alias("epoch"),
    )
    sort_key = struct("epoch", xxhash64(lit(seed), "epoch", KEY).alias("draw"), KEY)
    source_totals = running_totals(
        epoch_copies.withColumn("place", sort_key).drop("epoch", KEY),
        ["source"],
        ["place"],
        {"size": col("size")},
    )
    finish_time = (col("size_so_far") / col("target")).alias("finish")
    with_finish_time = source_totals.select(
        struct(finish_time, "place").alias("turn"), "source", "size"
    )
    global_totals = running_totals(
        with_finish_time, [], ["turn"], {"size": col("size")}
    )
    schedule = global_totals.filter(col("size_so_far") <= word_budget).select(
        f"turn.place.{KEY}", "source", "size", "size_so_far", "turn"
    )
    return Mix(documents, schedule)


def _allocate_budget(
    sources: DataFrame, budget: float, epochs: int
) -> tuple[DataFrame, float]:
    """Return ``sources`` with a ``target`` column added, and the total budget in words.

    Uses water-filling: raise the words per unit of weight until no further source hits its cap.
    """
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * epochs
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight)))
            .first()
        )
        if (
            not uncapped_weight
            or (next_rate := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= rate
        ):
            return sources.withColumn("target", least(cap, weight * rate)), word_budget
        rate = next_rate
