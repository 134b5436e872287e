"""Tests that fair queueing meets each source's target, both overall and in every output prefix."""

import itertools
import random
from collections import Counter

import pytest

from fadeout.llm.mixing import plan_mix
from fadeout.llm.queries import source_mix, plan_standard_mix
from fadeout.session import create_small_df
from tests.llm.support import corpus, with_conflicting_columns, split_words
from tests.support import collect_sorted_rows

MAX_DOC_LENGTH = 9


def make_weights_df(spark, source_weights):
    rows = ({"source": source, "weight": weight} for source, weight in source_weights)
    return create_small_df(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = ["hot"] * 4 + ["a", "B", None]
    rows = [
        (doc_id, "w " * rng.randint(1, MAX_DOC_LENGTH), rng.choice(sources))
        for doc_id in range(1500)
    ]
    return with_conflicting_columns(corpus(spark, rows))


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 5, 2, 1, 5 split 1,500 words. B is capped in pass one, the null source in pass two.
    sizes = {"B": 10, "a": 290, "é": 400, None: 300}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    report = plan_standard_mix(corpus(spark, rows)).report()
    assert dict(collect_sorted_rows(report, "source", "target")) == {
        "B": 20,
        "a": 580,
        "é": 300,
        None: 600,
    }


def test_every_prefix_preserves_source_proportions(docs, at_scale):
    mix = plan_standard_mix(docs)
    report = mix.report().collect()
    mixed_df = mix.apply(docs)
    targets = {row.source: row.target for row in report}
    budget = 1.5 * sum(row.size for row in report)
    assert (
        sum(targets.values()) == pytest.approx(budget)
        and mixed_df.columns == docs.columns
    )

    word_counts, copy_counts = Counter(), Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(split_words(row.text))
        copy_counts[row.doc_id] += 1
        for source, target in targets.items():
            assert (
                abs(word_counts[source] - word_counts.total() * target / budget)
                <= 3 * MAX_DOC_LENGTH
            )
    assert budget - MAX_DOC_LENGTH < word_counts.total() <= budget
    assert all(row.taken == copy_counts[row.doc_id] * row.size for row in report)
    for source in targets:
        epochs = {row.copies for row in report if row.source == source}
        assert epochs <= {0, 1} or epochs <= {1, 2}


def test_sampling_depends_on_seed_not_partitioning(spark, docs):
    weights = make_weights_df(spark, [("hot", 1.0), ("a", 1.0)])
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(plan_mix(df, weights, budget=0.2, seed=seed).report())
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_cases_long_texts_and_duplicates(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "w " * 300_000, None),
    ]
    rows += [(2, None, "silent"), (3, "", "silent"), (4, "d", "unweighted")]
    weights = make_weights_df(
        spark, [("x", 1.0), ("x", 1.0), (None, 1.0), ("silent", 1.0), ("y", None)]
    )
    docs = corpus(spark, rows)
    mix = plan_mix(docs, weights, budget=10)
    assert collect_sorted_rows(mix.report(), "doc_id", "size", "target", "taken") == [
        (1, 1, 6.0, 2),
        (1, 2, 6.0, 4),
        (2, 0, 0.0, 0),
        (3, 0, 0.0, 0),
        (4, 1, 0.0, 0),
        (None, 300_000, 600_000.0, 600_000),
    ]
    assert collect_sorted_rows(mix.apply(docs), "doc_id") == [(1,)] * 4 + [(None,)] * 2


def test_empty_input_returns_no_rows(spark):
    assert plan_standard_mix(corpus(spark, [])).report().collect() == []


def test_source_mix_is_within_one_document_of_each_target(spark, sample_dir):
    report = source_mix(spark, sample_dir).orderBy("source").collect()
    max_doc_size = max(row.size for row in report)
    for (_, target), rows in itertools.groupby(
        report, lambda row: (row.source, row.target)
    ):
        assert abs(sum(row.taken for row in rows) - target) <= max_doc_size
