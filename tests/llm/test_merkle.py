"""Tests for Merkle trees: root hashes check equality, and differing subtrees locate edits."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fadeout.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from fadeout.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def compute_merkle_root(text: str) -> str:
    def sha256_hex(content):
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        sections[-1] += sha256_hex("P" + paragraph)
        if not paragraph or sections[-1][-1] in "08":
            sections.append("")
    return sha256_hex(
        "D" + "".join(sha256_hex("S" + section) for section in sections if section)
    )


def compare(spark, pairs):
    pairs_df = create_small_df(
        spark,
        ({"old": old, "new": new} for old, new in pairs),
        "old string, new string",
    )
    diff_column = compare_trees(merkle_tree(col("old")), merkle_tree(col("new")))
    return [row[0] for row in pairs_df.select(diff_column).collect()]


def test_fingerprints_edge_cases_and_duplicates_without_python_udfs(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(5000, 1), "a\nb", "b\na", "a\nb\n"]
        ),
        (None, "one"),
    ]
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(corpus(spark, rows))
    )
    assert "Python" not in get_physical_plan(fingerprinted_df)
    roots = fingerprinted_df.select("text", "fingerprint").collect()
    assert [root for _, root in roots] == [
        compute_merkle_root(text or "") for text, _ in roots
    ]
    assert len(roots) == len(rows)
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})


def test_compare_trees_returns_expected_diffs(spark):
    pairs = [
        (None, ""),
        ("aa\nbbb\nc", "aa\nX\nc"),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("a", "a\na"),
    ]
    assert compare(spark, pairs) == [
        (True, 1.0, []),
        (False, 0.625, [(False, 1, 4), (True, 1, 2)]),
        (False, 1.0, []),
        (False, 0.0, [(False, 0, 2), (True, 0, 2)]),
        (False, pytest.approx(2 / 3), [(True, 1, 2)]),
    ]


def test_edits_match_paragraph_multiset_difference(spark):
    rng = random.Random(4)
    paragraphs = ["", *(f"line {number}" for number in range(25))]
    old_docs = [rng.choices(paragraphs, k=rng.randint(1, 60)) for _ in range(200)]
    new_docs = [
        old[: rng.randrange(60)] + ["new"] + old[rng.randrange(60) :]
        for old in old_docs
    ]
    diffs = compare(spark, zip(map("\n".join, old_docs), map("\n".join, new_docs)))
    for old, new, diff in zip(old_docs, new_docs, diffs):
        for added, doc, other_doc in ((False, old, new), (True, new, old)):
            actual = Counter(
                doc[edit.paragraph] for edit in diff.edits if edit.added == added
            )
            assert actual == Counter(doc) - Counter(other_doc)


def test_locates_single_edit_in_large_document(spark):
    old = "\n".join(map(str, range(100_000)))
    (diff,) = compare(spark, [(old, old.replace("\n70000\n", "\n70000\ninserted\n"))])
    assert diff.edits == [(True, 70_001, 9)]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(corpus(spark, [])).collect() == []
