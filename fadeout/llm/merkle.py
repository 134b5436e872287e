"""Fingerprint documents with Merkle trees over paragraphs and sections, without UDFs.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at an
empty paragraph or one whose hash has a boundary suffix (one in eight), so an edit does not affect
other sections. Equal roots mean equal texts; when roots differ, only the mismatched sections are
compared by paragraph to locate the edit.

Everything is computed per row, in O(n log n) for n paragraphs, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    least,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fadeout.llm.arrays import bind_once, split_array, total

_SECTION_BOUNDARY_SUFFIXES = ("0", "8")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each ``text``, and its root hash as ``fingerprint``.

    Null text is treated as empty (one empty paragraph), and long text is hashed in full. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    Existing ``tree`` and ``fingerprint`` columns are overwritten; other columns pass through.
    """
    with_tree_df = docs.withColumn("tree", merkle_tree(col("text")))
    return with_tree_df.withColumn("fingerprint", col("tree")["root"])


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of ``root``, ``size`` and ``sections``.

    Each section has a ``hash`` and ``paragraphs``. Each paragraph has a ``hash``, a zero-based
    ``number`` and a ``size``: its length in code points plus one for the terminator. Hashes are
    hex-encoded SHA-256, with the input prefixed by a letter identifying the tree level.
    """

    def build_paragraph(content: Column, index: Column) -> Column:
        return struct(
            _hash("P", content).alias("hash"),
            index.alias("number"),
            (length(content) + 1).alias("size"),
        )

    def is_section_end(paragraph: Column, _: Column) -> Column:
        return (paragraph["size"] == 1) | F.right(paragraph["hash"], lit(1)).isin(
            *_SECTION_BOUNDARY_SUFFIXES
        )

    def build_section(paragraphs: Column) -> Column:
        section_hash = _hash("S", array_join(paragraphs["hash"], ""))
        return struct(section_hash.alias("hash"), paragraphs.alias("paragraphs"))

    def build_document(sections: Column) -> Column:
        return struct(
            _hash("D", array_join(sections["hash"], "")).alias("root"),
            total(flatten(sections["paragraphs"])["size"]).alias("size"),
            sections.alias("sections"),
        )

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_paragraph)
    return bind_once(
        transform(split_array(leaves, is_section_end), build_section), build_document
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees into a struct of ``equal``, ``likeness`` and ``edits``, without their texts.

    Each edit is a paragraph found on only one side, with an ``added`` flag (false if removed), its
    ``paragraph`` index on that side, and its ``size``. If a paragraph occurs more often on one
    side, its last occurrences are the edits. Moved paragraphs are not edits. ``likeness`` is a
    similarity score from 0 to 1: the fraction of the combined text that is unchanged.
    """

    def compare(trees: Column) -> Column:
        is_equal = trees[0]["root"] == trees[1]["root"]
        sections = concat(
            _section_diff_nodes(trees[0], False), _section_diff_nodes(trees[1], True)
        )
        changed_sections = _unmatched_nodes(
            when(~is_equal, sections).otherwise(array())
        )
        changed_paragraphs = _unmatched_nodes(
            flatten(transform(changed_sections, _paragraph_diff_nodes))
        )

        def build_summary(edits: Column) -> Column:
            similarity = 1 - total(edits["size"]) / total(trees["size"])
            return struct(
                is_equal.alias("equal"),
                similarity.alias("likeness"),
                edits.alias("edits"),
            )

        return bind_once(
            sort_array(transform(changed_paragraphs, _to_edit)), build_summary
        )

    return bind_once(array(old, new), compare)


def _hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(level), content), 256)


def _diff_node(node: Column, added: Column, index: Column, content: Column) -> Column:
    return struct(
        node["hash"].alias("hash"),
        added.alias("added"),
        index.alias("number"),
        content.alias("content"),
    )


def _section_diff_nodes(tree: Column, added: bool) -> Column:
    return transform(
        tree["sections"],
        lambda node, i: _diff_node(node, lit(added), i, node["paragraphs"]),
    )


def _paragraph_diff_nodes(section: Column) -> Column:
    return transform(
        section["content"],
        lambda node: _diff_node(node, section["added"], node["number"], node["size"]),
    )


def _to_edit(node: Column) -> Column:
    return struct(
        node["added"].alias("added"),
        node["number"].alias("paragraph"),
        node["content"].alias("size"),
    )


def _unmatched_nodes(nodes: Column) -> Column:
    """Match old and new nodes one-to-one by hash and return the unmatched nodes."""

    def find_unmatched(run: Column) -> Column:
        def drop_matched(num_old: Column) -> Column:
            num_pairs = least(num_old, size(run) - num_old)
            return F.filter(
                run,
                lambda node, i: i - num_old * node["added"].cast("int") >= num_pairs,
            )

        return bind_once(size(F.filter(run, lambda node: ~node["added"])), drop_matched)

    runs = split_array(
        sort_array(nodes), lambda left, right: left["hash"] != right["hash"]
    )
    return flatten(transform(runs, find_unmatched))
