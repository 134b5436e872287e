"""Format chat logs as training text and deduplicate cumulative snapshots, without UDFs.

A service that logs the full history with each request stores a conversation many times, one turn
longer each time. Every prefix of turns gets a rolling hash, and an anti-join drops the
conversations whose hash matches a proper prefix of another conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from fadeout.llm.corpus import sanitized_text
from fadeout.operators.joins import join_lookup
from fadeout.operators.ordering import running_totals

_PART_KEYS = ["conversation", "part"]
_PREFIX_KEYS = ["earlier_parts", "hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose messages the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each maximal conversation from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``, the
    code point ranges (end exclusive) of the trained role's messages and their closing delimiters.
    A conversation longer than ``turns_per_part`` turns continues in parts 1, 2 and so on, which
    bounds row size without truncation. Duplicate conversations appear once, under the smallest id.

    Turn numbers are used only for ordering: nulls sort last, and ties are broken by role, then
    text. Duplicate rows count once. A null role becomes ``unknown``, null text becomes empty, and
    a null ``conv_id`` is a valid id that sorts last. Text is never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    parts_df = _group_turns_into_parts(messages, turns_per_part)
    rendered = transform(
        "turns",
        lambda turn: concat(
            _render_header(turn, template), turn["text"], lit(template.after_text)
        ),
    )
    return parts_df.join(_maximal_parts(parts_df), _PART_KEYS).select(
        "conversation.conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join(rendered, "").alias("text"),
        _loss_spans(col("turns"), template).alias("trained_spans"),
    )


def _group_turns_into_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect messages into a sorted ``turns`` array per ``conversation`` and ``part``."""
    turns_df = messages.select(
        struct(isnull("conv_id").alias("unnamed"), "conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            coalesce("role", lit("unknown")).alias("role"),
            sanitized_text().alias("text"),
        ).alias("message"),
    )
    counts_df = turns_df.groupBy("conversation").agg(count("*").alias("rows"))
    long_conversations_df = counts_df.filter(col("rows") > turns_per_part)
    joined_df = join_lookup(
        turns_df, long_conversations_df, ["conversation"], rows_per_key="rows"
    )
    short_turns_df = joined_df.filter(isnull("rows")).select(
        "conversation", lit(0).alias("part"), "message"
    )

    long_turns_df = (
        joined_df.filter(isnotnull("rows")).select("conversation", "message").distinct()
    )
    numbered_df = running_totals(
        long_turns_df, ["conversation"], ["message"], {"turns": lit(1)}
    )
    part = floor((col("turns_so_far") - 1) / turns_per_part).cast("int")
    return (
        short_turns_df.union(numbered_df.select("conversation", part, "message"))
        .groupBy(*_PART_KEYS)
        .agg(sort_array(collect_set("message")).alias("turns"))
    )


def _rolling_hashes(turns: Column) -> Column:
    """Compute a SHA-256 hash per turn from the previous hash and the turn's role and text."""

    def append_hash(hashes: Column, turn: Column) -> Column:
        previous_hash = coalesce(try_element_at(hashes, lit(-1)), lit(""))
        hash_input = concat_ws(":", previous_hash, F.hex(turn["role"]), turn["text"])
        return array_append(hashes, sha2(hash_input, 256))

    return transform(
        aggregate(turns, array().cast("array<string>"), append_hash), unhex
    )


def _maximal_parts(parts_df: DataFrame) -> DataFrame:
    """Return part keys and copy counts for conversations that are not a proper prefix of another.

    A prefix is keyed by its rolling hash within its part and a 128-bit hash of the earlier parts.
    """
    hashes_df = parts_df.select(
        *_PART_KEYS, _rolling_hashes(col("turns")).alias("hashes")
    )
    part_window = Window.partitionBy("conversation").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    hash_halves = [
        bit_xor(xxhash64(lit(half), "part", "hash")).over(preceding_window).alias(half)
        for half in ("high", "low")
    ]
    part_hashes_df = hashes_df.select(
        *_PART_KEYS, element_at("hashes", -1).alias("hash")
    ).withColumns(
        {
            "earlier_parts": struct(*hash_halves),
            "is_last": isnull(lead("part").over(part_window)),
        }
    )

    prefix_hashes = F.slice("hashes", 1, size("hashes") - col("is_last").cast("int"))
    proper_prefixes_df = (
        hashes_df.join(part_hashes_df, _PART_KEYS)
        .select("earlier_parts", explode(prefix_hashes).alias("hash"))
        .distinct()
    )
    return (
        part_hashes_df.filter("is_last")
        .groupBy(*_PREFIX_KEYS)
        .agg(
            F.min("conversation").alias("conversation"),
            F.max("part").alias("last_part"),
            count("*").alias("n_copies"),
        )
        .join(proper_prefixes_df, _PREFIX_KEYS, "left_anti")
        .withColumn("part", explode(sequence(lit(0), "last_part")))
        .select(*_PART_KEYS, "n_copies")
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state["offset"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.after_text)
        appended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            state["spans"]
        )
        return struct(end.alias("offset"), spans.alias("spans"))

    state_type = "struct<offset:int, spans:array<struct<start:int, end:int>>>"
    return aggregate(turns, struct(lit(0), array()).cast(state_type), accumulate_spans)[
        "spans"
    ]
