"""Count tokens without materializing token ids, for BPE tokenizers in ``tokenizers`` JSON format.

BPE pieces never cross pre-token boundaries, so a document's token count is the frequency-weighted
sum of its pre-tokens' piece counts, and BPE runs only once per distinct pre-token in the corpus.

Frequencies are joined to piece counts in two ways. The most common pre-tokens, which would be hot
keys, are looked up in a broadcast table of bounded size. The rest go through a shuffle.
"""

import functools
import itertools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer

from fadeout.llm.batches import (
    ArrayMemo,
    apply_in_batches,
    split_texts,
    sizes_to_offsets,
)
from fadeout.llm.corpus import materialize_and_release_shuffle, sanitized_text
from fadeout.operators.joins import join_lookup

# The characters with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_PROBE_TEXT = "It's  2024,\n\n  naïve words\t(and more) ...\n end "

_MAX_COMMON_PRETOKEN_LENGTH = 40
_PIECE_COUNT_SCHEMA = pa.schema({"pretoken": pa.string(), "pieces": pa.int64()})


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    common_pretokens: int = 200_000,
    spotting_rows: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, plus ``n_bytes`` and ``n_tokens`` of the full ``text``, per input row.

    No BOS or EOS token is added; a special token appearing in the text counts as one token. Null
    text is treated as empty and counts as 0. Rows with null or duplicate ids are counted
    separately. Other columns are ignored, and empty input returns an empty result.

    At most ``common_pretokens`` short pre-tokens are broadcast, selected from a sample of about
    ``spotting_rows`` documents. The sample affects the join strategy but not the counts.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _get_pretokenizer(definition).check()
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(definition)

    sampled_docs = docs.select("text").sample(
        min(1.0, spotting_rows / max(docs.count(), 1)), seed=0
    )
    piece_lookup = _common_pretokens(sampled_docs, tokenizer, common_pretokens)
    # Row ids depend on the partitioning, so materialize them before using them as a join key.
    partial_counts = materialize_and_release_shuffle(
        docs.select(
            "doc_id",
            octet_length(sanitized_text()).cast("long").alias("n_bytes"),
            _partial_token_counts(tokenizer, sc.broadcast(piece_lookup)).alias("tally"),
        ).withColumn("row", monotonically_increasing_id())
    )

    frequencies = partial_counts.select(
        "row", explode("tally.open").alias("pretoken", "frequency")
    )
    vocabulary = (
        frequencies.groupBy("pretoken").count().withColumn("pieces", _pieces(tokenizer))
    )
    remaining_counts = (
        join_lookup(
            frequencies, vocabulary, ["pretoken"], "inner", rows_per_key="count"
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("joined"))
    )
    n_tokens = col("tally.settled") + zeroifnull("joined")
    return partial_counts.join(remaining_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _common_pretokens(docs: DataFrame, tokenizer: Broadcast, limit: int) -> pa.Table:
    """Return piece counts for the short pre-tokens with the highest document frequency."""
    empty_lookup = docs.sparkSession.sparkContext.broadcast(
        _PIECE_COUNT_SCHEMA.empty_table()
    )
    return (
        docs.select(_partial_token_counts(tokenizer, empty_lookup).alias("tally"))
        .select(explode(map_keys("tally.open")).alias("pretoken"))
        .filter(length("pretoken") <= _MAX_COMMON_PRETOKEN_LENGTH)
        .groupBy("pretoken")
        .count()
        .orderBy(desc("count"), "pretoken")
        .limit(limit)
        .select("pretoken", _pieces(tokenizer).alias("pieces"))
        .toArrow()
        .combine_chunks()
    )


def _partial_token_counts(tokenizer: Broadcast, piece_lookup: Broadcast) -> Column:
    """Count the tokens in each text that can be resolved without a shuffle.

    ``settled`` counts special tokens and the pieces of pre-tokens found in ``piece_lookup``.
    ``open`` maps each unmatched pre-token to its frequency.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        special_counts, pretokens, doc_indices = _get_pretokenizer(
            tokenizer.value
        ).split(texts)
        vocabulary = pretokens.dictionary
        lookup = piece_lookup.value
        # Pack the document index into the high 32 bits and the pre-token id into the low 32 bits.
        packed_keys, frequencies = np.unique(
            doc_indices << 32 | pretokens.indices.to_numpy(), return_counts=True
        )
        doc_indices, pretoken_ids = np.divmod(packed_keys, 1 << 32)
        piece_counts = (
            lookup["pieces"]
            .take(pc.index_in(vocabulary, lookup["pretoken"]))
            .take(pretoken_ids)
        )
        matched_counts = np.bincount(
            doc_indices, frequencies * piece_counts.fill_null(0).to_numpy(), len(texts)
        )

        is_unmatched = piece_counts.is_null().to_numpy()
        unmatched = pa.MapArray.from_arrays(
            np.searchsorted(
                doc_indices[is_unmatched], np.arange(len(texts) + 1)
            ).astype(np.int32),
            vocabulary.take(pretoken_ids[is_unmatched]),
            frequencies[is_unmatched].astype(np.int32),
        )
        columns = [special_counts + matched_counts.astype(np.int64), unmatched]
        return pa.StructArray.from_arrays(columns, ["settled", "open"])

    return apply_in_batches(
        count_batch, sanitized_text(), "settled long, open map<string, int>"
    )


def _pieces(tokenizer: Broadcast) -> Column:
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        tokenize = _get_pretokenizer(tokenizer.value).model.tokenize
        return pa.array(
            [len(tokenize(pretoken)) for pretoken in pretokens.to_pylist()], pa.int64()
        )

    return apply_in_batches(count_pieces, col("pretoken"), "long")


class _CachedPreTokenizer:
    """Wraps a tokenizer's normalizer and pre-tokenizer, caching the result for each word."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self._normaliser = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = list(tokenizer.get_added_tokens_decoder().values())
        longest_first = sorted(
            (token.content for token in self._added), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._fragments = ArrayMemo(self._pretokens, pa.list_(pa.string()))

    def check(self) -> None:
        """Raise if the tokenizer needs context beyond a word and its leading whitespace."""
        for token in self._added:
            is_normalized = token.normalized and self._normaliser is not None
            if is_normalized or token.lstrip or token.rstrip or token.single_word:
                raise ValueError(
                    f"The added token {token.content} must match literally"
                )
        has_pretokenizer = self._pre_tokenizer is not None
        if not has_pretokenizer or self.split(pa.array([_PROBE_TEXT]))[
            1
        ].to_pylist() != self._pretokens(_PROBE_TEXT):
            raise ValueError("The pre-tokenizer must split ahead of white space")

    def split(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        """Return special token counts per text, all pre-tokens in order, and their text indices."""
        segments = list(map(self._special.split, texts.to_pylist()))
        segment_offsets = sizes_to_offsets(list(map(len, segments)))
        fragments, fragment_offsets = split_texts(
            [*itertools.chain(*segments)], _is_word_end
        )
        fragment_pretokens = self._fragments(fragments.dictionary)
        encoded = fragment_pretokens.flatten().dictionary_encode()
        pretoken_ids = pa.ListArray.from_arrays(
            fragment_pretokens.offsets, encoded.indices
        )
        ordered_ids = pretoken_ids.take(fragments.indices)
        pretoken_counts = np.diff(
            ordered_ids.offsets.to_numpy()[fragment_offsets[segment_offsets]]
        )
        return (
            np.diff(segment_offsets) - 1,
            pa.DictionaryArray.from_arrays(ordered_ids.values, encoded.dictionary),
            np.repeat(np.arange(len(texts)), pretoken_counts),
        )

    def _pretokens(self, fragment: str) -> list[str]:
        if self._normaliser is not None:
            fragment = self._normaliser.normalize_str(fragment)
        return [
            pretoken for pretoken, _ in self._pre_tokenizer.pre_tokenize_str(fragment)
        ]


def _is_word_end(points: np.ndarray) -> np.ndarray:
    is_whitespace = np.isin(points, _WHITESPACE_CODE_POINTS)
    return ~is_whitespace[:-1] & is_whitespace[1:]


@functools.lru_cache(maxsize=1)
def _get_pretokenizer(definition: str) -> _CachedPreTokenizer:
    return _CachedPreTokenizer(definition)
