"""Language-agnostic quality signals for how closely a text resembles prose, each in [0, 1]."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fadeout.llm.batches import apply_in_batches, split_words, to_lists

# RE2 patterns for word categories, each measured as a fraction of a text's words. A word with a
# digit counts as numeric but not symbolic, since symbols are expected in prices and addresses.
WORD_KINDS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM'’-]*[.,;:?]?$",
    "shouted": r"\p{Lu}\p{Lu}",
    "only_marks": r"^[^\pL\pN]+$",
    "numeric": r"\pN",
    "symbolic": r"^\PN*[^\pL\pM\pN.,;:!?'’\"()-]\PN*$",
    "emphatic": r"[.!?][.!?]",
    "overlong": r"^.{25}",
}
SIGNALS = (*WORD_KINDS, "stuttered", "commonest_word", "repeated_triples")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_signals(text: Column) -> Column:
    """Compute the ``SIGNALS`` over the full text, as an array. All are 0 if it has no words."""
    return apply_in_batches(_compute_signals, text, "array<float>")


def _compute_signals(texts: pa.Array) -> pa.Array:
    vocabulary, word_ids, doc_indices = split_words(texts)

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    counts = []
    for pattern in WORD_KINDS.values():
        is_match = np.asarray(pc.match_substring_regex(vocabulary, pattern))
        counts.append(count_per_doc(doc_indices[is_match[word_ids]]))

    # Pack the document index into the high 32 bits and the word id into the low 32 bits.
    packed_keys = doc_indices << 32 | word_ids
    counts.append(count_per_doc(doc_indices[1:][packed_keys[1:] == packed_keys[:-1]]))
    unique_keys, frequencies = np.unique(packed_keys, return_counts=True)
    counts.append(np.zeros(len(texts), np.int64))
    np.maximum.at(counts[-1], unique_keys >> 32, frequencies - 1)
    counts.append(count_per_doc(_find_repeated_trigrams(word_ids, doc_indices)))

    word_counts = np.maximum(count_per_doc(doc_indices), 1)
    ratios = np.column_stack(counts) / word_counts[:, None]
    return to_lists(
        ratios.astype(np.float32).ravel(), np.arange(len(texts) + 1) * len(SIGNALS)
    )


def _find_repeated_trigrams(
    word_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the document index of each word trigram already seen in the same document."""
    same_doc = doc_indices[2:] == doc_indices[:-2]
    hashes = doc_indices[2:].astype(np.uint64)
    for shifted_ids in (word_ids[:-2], word_ids[1:-1], word_ids[2:]):
        hashes = hashes * _HASH_MULTIPLIER + shifted_ids.astype(np.uint64)
    hashes = hashes[same_doc]
    doc_indices = doc_indices[2:][same_doc]
    order = np.argsort(hashes)
    return doc_indices[order[1:][hashes[order[1:]] == hashes[order[:-1]]]]
