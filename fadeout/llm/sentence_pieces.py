"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text. Each prefix of a word therefore has exactly one possible last piece: the
Aho-Corasick match ending there that is compatible with the preceding piece. Token ids are recovered
by backtracking through this table. Encoding is linear in the text length and requires no shuffle.

Text is split into words between any two characters that are never adjacent within a piece. This
splits at spaces and also within scripts that have none, which keeps words short. The table is
computed once per distinct word.

The ``sentencepiece`` library loads the model and normalises text; segmentation is done here.
"""

import functools
import itertools
import math
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from fadeout.llm.batches import (
    ArrayMemo,
    apply_in_batches,
    code_points,
    split_texts,
    to_lists,
)
from fadeout.llm.corpus import sanitized_text

_SPACE = "▁"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_NO_MERGE_SCORE = -math.inf
_PAIR_BITS = 20


def encode_texts(
    docs: DataFrame, model_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, followed by the EOS id.

    With ``round_trip``, also add ``decoded``, the text decoded from those ids. Null or empty text
    encodes to just the EOS id, and long text is never truncated. Rows are encoded independently, so
    duplicates are preserved and empty input produces empty output. Other columns pass through;
    existing columns with the same name as an added column are overwritten.
    """
    serialized = _validate_model(Path(model_file).read_bytes())

    def encode(texts: pa.Array) -> pa.Array:
        return _model(serialized).encode(texts)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _model(serialized).decode(ids)], ["ids", "decoded"]
        )

    if not round_trip:
        return docs.withColumn(
            "ids", apply_in_batches(encode, sanitized_text(), "array<int>")
        )
    result_struct = apply_in_batches(
        encode_and_decode, sanitized_text(), "ids array<int>, decoded string"
    )
    return docs.withColumn("ids", result_struct).withColumns(
        {"decoded": col("ids")["decoded"], "ids": col("ids")["ids"]}
    )


def decode_ids(rows: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ``ids`` array.

    A null or empty array decodes to an empty string. Control ids produce no text, and null elements
    are skipped. Out-of-vocabulary ids decode as the unknown piece, and invalid bytes as U+FFFD.
    """
    serialized = _validate_model(Path(model_file).read_bytes())
    ids = coalesce(array_compact("ids"), array())
    decoded = apply_in_batches(
        lambda batch: _model(serialized).decode(batch), ids, "string"
    )
    return rows.withColumn("decoded", decoded)


class _PieceModel:
    """Lookup tables for a SentencePiece model, built once per Python worker."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        self._scores = {}
        self._piece_ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._scores[piece] = processor.get_score(piece_id)
                self._piece_ids[piece] = (piece_id,)
                surfaces.append(piece.replace(_SPACE, " ").encode())
        self._surfaces = np.array(surfaces, object)
        self._silent = np.array([not surface for surface in surfaces])
        self._adds_space = processor.normalize("a").startswith(_SPACE)

        self._histories = {piece: self._merge_history(piece) for piece in self._scores}
        self._automaton = ahocorasick.Automaton()
        for piece, history in self._histories.items():
            if history and len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = functools.lru_cache(1 << 17)(self._stay_apart)
        self._words = ArrayMemo(self._encode_word, pa.list_(pa.int32()))
        char_pairs = "".join(
            a + b for piece in self._scores for a, b in itertools.pairwise(piece)
        )
        self._in_a_piece = np.zeros(1 << _PAIR_BITS, bool)
        self._in_a_piece[_hash_char_pairs(code_points(char_pairs))[::2]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = list(map(self.library.normalize, texts.to_pylist()))
        words, word_offsets = split_texts(
            normalised,
            lambda codepoints: ~self._in_a_piece[_hash_char_pairs(codepoints)],
        )
        encoded_words = self._words(words.dictionary).take(words.indices)
        token_offsets = encoded_words.offsets.to_numpy()[word_offsets]
        ids = np.insert(
            encoded_words.values.to_numpy(), token_offsets[1:], self.library.eos_id()
        )
        return to_lists(ids, token_offsets + np.arange(len(token_offsets)))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [self._decode_one(ids.values.to_numpy()) for ids in id_lists], pa.string()
        )

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge score) per BPE step on ``piece`` alone.

        Returns None if merging cannot produce the piece, so it never appears in an encoding.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                return None
            history.append((symbols[0], symbols[-1], best_score))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*history, (piece, piece, _NO_MERGE_SCORE)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether both pieces form with no merge across their boundary.

        Ties go to the leftmost merge.
        """
        left_history = self._histories.get(left) or self._merge_history(left)
        right_history = self._histories[right]
        i = j = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> list[int]:
        # last_piece[i] is the final piece in the encoding of word[: i + 1], defaulting to word[i].
        last_piece = list(word)
        resolved_end = -1
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            if end > resolved_end:
                prev_end = end - len(piece)
                if prev_end < 0 or is_compatible(last_piece[prev_end], piece):
                    last_piece[end], resolved_end = piece, end
        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            piece = last_piece[end]
            reversed_ids += self._piece_ids.get(piece) or reversed(self._unknown(piece))
            end -= len(piece)
        return reversed_ids[::-1]

    def _unknown(self, character: str) -> list[int]:
        if not self._byte_ids:
            raise ValueError("The model needs byte fallback")
        return [self._byte_ids[byte] for byte in character.encode()]

    def _decode_one(self, ids: np.ndarray) -> str:
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.library.unk_id()
        )
        is_control = self._silent[ids]
        # Split at control ids so that bytes on either side are not combined into one character.
        segments = np.split(ids, np.flatnonzero(is_control))
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[segment].tolist()))
            for segment in segments
        )
        if text and self._adds_space:
            first_piece = self.library.id_to_piece(int(ids[is_control.argmin()]))
            return text[1:] if first_piece.startswith(_SPACE) else text
        return text


@functools.lru_cache(maxsize=2)
def _model(serialized: bytes) -> _PieceModel:
    return _PieceModel(serialized)


@functools.lru_cache(maxsize=2)
def _validate_model(serialized: bytes) -> bytes:
    """Raise ValueError unless this encoder matches ``sentencepiece`` on the full vocabulary."""
    model = _PieceModel(serialized)
    pieces = map(model.library.id_to_piece, range(model.library.get_piece_size()))
    test_text = "".join(pieces).replace(_SPACE, " ") + "\U0010fffd"
    if model.encode(pa.array([test_text]))[0].as_py() != model.library.encode(
        test_text, add_eos=True
    ):
        raise ValueError("Only BPE models without user-defined pieces are supported")
    return serialized


def _hash_char_pairs(codepoints: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only results in a longer word."""
    return (codepoints[:-1] * 0x9E3779B1 + codepoints[1:] * 0x85EBCA77) >> (
        32 - _PAIR_BITS
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))
