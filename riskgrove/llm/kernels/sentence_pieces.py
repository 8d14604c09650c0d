"""The counterpart of ``pre_tokens`` for SentencePiece models.

SentencePiece has no pre-tokenizer. However, if no vocabulary piece extends past the end of a
word, no merge crosses that boundary, so each word with its leading spaces acts as a pre-token.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# The symbol that represents a space in normalized text.
_SPACE = "\u2581"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_WORD_END = re.compile(f"[^{_SPACE}]{_SPACE}")
_WHOLE_TEXT = re.compile("(?s).+")

# Later protobuf fields override earlier ones. This is a serialized ``normalizer_spec`` with an
# empty ``precompiled_charsmap`` and with ``add_dummy_prefix`` and ``remove_extra_whitespaces`` off.
_NO_NORMALISING = bytes.fromhex("1a06 1200 1800 2000")


def whole_tokens(model_proto: bytes) -> frozenset[str]:
    """Return the vocabulary pieces that the model encodes as exactly their own token id."""
    raw_model = _load_without_normalization(model_proto)
    pieces = enumerate(_pieces(raw_model))
    return frozenset(
        piece for piece_id, piece in pieces if raw_model.encode(piece) == [piece_id]
    )


def token_counter(
    model_proto: bytes, single_tokens: frozenset[str]
) -> Callable[[pa.Array], pa.Array]:
    """Build a token counter that skips BPE for pre-tokens in ``single_tokens``, counting 1 each."""
    model = SentencePieceProcessor(model_proto=model_proto)
    raw_model = _load_without_normalization(model_proto)
    pattern = _WORD if _can_encode_words_independently(model) else _WHOLE_TEXT

    def count_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = [
            pattern.findall(model.normalize(text)) for text in texts.to_pylist()
        ]
        counts = {
            part: len(raw_model.encode(part))
            for part in set().union(*pre_tokens) - single_tokens
        }
        return pa.array(
            [sum(counts.get(part, 1) for part in parts) for parts in pre_tokens],
            pa.int64(),
        )

    return count_tokens


def token_encoder(model_proto: bytes, eos_id: int) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder that packs each text's token ids plus ``eos_id`` as little-endian uint32."""
    model = SentencePieceProcessor(model_proto=model_proto)

    def encode(texts: pa.Array) -> pa.Array:
        sequences = ([*model.encode(text), eos_id] for text in texts.to_pylist())
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in sequences], pa.binary()
        )

    return encode


def _load_without_normalization(model_proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_proto + _NO_NORMALISING)


def _pieces(model: SentencePieceProcessor) -> list[str]:
    return model.id_to_piece(list(range(len(model))))


def _can_encode_words_independently(model: SentencePieceProcessor) -> bool:
    """Only rank-based BPE qualifies: unigram scores accumulate rounding over the whole text."""
    pieces = _pieces(model)
    has_ranks = all(
        model.get_score(piece_id).is_integer() for piece_id in range(len(model))
    )
    return has_ranks and _SPACE in pieces and not any(map(_WORD_END.search, pieces))
