"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path
from types import ModuleType

from riskgrove.llm.kernels import pre_tokens, sentence_pieces

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str | bytes:
    """Read a ``tokenizers`` JSON file as text, or a SentencePiece model as bytes.

    The file size is validated so that the result is safe to broadcast.
    """
    file = Path(path)
    if (
        file.suffix not in (".json", ".model")
        or file.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is no .json or .model file of up to {MAX_VOCABULARY_BYTES} bytes"
        )
    return (
        file.read_text(encoding="utf-8")
        if file.suffix == ".json"
        else file.read_bytes()
    )


def get_tokenizer_backend(definition: str | bytes) -> ModuleType:
    """Return the backend module for a tokenizer definition.

    The module provides ``whole_tokens``, ``token_counter`` and ``token_encoder``.
    """
    return pre_tokens if isinstance(definition, str) else sentence_pieces
