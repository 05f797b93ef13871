"""Readers for the vocabulary files of published tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

# Limit the file size because vocabularies are sent to every executor.
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_lines(path: str | Path) -> list[bytes]:
    """Read the non-empty lines of a vocabulary file."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return [line for line in Path(path).read_bytes().splitlines() if line]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping from token to rank, which is also the token id."""
    fields = (line.rpartition(b" ") for line in read_lines(path))
    return {base64.b64decode(token): int(rank) for token, _, rank in fields}
