"""Locate and load tokenizer files, which are read on the driver and then broadcast."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()
