"""Resolve paths to tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
