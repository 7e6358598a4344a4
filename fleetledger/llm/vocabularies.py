"""Load tokenizer files. They are read on the driver and broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 * 2**20


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. A relative `path` is resolved against the `TOKENIZER_DIR` environment variable, if set."""
    file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file_path} is too large to broadcast: the limit is {MAX_FILE_BYTES} bytes"
        )
    return file_path.read_bytes()
