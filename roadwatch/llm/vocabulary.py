"""Reading tokenizer files once on Spark's driver, to be sent to the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder``, by default that named by TOKENIZER_DIR.

    These files hold a few megabytes at most, so they travel with the tasks and
    executors need no copy of their own.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
