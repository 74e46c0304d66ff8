"""Locate tokenizer vocabulary files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 2**27

Loaded = TypeVar("Loaded")


def vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file, resolving relative names against $TOKENIZER_DIR."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    if not path.is_file():
        raise FileNotFoundError(
            f"no vocabulary at {path}: give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return path


def broadcast_vocabulary(
    spark: SparkSession, name: str, loader: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast the file and return a getter that lazily calls `loader` on it once per worker."""
    path = vocabulary_path(name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    broadcast = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def get_or_load() -> Loaded:
        worker_cache = broadcast.value
        if "loaded" not in worker_cache:
            worker_cache["loaded"] = loader(worker_cache["content"])
        return worker_cache["loaded"]

    return get_or_load
