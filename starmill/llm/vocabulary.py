"""Load and broadcast a published byte-level vocabulary, and define its pre-tokenization pattern."""

import os
from base64 import b64decode
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Published pre-tokenization regex for byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The vocabulary is broadcast, so its size is capped. The largest published ones are a quarter of this size.
MAX_PIECES = 1_000_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read ranks from a local file of "<base64> <rank>" lines, by default ``DEFAULT_RANKS_FILE`` in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return {b64decode(piece): int(rank) for piece, rank in lines}


def broadcast_pieces(spark: SparkSession, pieces: dict[bytes, float]) -> Broadcast:
    """Broadcast a vocabulary. Raise ``ValueError`` if it is too large or does not cover all 256 byte values."""
    if len(pieces) > MAX_PIECES:
        raise ValueError(f"A vocabulary may have at most {MAX_PIECES} pieces")
    if any(bytes([byte]) not in pieces for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a piece for each of the 256 bytes"
        )
    return spark.sparkContext.broadcast(pieces)
