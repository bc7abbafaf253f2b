"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and two encodings are combined by re-encoding a
window around their boundary. A token sequence is the encoding of its bytes if and only if the same holds for
every adjacent pair (Berglund and van der Merwe, 2023). The window therefore expands until the pairs at both
edges pass this check, at which point no token outside it can change. Substrings repeat far more often than
whole words, so the encoding of each half is memoized.
"""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame

from starmill.llm.corpus import with_doc_keys
from starmill.llm.tasks import RowFunction, flat_map
from starmill.llm.vocabulary import PRETOKEN_PATTERN, broadcast_pieces

Tokens = tuple[bytes, ...]

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 48
_LEAF_TOKENS = 2048


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> Tokens:
    """Encode one window by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    size = len(data)
    token_ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := data[start : start + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        if (middle := token_ends[start]) and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            for left, right in (prev_starts[start], end), (start, token_ends[end]):
                if 0 <= left < right and (pair := data[left:right]) in ranks:
                    heappush(heap, (ranks[pair], left, right))
    return tuple(data[start:end] for start, end in enumerate(token_ends) if end)


class TreeEncoder:
    """Per-task pre-token encoder. ``packed[pretoken]`` returns the token ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.windows = _BoundedCache(lambda data: merge_pairs(data, ranks))
        self.subtrees = _BoundedCache(self.reduce)
        self.packed = _BoundedCache(self._pack)

    def _stable(self, left: Tokens, right: Tokens) -> bool:
        return (
            not left
            or not right
            or self.windows[left[-1] + right[0]] == (left[-1], right[0])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if self._stable(left, right):
            return left + right
        radius = 1
        while True:
            head = left[:-radius]
            window = self.windows[b"".join(left[-radius:] + right[:radius])]
            tail = right[radius:]
            if self._stable(head, window) and self._stable(window, tail):
                return head + window + tail
            radius *= 2

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and combining the results."""
        if len(data) < 2:
            return self.windows[data]
        half = len(data) // 2
        return self.join(self.subtrees[data[:half]], self.subtrees[data[half:]])

    def _pack(self, pretoken: str) -> bytes:
        data = pretoken.encode()
        tokens = (data,) if data in self.ranks else self.reduce(data)
        return pack(f"<{len(tokens)}i", *map(self.ranks.__getitem__, tokens))


def _make_encoder(ranks: dict[bytes, int], pattern: str) -> Callable[[str], np.ndarray]:
    get_packed_ids = TreeEncoder(ranks).packed.__getitem__
    pretokenize = regex.compile(pattern).findall
    return lambda text: np.frombuffer(
        b"".join(map(get_packed_ids, pretokenize(text, concurrent=False))), "<i4"
    )


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes]:
    id_to_piece = np.empty(max(ranks.values()) + 1, object)
    for piece, rank in ranks.items():
        id_to_piece[rank] = piece

    def decode(ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(id_to_piece[ids.astype(np.uint32)].tolist())
        return decode(ids[: len(ids) // 2]) + decode(ids[len(ids) // 2 :])

    return decode


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = PRETOKEN_PATTERN
) -> DataFrame:
    """Tokenize each document and return (doc_id, ids). Each match of ``pattern`` is encoded separately.

    There are no special tokens. Null or empty text gives an empty array. Rows are processed independently with
    no shuffle, so null document ids and duplicate rows are preserved. Extra columns are ignored.
    """
    broadcast_ranks = broadcast_pieces(docs.sparkSession, ranks)

    def make_row_function() -> RowFunction:
        encode = _make_encoder(broadcast_ranks.value, pattern)
        return lambda text: [(encode(text.as_py()),)]

    return flat_map(
        with_doc_keys(docs).select("doc_id", "text"),
        ["text"],
        "ids array<int>",
        make_row_function,
    )


def decode_documents(encoded_docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each (doc_id, ids) row to bytes and return (doc_id, decoded).

    A null array decodes to empty bytes and null elements are skipped; an out-of-vocabulary token id fails
    the job. Rows are processed independently, and extra columns are ignored.
    """
    broadcast_ranks = broadcast_pieces(encoded_docs.sparkSession, ranks)

    def make_row_function() -> RowFunction:
        decode = _make_decoder(broadcast_ranks.value)
        return lambda ids: [
            (decode(ids.values.drop_null().to_numpy()) if ids.is_valid else b"",)
        ]

    return flat_map(
        encoded_docs.select("doc_id", "ids"),
        ["ids"],
        "decoded binary",
        make_row_function,
    )


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = PRETOKEN_PATTERN
) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one pass, returning (doc_id, packed_ids, decoded).

    Token ids are packed in the training shard format: little-endian 32-bit integers.
    """
    broadcast_ranks = broadcast_pieces(docs.sparkSession, ranks)

    def make_row_function() -> RowFunction:
        encode = _make_encoder(broadcast_ranks.value, pattern)
        decode = _make_decoder(broadcast_ranks.value)
        return lambda text: [((ids := encode(text.as_py())).tobytes(), decode(ids))]

    return flat_map(
        with_doc_keys(docs).select("doc_id", "text"),
        ["text"],
        "packed_ids binary, decoded binary",
        make_row_function,
    )
