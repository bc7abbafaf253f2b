"""Suffix array construction for a block of bytes, using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _extract_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of each suffix as a zero-padded row."""
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        suffixes
    ]


def _is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Flag the suffixes that sort before the next one (S-type). For a run of equal bytes, the byte after it decides."""
    diffs = np.diff(data.astype(np.int16), append=-1)
    run_ends = np.flatnonzero(diffs)
    return np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes are sorted by comparison; they fill the end of their first byte's bucket.
    Each L-type suffix sorts after its successor, so one scan of the buckets places them all (induced sorting).
    """
    is_s_type = _is_s_type_suffix(data)
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(
            _extract_prefixes(data, s_suffixes, depth).view(f"S{depth}").ravel(),
            kind="stable",
        )
    ]

    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    order = np.empty(len(data), np.int64)
    order[
        np.arange(len(s_suffixes))
        + np.cumsum(np.bincount(data[~is_s_type], minlength=256))[data[s_suffixes]]
    ] = s_suffixes

    def induce_from(suffixes: np.ndarray) -> None:
        preceding = suffixes[suffixes > 0] - 1
        preceding = preceding[~is_s_type[preceding]]
        preceding = preceding[np.argsort(data[preceding], kind="stable")]
        counts = np.bincount(data[preceding], minlength=256)
        order[
            np.arange(len(preceding))
            + (bucket_heads - np.cumsum(counts) + counts)[data[preceding]]
        ] = preceding
        bucket_heads[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_heads[byte]:
            batch = order[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_from(batch)
        induce_from(order[cursor : bucket_ends[byte]])
    return order


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, up to ``depth``. None may be shorter than that."""
    prefixes = _extract_prefixes(data, suffixes, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    return np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )
