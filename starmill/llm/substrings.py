"""Exact substring deduplication: remove long byte sequences seen earlier in the corpus, using suffix arrays.

A *window* is a sequence of ``min_bytes`` bytes. No single task can sort the whole corpus, so windows are
partitioned by their *anchor* (minimizer): the substring with the lowest hash. Equal windows have equal anchors
and land in the same block. Adjacent windows usually share an anchor and are shuffled together as a *passage*.

1. Count anchors. A window with a unique anchor is a first occurrence, and its bytes are never shuffled.
2. Deduplicate the remaining passages, split skewed anchors and assign the passages to blocks.
3. Build each block's suffix array, where equal windows are adjacent, and find each group's first occurrence.
4. Remove from each document all bytes covered by windows that are not first occurrences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmill.llm.corpus import KEY, join_doc_results, with_doc_keys, stored
from starmill.llm.suffix_array import compute_lcp_array, build_suffix_array
from starmill.llm.tasks import flat_map
from starmill.operators.columns import union_by_name
from starmill.operators.joins import lookup
from starmill.runtime import materialize

#: Maximum number of candidate anchor positions in a window, which also caps the windows per passage.
_MAX_ANCHOR_SPAN = 64
_WINDOWS_PER_CHUNK = 1 << 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: A run of consecutive windows is packed into one integer: start offset * _RUN_LENGTH + window count.
_RUN_LENGTH = 128


def _anchor_span(width: int) -> int:
    return min(_MAX_ANCHOR_SPAN, width - 7)


def _split_passages(data: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the windows of ``data`` into passages, yielding (starts, window counts, anchor starts) per chunk."""
    anchor_span = _anchor_span(width)
    total_windows = len(data) - width + 1
    for start in range(0, total_windows, _WINDOWS_PER_CHUNK):
        n_windows = min(_WINDOWS_PER_CHUNK, total_windows - start)
        positions = np.arange(
            start, start + n_windows + anchor_span - 1, dtype=np.uint64
        )
        minimizers = (
            np.ndarray(len(positions), "<u8", data, start, (1,)) * _HASH_MULTIPLIER
            >> 32
            << 32
            | positions
        )
        span = 1
        while step := min(span, anchor_span - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [n_windows]]
        )
        yield start + bounds[:-1], bounds[1:] - bounds[:-1], (
            minimizers[bounds[:-1]] & 0xFFFFFFFF
        ).view(np.int64)


def _find_uncovered_ranges(
    runs: pa.ListScalar, n_windows: int
) -> list[tuple[int, int]]:
    """Return the [start, stop) ranges of a text's windows that are not covered by the disjoint ``runs``."""
    starts, counts = np.divmod(
        np.sort(runs.values.to_numpy() if runs.is_valid else np.empty(0, np.int64)),
        _RUN_LENGTH,
    )
    gap_starts = np.append(0, starts + counts)
    gap_stops = np.append(starts, n_windows)
    return list(
        zip(
            gap_starts[gap_starts < gap_stops].tolist(),
            gap_stops[gap_starts < gap_stops].tolist(),
            strict=True,
        )
    )


def _find_unique_anchor_runs(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's runs of windows with a globally unique anchor. Hash collisions only add work."""
    anchor_bytes = width - _anchor_span(width) + 1

    def hash_anchors(text: pa.StringScalar) -> Iterator[tuple]:
        data = text.as_buffer().to_pybytes()
        for starts, counts, anchor_starts in _split_passages(data, width):
            hashes = [
                xxh3_64_intdigest(data[pos : pos + anchor_bytes])
                for pos in anchor_starts.tolist()
            ]
            yield np.array(hashes, np.uint64).view(
                np.int64
            ), starts * _RUN_LENGTH + counts

    return (
        flat_map(
            with_doc_keys(docs).select(*KEY, "text"),
            ["text"],
            "anchor array<long>, run array<long>",
            lambda: hash_anchors,
        )
        .select(*KEY, F.inline(F.arrays_zip("anchor", "run")))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("occurrences"),
            *[F.min(name).alias(name) for name in (*KEY, "run")],
        )
        .filter("occurrences = 1")
        .groupBy(*KEY)
        .agg(F.collect_list("run").alias("runs"))
    )


def _keep_first_occurrences(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns but the document key and ``start``, keeping the earliest. Later rows hold only repeats."""
    content_cols = df.drop(*KEY, "start").columns
    return (
        df.groupBy(*content_cols)
        .agg(F.min(F.struct(*KEY, "start")).alias("place"))
        .select(*content_cols, "place.*")
    )


def _extract_shared_passages(
    docs: DataFrame, unique_runs: DataFrame, width: int
) -> DataFrame:
    """Return the passages with non-unique anchors: their bytes, document offset ``start`` and anchor offset ``lead``.

    Passages overlap, so the text spans they come from are materialized first, which takes far less storage.
    """

    def extract_spans(text: pa.StringScalar, runs: pa.ListScalar) -> Iterator[tuple]:
        data = text.as_buffer().to_pybytes()
        return (
            (start, data[start : stop + width - 1])
            for start, stop in _find_uncovered_ranges(runs, len(data) - width + 1)
        )

    def extract_passages(span: pa.BinaryScalar) -> Iterator[tuple]:
        data = span.as_py()
        for columns in _split_passages(data, width):
            first_seen = {}
            for start, count, anchor_start in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                first_seen.setdefault(
                    data[start : start + count + width - 1],
                    (start, anchor_start - start),
                )
            yield list(first_seen), *zip(*first_seen.values(), strict=True)

    texts = join_doc_results(docs, unique_runs).select(*KEY, "text", "runs")
    spans = _keep_first_occurrences(
        flat_map(
            texts, ["text", "runs"], "start int, stretch binary", lambda: extract_spans
        )
    )
    output_ddl = "bytes array<binary>, offset array<int>, lead array<int>"
    return (
        flat_map(materialize(spans), ["stretch"], output_ddl, lambda: extract_passages)
        .select(*KEY, "start", F.inline(F.arrays_zip("bytes", "offset", "lead")))
        .selectExpr(*KEY, "start + offset AS start", "bytes", "lead")
    )


def _split_by_core(passages: DataFrame, width: int, band_size: int) -> DataFrame:
    """Split passages so each part's windows have anchor offsets in one band of ``band_size``, then deduplicate.

    Windows in a part share a *core* of ``width - band_size + 1`` bytes. With the widest band, the core is the
    anchor; narrower bands give a more selective key. Equal windows always have equal cores.
    """
    bands_sql = f"sequence((lead - length(bytes) + {width}) div {band_size}, lead div {band_size})"
    offset_sql = f"greatest(0, lead - (band + 1) * {band_size} + 1)"
    parts = passages.withColumn(
        "band", F.explode(F.expr(f"CAST({bands_sql} AS array<int>)"))
    ).selectExpr(
        *KEY,
        f"start + {offset_sql} AS start",
        f"xxhash64(substring(bytes, lead - band * {band_size} + 1, {width - band_size + 1}), band) AS core",
        f"substring(bytes, {offset_sql} + 1, lead - band * {band_size} - {offset_sql} + {width}) AS bytes",
        f"lead - {offset_sql} AS lead",
    )
    return _keep_first_occurrences(parts)


def _assign_blocks(passages: DataFrame, width: int, block_passages: int) -> DataFrame:
    """Assign each passage to a ``block`` of about ``block_passages`` passages, co-locating equal windows."""
    unskewed_dfs = []
    anchor_span = _anchor_span(width)
    for band_size in dict.fromkeys([anchor_span, min(anchor_span, 8), 1]):
        passages = materialize(_split_by_core(passages, width, band_size))
        hot_cores = materialize(
            passages.groupBy("core")
            .count()
            .filter(F.col("count") > block_passages)
            .select("core")
        )
        if band_size == 1 or hot_cores.isEmpty():
            break
        unskewed_dfs.append(lookup(passages, hot_cores, "core", "left_anti"))
        passages = lookup(passages, hot_cores, "core", "left_semi")
    passages = union_by_name([*unskewed_dfs, passages])
    return passages.withColumn(
        "block", F.pmod("core", F.lit(passages.count() // block_passages + 1))
    )


def _find_first_runs_in_block(block: pa.Table, width: int) -> pa.Table:
    """Return the runs of windows in a block that are first occurrences."""
    passages = block["bytes"].to_pylist()
    data = np.frombuffer(b"".join(passages), np.uint8)
    lengths = np.fromiter(map(len, passages), np.int64)
    passage_idx = np.repeat(np.arange(len(passages)), lengths)
    offset = np.arange(len(data)) - (np.cumsum(lengths) - lengths)[passage_idx]
    start = block["start"].to_numpy()[passage_idx] + offset
    doc_idx = np.unique(
        np.column_stack([block[name] for name in KEY]), axis=0, return_inverse=True
    )[1].ravel()

    suffixes = build_suffix_array(data, width)
    windows = suffixes[(offset + width <= lengths[passage_idx])[suffixes]]
    is_new_group = compute_lcp_array(data, windows, width) < width
    rank = doc_idx[passage_idx[windows]] << 32 | start[windows]
    earliest = np.sort(
        windows[
            rank
            == np.minimum.reduceat(rank, np.flatnonzero(is_new_group))[
                np.cumsum(is_new_group) - 1
            ]
        ]
    )

    run_starts = np.flatnonzero(np.diff(earliest, prepend=-2) > 1)
    runs = start[earliest[run_starts]] * _RUN_LENGTH + np.diff(
        run_starts, append=len(earliest)
    )
    return (
        block.select(KEY)
        .take(passage_idx[earliest[run_starts]])
        .append_column("run", pa.array(runs))
    )


@stored
def _find_first_occurrence_runs(
    docs: DataFrame, width: int, block_passages: int
) -> DataFrame:
    """Return each document's runs of windows that are first occurrences in the corpus."""
    unique_runs = materialize(_find_unique_anchor_runs(docs, width))
    blocks = _assign_blocks(
        _extract_shared_passages(docs, unique_runs, width), width, block_passages
    ).drop("core", "lead")
    first_runs = blocks.groupBy("block").applyInArrow(
        lambda block: _find_first_runs_in_block(block, width),
        "doc_rank long, doc_hash long, run long",
    )
    runs = unique_runs.unionByName(
        first_runs.select(*KEY, F.array("run").alias("runs"))
    )
    return runs.groupBy(*KEY).agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _remove_duplicate_spans(
    width: int, text: pa.StringScalar, new_runs: pa.ListScalar
) -> Iterator[tuple]:
    data, bounds = text.as_buffer().to_pybytes(), []
    for start, stop in _find_uncovered_ranges(new_runs, len(data) - width + 1):
        if bounds and start <= bounds[-1]:
            bounds[-1] = stop + width - 1
        else:
            bounds += [start, stop + width - 1]
    kept_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(data)], strict=True)
    yield len(data), list(zip(bounds[::2], bounds[1::2], strict=True)), b"".join(
        data[a:b] for a, b in kept_spans
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, block_passages: int = 2048
) -> DataFrame:
    """Remove the bytes covered by windows that also occur earlier. Return (doc_id, n_bytes, removed, kept).

    "Earlier" means in an earlier input document or at a lower offset in the same one. Windows never cross
    documents. ``removed`` lists the maximal UTF-8 byte ranges (start, end), with the end exclusive.
    ``kept`` is binary because a range may split a character. ``block_passages`` does not affect results.

    Nothing is removed from null, empty or short texts. Identical rows are not deduplicated against each other,
    so they all keep the same bytes. Null ids, ties between ids and other columns follow the package conventions.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = join_doc_results(
        docs, _find_first_occurrence_runs(docs, min_bytes, block_passages)
    ).select("doc_id", "text", "runs")
    output_ddl = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return flat_map(
        texts,
        ["text", "runs"],
        output_ddl,
        lambda: partial(_remove_duplicate_spans, min_bytes),
    )
