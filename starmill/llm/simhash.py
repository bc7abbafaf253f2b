"""Near-duplicate document grouping with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into a few segments, each with its own hash table. Two fingerprints within a small
Hamming distance are nearly identical in at least one segment, so each one probes a small Hamming ball around
each of its segments and verifies the candidates by full distance. Fingerprints are deduplicated first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmill.llm.corpus import KEY, join_doc_results, with_doc_keys, stored
from starmill.llm.tasks import flat_map
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup
from starmill.operators.pairs import build_tiles
from starmill.runtime import materialize
from starmill.sizing import repartition_for_fanout

_HASH_SEED = 42

#: Approximate cost of shuffling one probe, measured in comparisons.
_PROBE_COST = 50


def _compute_fingerprint(
    shingle_words: int, text: pa.StringScalar
) -> Iterator[tuple[int]]:
    words = text.as_buffer().to_pybytes().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    yield (np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0],)


def _plan_segments(segment_count: int, max_distance: int) -> list[tuple[range, int]]:
    """Return each segment's bit range and search radius. Exceeding every radius takes max_distance + 1 bit flips."""
    radius, remainder = divmod(max_distance, segment_count)
    bounds = pairwise(64 * i // segment_count for i in range(segment_count + 1))
    return [(range(*bits), radius - (i > remainder)) for i, bits in enumerate(bounds)][
        : max_distance + 1
    ]


def choose_segment_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the segment count with the lowest estimated cost.

    Fewer segments need more probes but yield fewer candidates per probe, which pays off as the corpus grows.
    """

    def estimate_cost(segment_count: int) -> float:
        return sum(
            comb(len(bits), flips) * (_PROBE_COST + fingerprint_count / 2 ** len(bits))
            for bits, radius in _plan_segments(segment_count, max_distance)
            for flips in range(radius + 1)
        )

    return min(range(1, max_distance // 2 + 2), key=estimate_cost)


def _build_bit_masks(bit_sets: list) -> Column:
    return F.lit(
        np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64).view(
            np.int64
        )
    )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges (src, dst) to a forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    return [nodes[root[has_parent]], nodes[has_parent]]


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segment_count: int | None = None
) -> DataFrame:
    """Return edges (a, b) that transitively connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Large hash buckets are split into tiles, and each batch of matches is reduced to a spanning forest locally,
    so a dense cluster's pairs are never all materialized. ``segment_count`` does not affect the components.
    """
    segments = _plan_segments(
        segment_count or choose_segment_count(fingerprints.count(), max_distance),
        max_distance,
    )
    flip_masks = [
        _build_bit_masks(
            [
                flipped_bits
                for flips in range(radius + 1)
                for flipped_bits in combinations(bits, flips)
            ]
        )
        for bits, radius in segments
    ]
    entries = (
        repartition_for_fanout(fingerprints, "fingerprint")
        .select(
            "fingerprint",
            F.posexplode(_build_bit_masks([bits for bits, _ in segments])).alias(
                "segment", "mask"
            ),
        )
        .selectExpr("fingerprint", "segment", "fingerprint & mask AS own")
    )
    index_tiles = build_tiles(
        entries.selectExpr("xxhash64(segment, own) AS group", "fingerprint AS member")
    )
    probes = (
        entries.withColumn("flips", F.explode(F.array(*flip_masks)[F.col("segment")]))
        .filter("own ^ flips <= own")
        .selectExpr("xxhash64(segment, own ^ flips) AS group", "fingerprint")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, 2048)
            for input_batch in batches
            for start in range(0, len(input_batch), 2048)
        ):
            src = np.repeat(
                batch["fingerprint"].to_numpy(), batch["members"].value_lengths()
            )
            dst = batch["members"].flatten().to_numpy()
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _spanning_forest(src[is_match], dst[is_match]), ["a", "b"]
            )

    candidates = lookup(probes, index_tiles.hint("merge"), "group", "inner")
    return candidates.select("fingerprint", "members").mapInArrow(
        verify_candidates, "a long, b long"
    )


@stored
def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    texts = with_doc_keys(docs).drop("row")
    fingerprint_fn = partial(_compute_fingerprint, shingle_words)
    doc_fingerprints = materialize(
        flat_map(texts, ["text"], "fingerprint long", lambda: fingerprint_fn).distinct()
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        ).selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_by_fingerprint = materialize(
        lookup(members.drop("first"), canonical_docs, "component").drop("component")
    )
    return lookup(doc_fingerprints, canonical_by_fingerprint, "fingerprint").selectExpr(
        *KEY,
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_rank = leader.doc_rank AND doc_hash = leader.doc_hash AS is_first",
    )


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and return (doc_id, fingerprint, component_id, is_first).

    Words are split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes, so ties give 0. A text shorter than ``shingle_words`` is a
    single shingle. Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest id, null only if all its ids are; ``is_first`` marks that document.

    Texts without words, including nulls, have fingerprint 0 and are grouped like any other. Duplicate rows and
    other columns follow the package conventions.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return join_doc_results(docs, groups).select(
        "doc_id", "fingerprint", "component_id", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document per ``find_simhash_groups`` group, preserving all columns and dropping duplicate rows."""
    dedup_window = Window.partitionBy(*KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    unique_docs = (
        with_doc_keys(docs)
        .withColumn("instance", F.row_number().over(dedup_window))
        .filter("instance = 1")
    )
    canonical_docs = _assign_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    return unique_docs.join(canonical_docs.hint("merge"), KEY, "left_semi").select(
        "row.*"
    )
