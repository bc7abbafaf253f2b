"""Detect benchmark contamination in training documents, including edited or paraphrased copies.

Rare word n-grams and skip-grams from the benchmark items serve as *seeds*. Wherever a document matches a seed, the
surrounding passage is aligned with the item using Smith-Waterman. A seed is rare if its words are unlikely to
co-occur by chance, given their corpus frequencies. The n-gram's own frequency is unsuitable because it is highest
for the worst leaks. Items too short to align are matched exactly, provided they are rare by the same measure.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import KEY, join_doc_results, with_doc_keys, stored
from starmill.llm.tasks import flat_map
from starmill.llm.words import find_all, gram, explode_word_positions
from starmill.operators.columns import union_by_name
from starmill.runtime import materialize

_MATCH, _MISMATCH, _GAP = 2, -1, -1

#: When edits alternately keep two words and replace two, the only intact seeds are every fourth bigram.
_PAIR_PERIOD = 4


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end offsets in the item and the passage."""
    gap_scores = _GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, _MATCH, _MISMATCH), row[1:] + _GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_scores) + gap_scores
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Return (score, start, end) for the best local alignment of ``item`` in ``passage``.

    A matching word scores +2, and a substitution, insertion or deletion scores -1. The total is normalized so
    that a verbatim copy scores 1.
    """
    word_to_id = {word: index for index, word in enumerate(item)}
    a, b = (
        np.array([word_to_id.get(word, -1) for word in words])
        for words in (item, passage)
    )
    score, item_end, end = _find_best_alignment_end(a, b)
    return (
        score / (_MATCH * len(item)),
        end - _find_best_alignment_end(a[:item_end][::-1], b[:end][::-1])[2],
        end,
    )


def alignment_upper_bound(item: list[str], passage: list[str]) -> float:
    """Return a cheap upper bound on the ``align`` score by allowing the item's words to match in any order."""
    item_words, score, best_score = set(item), 0, 0
    for word in passage:
        if word in item_words:
            score += _MATCH
            best_score = max(best_score, score)
        elif score:
            score = max(0, score + _MISMATCH, score + _GAP)
    return best_score / (_MATCH * len(item))


def _iter_alignments(
    min_score: float,
    run_words: int,
    wording: pa.Scalar,
    passage: pa.Scalar,
    skipped: pa.Scalar,
) -> Iterator[tuple]:
    item_words = wording.as_py().split(" ")
    passage_words = passage.as_py().split(" ")
    threshold = min(min_score, run_words / len(item_words))
    if alignment_upper_bound(item_words, passage_words) < threshold:
        return
    score, start, end = align(item_words, passage_words)
    if score >= threshold:
        yield score, skipped.as_py() + start, skipped.as_py() + end


def _tokenize(text_col: str) -> Column:
    return find_all(
        F.lower(F.col(text_col).cast("string")), r"[\p{L}\p{M}\p{N}]+"
    ).alias("words")


def _compute_word_rarity(doc_positions: DataFrame, items: DataFrame) -> DataFrame:
    """Explode items into word positions and add ``bits``, the surprisal (-log2 relative corpus frequency)."""
    item_positions = explode_word_positions(items)
    vocabulary = item_positions.selectExpr("word", "word AS counted").distinct()
    counts = materialize(
        doc_positions.join(F.broadcast(vocabulary), "word", "left")
        .groupBy("counted")
        .count()
    )
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    surprisal = F.log2((total_words + 1) / (F.zeroifnull("count") + 1))
    return item_positions.join(
        counts, F.col("word") == F.col("counted"), "left"
    ).withColumn("bits", surprisal)


def _build_seed_patterns(seed_words: int) -> dict[tuple[int, ...], Column]:
    """Map each seed pattern's word offsets to a hash of those words.

    The patterns are contiguous words, one skipped word, every second word, and a bigram. The hash does not
    encode the pattern, so a seed still matches when a word is deleted or inserted at its gap.
    """
    words = gram(2 * seed_words)
    offsets = tuple(range(seed_words))
    patterns = [
        offsets,
        (*offsets[:-1], seed_words),
        tuple(2 * offset for offset in offsets),
        offsets[:2],
    ]
    return {
        pattern: F.xxhash64(*[words[offset] for offset in pattern])
        for pattern in patterns
    }


def _select_seeds(
    word_rarity: DataFrame, seed_words: int, rare_bits: float, run_words: int
) -> DataFrame:
    """Select n-grams with a surprisal of at least ``rare_bits``, plus the rarer half of each item's n-grams.

    Each pattern is ranked separately. Its rarest n-gram in any window of ``run_words`` words is also selected,
    as is the rarest in each ``phase``, because evenly spaced edits leave only one phase intact.
    """
    by_item = Window.partitionBy("item").orderBy("position")
    by_pattern = Window.partitionBy("item", "shape")
    by_position = by_pattern.orderBy("position")
    span = max(run_words - seed_words, 0)
    ngrams = [
        F.struct(
            F.lit(pattern_id).alias("shape"),
            seed_hash.alias("seed"),
            sum(F.lead("bits", offset).over(by_item) for offset in pattern).alias(
                "bits"
            ),
            (
                F.col("position") % (pattern[-1] if len(pattern) > 2 else _PAIR_PERIOD)
            ).alias("phase"),
        )
        for pattern_id, (pattern, seed_hash) in enumerate(
            _build_seed_patterns(seed_words).items()
        )
    ]
    rolling_max_bits = F.when(
        F.col("position") + run_words <= F.col("length"),
        F.max("bits").over(by_position.rowsBetween(0, span)),
    )
    return (
        word_rarity.withColumn("grams", F.array(*ngrams))
        .select("item", "position", "length", F.inline("grams"))
        .filter("bits IS NOT NULL")
        .withColumn("rarest_of_run", rolling_max_bits)
        .withColumn(
            "enough",
            F.least(
                F.min("rarest_of_run").over(by_position.rowsBetween(-span, 0)),
                F.lit(rare_bits),
            ),
        )
        .withColumn("rank", F.percent_rank().over(by_pattern.orderBy(F.desc("bits"))))
        .withColumn(
            "rarest_of_phase",
            F.max("bits").over(Window.partitionBy("item", "shape", "phase")),
        )
        .filter("bits >= enough OR rank <= 0.5 OR bits = rarest_of_phase")
        .selectExpr("seed", "item", "length", "position AS offset")
    )


def _extract_candidate_passages(
    doc_positions: DataFrame, items: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Pair each item's text with the passages around its seed matches, each up to three times the item's length."""
    return (
        doc_positions.withColumn(
            "seed", F.explode(F.array(*_build_seed_patterns(seed_words).values()))
        )
        .join(F.broadcast(seeds), "seed")
        .withColumn(
            "skipped",
            F.expr(
                "int(greatest(0, floor((position - offset) / length) * length - length div 2))"
            ),
        )
        .selectExpr(
            *KEY,
            "item",
            "skipped",
            "array_join(slice(words, skipped + 1, 3 * length), ' ') AS passage",
        )
        .distinct()
        .join(
            F.broadcast(
                items.selectExpr("item", "item_id", "array_join(words, ' ') AS wording")
            ),
            "item",
        )
    )


def _select_anchors(word_rarity: DataFrame, rare_bits: float) -> DataFrame:
    """Select the rarest word as the anchor for each item whose total surprisal is at least ``rare_bits``."""
    return (
        word_rarity.groupBy(
            "item", "item_id", "length", F.col("words").alias("wording")
        )
        .agg(
            F.sum("bits").alias("rarity"),
            F.expr("max_by(struct(word, position), bits) AS anchor"),
        )
        .filter(F.col("rarity") >= rare_bits)
        .selectExpr(
            "item",
            "item_id",
            "length",
            "wording",
            "anchor.word",
            "anchor.position AS offset",
        )
    )


def _find_exact_matches(doc_positions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find verbatim copies of each item by joining on its anchor word and comparing the surrounding words."""
    return (
        doc_positions.join(F.broadcast(anchors), "word")
        .filter(
            "if(position < offset, false, slice(words, position - offset + 1, length) = wording)"
        )
        .withColumn("start", F.expr("bigint(position - offset)"))
        .selectExpr(
            "item",
            *KEY,
            "item_id",
            "double(1) AS score",
            "start",
            "start + length AS end",
        )
    )


@stored
def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    run_words: int = 13,
    seed_words: int = 3,
    min_item_words: int = 8,
    rare_bits: float = 24,
    block_words: int = 2_000_000,
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", _tokenize("text"))
        .distinct()
        .selectExpr("*", "size(words) AS length", "xxhash64(item_id, words) AS item")
        .filter("length > 0")
    )
    num_blocks = ceil((items.agg(F.sum("length")).first()[0] or 1) / block_words)
    doc_positions = explode_word_positions(
        with_doc_keys(docs).select(*KEY, _tokenize("text"))
    )
    input_cols = ["wording", "passage", "skipped"]
    schema = "score double, start long, end long"
    is_short = F.col("length") < max(seed_words, min_item_words)
    matches = []
    for block in range(num_blocks):
        block_items = items.filter(F.pmod("item", F.lit(num_blocks)) == block)
        word_rarity = _compute_word_rarity(doc_positions, block_items)
        seeds = materialize(
            _select_seeds(
                word_rarity.filter(~is_short), seed_words, rare_bits, run_words
            )
        )
        passages = _extract_candidate_passages(
            doc_positions, block_items, seeds, seed_words
        )
        matches.append(
            flat_map(
                passages,
                input_cols,
                schema,
                lambda: partial(_iter_alignments, min_score, run_words),
            )
        )
        if not block_items.filter(is_short).isEmpty():
            matches.append(
                _find_exact_matches(
                    doc_positions,
                    materialize(
                        _select_anchors(word_rarity.filter(is_short), rare_bits)
                    ),
                )
            )
    return (
        union_by_name(matches)
        .groupBy(*KEY, "item")
        .agg(F.expr("min(struct(-score, start, end, item_id, score)) AS best"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("best")).alias("ranked"))
        .selectExpr(
            *KEY,
            "transform(ranked, leak -> struct(leak.item_id, leak.score, leak.start, leak.end)) AS leaks",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return (doc_id, leaks) with the ``benchmark`` items (item_id, text) found in each document, best match first.

    A leak is a struct (item_id, score, start, end) describing the item's best alignment, leftmost on ties.
    Word offsets are zero-based and end-exclusive. Matching ignores case and punctuation. Options:

    - ``min_score`` (0.5): minimum alignment score. The default is met by a verbatim copy of half an item, or by
      a full copy with every third word replaced.
    - ``run_words`` (13): an alignment that scores at least as much as this many verbatim words is reported
      regardless of ``min_score``.
    - ``seed_words`` (3) and ``rare_bits`` (24): seed length and surprisal threshold. Seeds are n-grams of this
      length, contiguous or with one-word gaps, plus bigrams. The copies described above always retain a seed;
      a copy with no intact seed is not detected.
    - ``min_item_words`` (8): shorter items must match exactly and have a total surprisal of at least
      ``rare_bits``, to avoid chance matches. Null and empty items are ignored.
    - ``block_words`` (2 million): limits broadcast size. A larger benchmark is processed in several blocks.

    Null and empty texts have no leaks, and benchmark items are deduplicated. Duplicate rows, null ids and extra
    columns follow the package conventions.
    """
    leaks = _find_leaks(docs, benchmark, **options)
    return join_doc_results(docs, leaks).select(
        "doc_id", F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    return (
        with_doc_keys(docs)
        .join(_find_leaks(docs, benchmark, **options).select(*KEY), KEY, "left_anti")
        .select("row.*")
    )
