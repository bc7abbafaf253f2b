"""Detect license names and notices, including edited copies, by diagonal voting with built-in Spark functions only.

Each word n-gram shared by a document and a template votes for a diagonal, defined as the document position minus
the template position. An exact copy puts all its votes on one diagonal. Insertions and deletions shift later votes
to a nearby diagonal, so nearby diagonals are merged before the span is verified.
"""

from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import KEY, with_doc_keys
from starmill.llm.license_templates import TEMPLATES, Template
from starmill.llm.words import (
    ascii_lower,
    count_covered_positions,
    find_all,
    gram,
    explode_word_positions,
)
from starmill.runtime import materialize, small_frame

#: Matches runs of ASCII letters, digits and non-ASCII characters. Letters and digits are listed individually because
#: Java's regex engine uses a lookup table for listed characters but tests ranges sequentially.
WORD = rf"[{ascii_letters}{digits}\x80-\x{{10FFFF}}]+"

#: Templates are broadcast, so their total length is capped. The limit is large enough for all known licenses.
MAX_TEMPLATE_CHARS = 10_000_000

#: Shorter templates are treated as license names and must match exactly.
_MIN_FUZZY_WORDS = 12

_TEMPLATE_COLUMNS = ["template", "label", "template_words", "gram_size"]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    rows = [(index, *template) for index, template in enumerate(templates)]
    tokenized = small_frame(
        spark, rows, "template int, label string, text string"
    ).select("template", "label", find_all(ascii_lower("text"), WORD).alias("words"))
    return (
        explode_word_positions(tokenized)
        .withColumns(
            {
                "template_words": F.size("words"),
                "gram_size": F.least(F.size("words"), F.lit(ngram_size)),
            }
        )
        .filter("position + gram_size <= template_words")
        .selectExpr(
            *_TEMPLATE_COLUMNS,
            "position AS offset",
            "slice(words, position + 1, gram_size) AS gram",
        )
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _find_ngram_matches(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return every template n-gram match, plus a row with a null template at each document's end position.

    Candidate n-grams are built only at words that start a template n-gram. Hash matches are verified against
    the words to rule out collisions.
    """
    (max_ngram_size,) = template_ngrams.agg(
        F.coalesce(F.max("gram_size"), F.lit(1))
    ).first()
    first_word_hashes = template_ngrams.selectExpr(
        "xxhash64(gram[0]) AS opening", "gram_size AS size"
    ).distinct()
    # Append a null sentinel to each document. It never matches, so the left joins emit exactly one row for it.
    tokenized = with_doc_keys(docs).select(
        *KEY, "doc_id", F.array_append(find_all("text", WORD), None).alias("words")
    )
    is_sentinel = F.isnull("word")
    return (
        explode_word_positions(tokenized)
        .join(
            F.broadcast(first_word_hashes),
            F.xxhash64(ascii_lower("word")) == F.col("opening"),
            "left",
        )
        .filter(is_sentinel | F.isnotnull("opening"))
        .withColumn(
            "candidate",
            F.slice(F.array(*map(ascii_lower, gram(max_ngram_size))), 1, "size"),
        )
        .join(
            F.broadcast(template_ngrams),
            F.xxhash64("candidate") == F.col("gram_hash"),
            "left",
        )
        .filter(is_sentinel | F.expr("candidate = gram"))
        .select(*KEY, "doc_id", "position", *_TEMPLATE_COLUMNS, "offset")
    )


def _group_by_diagonal(matches: DataFrame) -> DataFrame:
    """Collect the matching template offsets for each document, template and diagonal."""
    return (
        matches.filter("template IS NOT NULL")
        .groupBy(
            *KEY, *_TEMPLATE_COLUMNS, F.expr("position - offset").alias("diagonal")
        )
        .agg(F.collect_set("offset").alias("offsets"))
    )


def _merged(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into one row per chain, with its matching template offsets and document positions."""
    by_diagonal = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    allowed_gap = F.when(
        F.col("template_words") >= _MIN_FUZZY_WORDS, max_gap
    ).otherwise(0)
    return (
        diagonals.withColumn(
            "apart",
            F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > allowed_gap,
        )
        .withColumn("chain", F.count_if("apart").over(by_diagonal))
        .withColumn(
            "positions",
            F.transform("offsets", lambda offset: offset + F.col("diagonal")),
        )
        .groupBy(*KEY, *_TEMPLATE_COLUMNS, "chain")
        .agg(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("offsets", "positions")
            ]
        )
    )


def _verify_chains(chains: DataFrame, min_similarity: float) -> DataFrame:
    """Return a span for each chain whose matches cover enough of both the template and the spanned text."""
    size = F.col("gram_size")
    start = F.array_min("positions")
    end = F.array_max("positions") + size
    num_matched = F.least(
        count_covered_positions(F.col("offsets"), size),
        count_covered_positions(F.col("positions"), size),
    )
    similarity = num_matched / F.greatest("template_words", end - start)
    threshold = F.when(
        F.col("template_words") >= _MIN_FUZZY_WORDS, min_similarity
    ).otherwise(1.0)
    span = F.struct(
        start.alias("start"),
        end.alias("end"),
        "label",
        "template",
        similarity.alias("similarity"),
    )
    return chains.filter(similarity >= threshold).select(*KEY, span.alias("span"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_gap: int = 8,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return (doc_id, n_words, spans) with every template match in each document, ordered by position.

    A span is a struct (start, end, label, template, similarity). Word offsets are zero-based and end-exclusive,
    and ``template`` is an index into ``templates``. License names must match word for word. Notices may have up
    to ``max_gap`` words inserted or deleted at any one position, provided the fraction of matching words is at
    least ``min_similarity``.

    Null and empty texts have no words and no spans. All overlapping spans are reported, with ties ordered by
    the remaining fields. Duplicate rows, null ids and extra columns follow the package conventions.
    """
    matches = materialize(
        _find_ngram_matches(
            docs, _build_template_ngrams(docs.sparkSession, templates, ngram_size)
        )
    )
    spans = _verify_chains(
        _merged(_group_by_diagonal(matches), max_gap), min_similarity
    )
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    word_counts = matches.filter("template IS NULL").selectExpr(
        *KEY, "doc_id", "bigint(position) AS n_words"
    )
    joined = word_counts.join(spans_by_doc.hint("merge"), KEY, "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def format_labels(spans: Column) -> Column:
    """Return the distinct labels in ``spans`` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")
