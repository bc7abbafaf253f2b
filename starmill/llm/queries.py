"""Queries that run each corpus operator on a folder's full ``documents.parquet``, reducing long outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.bpe import round_trip
from starmill.llm.decontamination import find_contamination
from starmill.llm.license_templates import BASE_PHRASES, TEMPLATES
from starmill.llm.licenses import format_labels, scan_licenses
from starmill.llm.lines import dedup_lines
from starmill.llm.lm_scoring import score_documents
from starmill.llm.quality import BASE_RULES, evaluate_quality
from starmill.llm.secret_scan import BASE_PATTERNS, scan_secrets
from starmill.llm.simhash import find_simhash_groups
from starmill.llm.sources import read_benchmark, read_documents
from starmill.llm.substrings import remove_repeated_substrings
from starmill.llm.token_counts import count_tokens, zipf_scores
from starmill.llm.vocabulary import read_ranks


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses each document names or quotes, and locate mentions of the three most common ones."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).cast("long").alias("first_word"),
        F.array_max(base_spans["start"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier and return removal statistics per document."""
    return remove_repeated_substrings(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, folder))


def bpe_round_trip(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Return digests of each text's BPE token ids and decoded bytes."""
    return round_trip(read_documents(spark, folder), read_ranks(ranks_path)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Locate known credential patterns and high-entropy strings in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or edited, and locate the best match."""
    return find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "zeroifnull(get(leaks, 0).score) AS score",
        "get(leaks, 0).item_id AS item_id",
        "get(leaks, 0).start AS start_word",
        "get(leaks, 0).end AS end_word",
    )


def token_counts(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Count the tokens in each text using a unigram model over a published vocabulary."""
    return count_tokens(
        read_documents(spark, folder), zipf_scores(read_ranks(ranks_path))
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether it and its host pass the quality filter."""
    return evaluate_quality(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_rejected",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's likelihood under language models trained on six sevenths of the documents."""
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    return score_documents(read_documents(spark, folder), ~is_held_out).selectExpr(
        "doc_id",
        "NOT train AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "bits_per_byte",
    )
