"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS TARGET

CORPUS contains ``documents.parquet`` and ``benchmark.parquet``; $TOKENIZER_DIR contains the vocabulary. Every
stage except the last preserves its input columns, whatever their names. Empty input produces empty output.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.bpe import round_trip
from starmill.llm.corpus import stored
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.lines import drop_repeated_lines
from starmill.llm.quality import drop_low_quality
from starmill.llm.simhash import drop_near_duplicates
from starmill.llm.sources import read_benchmark, read_documents
from starmill.llm.vocabulary import read_ranks
from starmill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, drop documents left empty, and recompute ``n_chars`` if present."""
    cleaned = drop_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty documents are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, text, n_tokens, packed_ids) per row. Text is decoded from the token ids; null becomes empty."""
    return round_trip(docs, read_ranks()).selectExpr(
        "doc_id",
        "string(decoded) AS text",
        "length(packed_ids) div 4 AS n_tokens",
        "packed_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


@stored
def _apply_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


if __name__ == "__main__":
    corpus, target = sys.argv[1:]
    run(build_session(), corpus).write.parquet(target)
