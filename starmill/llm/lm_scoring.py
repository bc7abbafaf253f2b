"""Document scoring with language models trained on the corpus itself."""

from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.context_tree import iter_byte_ngrams, fit_tree, predict
from starmill.llm.corpus import with_doc_keys, stored
from starmill.llm.unit_scores import UnitModel, score_texts, count_units

_END_TOKEN = b""


def _tokenize(text: bytes) -> Iterator[pa.Array]:
    yield pa.array([*text.lower().split(), _END_TOKEN], pa.binary())


@stored
def score_documents(
    docs: DataFrame, train: Column, depth: int = 4, broadcast_units: int = 1_000_000
) -> DataFrame:
    """Score each text with two models trained on the rows matching ``train``. ASCII letters are lowercased.

    - ``score`` is the log10 probability of the text's bytes and end token under context-tree weighting, with
      contexts of up to ``depth`` bytes. ``bits_per_byte`` is the cross-entropy, counting the end token as a byte.
    - ``unigram_score`` is the log10 probability under a baseline unigram model with add-one smoothing. ``n_tokens``
      counts the words plus one end token, and ``n_known`` those that occur among the ``train_tokens``.

    The result also includes ``doc_id`` and ``train``, with a null condition treated as false. ``broadcast_units``
    limits each model's broadcast size. Null and empty texts contain only the end token. Without training rows,
    every byte costs 8 bits. Duplicate rows each count in training. Ids may be null, and other columns are ignored.
    """
    flagged_docs = docs.select(
        "doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")
    )
    texts = with_doc_keys(flagged_docs).select("doc_id", "row.train", "text")

    def extract_ngrams(text: bytes) -> Iterator[pa.Array]:
        return iter_byte_ngrams(text.lower(), depth)

    ngram_counts = count_units(texts, extract_ngrams, "long")
    word_counts = count_units(texts, _tokenize, "binary")
    train_tokens, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(trained))", "count_if(trained > 0)"
    ).first()
    smoothed_log_prob = F.log10(
        (F.col("trained") + 1) / (train_tokens + vocab_size + 1)
    )
    models = [
        UnitModel(
            "bytes",
            extract_ngrams,
            predict(fit_tree(ngram_counts, depth), ngram_counts),
        ),
        UnitModel(
            "words", _tokenize, word_counts.withColumn("log10_p", smoothed_log_prob)
        ),
    ]
    return score_texts(texts, models, broadcast_units).selectExpr(
        "doc_id",
        "train",
        "words.units AS n_tokens",
        "words.known AS n_known",
        f"bigint({train_tokens}) AS train_tokens",
        "words.log10_p AS unigram_score",
        "bytes.log10_p AS score",
        f"-bytes.log10_p * {log2(10)}D / bytes.units AS bits_per_byte",
    )
