"""Shared helpers for corpus operators: document keys and materialization of intermediate results."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import create_scratch_folder, scratch_scope
from starmill.session import session_settings

#: Non-null composite key that identifies a document and defines the corpus sort order.
KEY = ["doc_rank", "doc_hash"]

_LAST_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Return (doc_id, doc_rank, doc_hash, text, row), with non-null ``text`` and the original columns in ``row``."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(_LAST_RANK)).alias("doc_rank"),
        F.xxhash64(doc_id, text).alias("doc_hash"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``with_doc_keys(docs)`` to ``results`` on the document key.

    Both sides scale with the corpus, so this uses a sort-merge join instead of a broadcast.
    """
    return with_doc_keys(docs).join(results.hint("merge"), KEY, "left")


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to run eagerly and persist only its result to shared storage.

    The step's first argument must be a DataFrame. Shuffle files are deleted after each job and intermediate
    tables after the step, so a pipeline needs only the disk space of its largest step. Executor loss never
    causes a completed step to be recomputed.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark, 'step')}/rows"
        with scratch_scope(), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
