"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), with one aggregation per tree level.

Each byte is modeled as eight binary decisions. A *node* is one decision in one context, packed into an integer:
the context bytes, oldest most significant, followed by a byte holding a sentinel 1 and the bits decided so far.
Dropping the oldest byte gives the parent node. Each node averages its own Krichevsky-Trofimov (KT) estimate with
the product of its children's probabilities, which gives a mixture over all context depths. The probabilities
depend only on counts, not on document order.
"""

from collections.abc import Iterator
from functools import reduce
from math import log, pi
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.runtime import materialize

#: A byte and its context must fit into a positive 64-bit integer.
MAX_DEPTH = 6

#: This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text marker.
BOUNDARY_BYTE = b"\xff"

_CHUNK_BYTES = 1 << 20


def iter_byte_ngrams(text: bytes, depth: int) -> Iterator[pa.Array]:
    """Yield batches of integers, each packing a byte or the end-of-text marker with its ``depth`` preceding bytes."""
    padded = BOUNDARY_BYTE * depth + text + BOUNDARY_BYTE * 8
    for start in range(0, len(text) + 1, _CHUNK_BYTES):
        windows = np.ndarray(
            min(_CHUNK_BYTES, len(text) + 1 - start), ">u8", padded, start, (1,)
        )
        yield pa.array((windows >> 8 * (7 - depth)).view(np.int64))


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, each with one ``bit`` of its last byte and that bit's ``leaf`` node."""
    return ngrams.selectExpr("*", "explode(sequence(0, 7)) AS later").selectExpr(
        *ngrams.columns,
        "(unit & ~255) | shiftright(256 | (unit & 255), later + 1) AS leaf",
        "getbit(unit, later) AS bit",
    )


def _ancestor(node_col: str, depth: int) -> Column:
    return F.col(node_col).bitwiseAND(256 ** (depth + 1) - 1)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` for accuracy and shifted back."""
    y = x + 8
    series = (
        (y - 0.5) * F.log(y)
        - y
        + log(2 * pi) / 2
        + 1 / (12 * y)
        - 1 / (360 * y**3)
        + 1 / (1260 * y**5)
    )
    return series - F.log(reduce(mul, [x + step for step in range(8)]))


def _add_node_weights(nodes: DataFrame) -> DataFrame:
    """Add each node's weighted log probability and the posterior weight of its own KT estimate."""
    zeros = F.col("zeros")
    ones = F.col("ones")
    log_own = F.col("log_own")
    log_children = F.col("log_below")
    log_kt_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - log(pi)
    )
    log_mixture = (
        F.greatest(log_own, log_children)
        + F.log1p(F.exp(-F.abs(log_own - log_children)))
        - log(2)
    )
    return nodes.withColumn("log_own", log_kt_estimate).select(
        "node",
        "zeros",
        "ones",
        F.coalesce(log_mixture, log_own).alias("log_weighted"),
        F.coalesce(1 / (1 + F.exp(log_children - log_own)), F.lit(1.0)).alias(
            "own_share"
        ),
    )


def fit_tree(ngrams: DataFrame, depth: int) -> dict[int, DataFrame]:
    """Fit the tree on (unit, trained) counts of ``iter_byte_ngrams`` output and return its nodes by depth."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    levels = {}
    children = _explode_bit_decisions(ngrams.filter("trained > 0")).selectExpr(
        "leaf AS node",
        "trained * (1 - bit) AS zeros",
        "trained * bit AS ones",
        "double(NULL) AS log_weighted",
    )
    for level in range(depth, -1, -1):
        nodes = children.groupBy(_ancestor("node", level).alias("node")).agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("log_below"),
        )
        children = levels[level] = materialize(_add_node_weights(nodes))
    return levels


def predict(levels: dict[int, DataFrame], ngrams: DataFrame) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given its context.

    The rows of ``ngrams`` must be distinct. Unseen nodes predict a probability of 0.5.
    """
    decisions = _explode_bit_decisions(ngrams).withColumn("p", F.lit(0.5))
    mixture_sql = "own_share * (if(bit = 1, ones, zeros) + 0.5D) / (zeros + ones + 1) + (1 - own_share) * p"
    for level in sorted(levels, reverse=True):
        # Broadcast the top two levels to avoid skew: they have at most 256 * 255 nodes, which would be hot keys.
        nodes = F.broadcast(levels[level]) if level < 2 else levels[level].hint("merge")
        joined = decisions.join(
            nodes, _ancestor("leaf", level) == F.col("node"), "left"
        )
        decisions = joined.withColumn(
            "p", F.expr(f"coalesce({mixture_sql}, p)")
        ).select(*decisions.columns)
    return materialize(
        decisions.groupBy(*ngrams.columns).agg(F.sum(F.log10("p")).alias("log10_p"))
    )
