"""Bloom filtering to find rows with no match in a table too large to broadcast, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import materialize
from starmill.sizing import broadcast_threshold_bytes

# Size in bytes of a row holding a 64-bit word and its index.
_WORD_BYTES = 24

# The low 18 bits of a key's hash select three bits within a word; the remaining bits select the word.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``table`` on the join keys ``on`` and rows that definitely do not.

    The keys of ``table`` are broadcast as a Bloom filter no larger than the session's broadcast threshold.
    The false positive rate grows with the number of keys, but there are no false negatives.
    """
    word_count = broadcast_threshold_bytes(df.sparkSession) // _WORD_BYTES
    if word_count < 1:
        return df, df.limit(0)

    def add_hash_columns(side: DataFrame) -> DataFrame:
        keys = [F.col(name).try_cast(df.schema[name].dataType) for name in on]
        return side.withColumn("_hash", F.xxhash64(*keys)).withColumn(
            "_word", F.pmod(F.shiftright("_hash", 18), word_count)
        )

    bloom_filter = materialize(
        add_hash_columns(table)
        .groupBy("_word")
        .agg(F.bit_or(F.expr(_MASK)).alias("_bits"))
    )
    probed = add_hash_columns(df).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0")
    temp_columns = ("_hash", "_word", "_bits")
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)
