"""Find pairs of texts at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import materialize


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs text_a < text_b within a block that differ by one insertion, deletion or substitution.

    ``texts`` must have distinct, non-null (block, text) rows; other columns are passed through with the suffixes
    _a and _b. Each text generates patterns with a wildcard replacing each character or inserted at each position,
    which serve as join keys. Two texts share a pattern exactly when they are one edit apart, and the alphabet
    size bounds the number of texts per pattern, regardless of block size.
    """
    with_ids = materialize(texts.withColumn("_id", F.monotonically_increasing_id()))
    prefix_sql = "left(text, position - 1)"
    hashes_sql = ", ".join(
        f"xxhash64(block, {prefix_sql}, substr(text, position + {offset}))"
        for offset in (0, 1)
    )
    positions = with_ids.withColumn(
        "position", F.expr("explode(sequence(1, length(text) + 1))")
    )
    patterns = positions.selectExpr(
        f"explode(array_distinct(array({hashes_sql}))) AS pattern", "_id"
    )

    # Only hashes and ids are shuffled. Hint a sort-merge join because Spark's size estimate ignores the explode.
    left, right = (patterns.toDF("pattern", f"_id_{side}") for side in "ab")
    pairs = (
        left.join(right.hint("merge"), "pattern")
        .filter("_id_a <> _id_b")
        .drop("pattern")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            with_ids.toDF(*[f"{name}_{side}" for name in with_ids.columns]),
            f"_id_{side}",
        )
    verified_pairs = pairs.filter(
        "block_a = block_b AND text_a < text_b AND levenshtein(text_a, text_b, 1) = 1"
    )
    return verified_pairs.withColumnRenamed("block_a", "block").drop(
        "block_b", "_id_a", "_id_b"
    )
