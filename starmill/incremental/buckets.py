"""Hash buckets for tables that are merged by key and have no date to partition by."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.sizing import largest_input_bytes

_BUCKET_BYTES = 128 * 2**20
_MIN_BUCKETS, _MAX_BUCKETS = 4, 16_384


def estimate_bucket_count(source: DataFrame) -> int:
    """Estimate a table's bucket count from the size of its initial load, ``source``."""
    return min(
        max(largest_input_bytes(source) // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS
    )


def compute_bucket_id(key: Column | str, num_buckets: int) -> Column:
    """Return a key's zero-based bucket id. Stored tables rely on this mapping, so it must never change."""
    return F.pmod(F.xxhash64(key), num_buckets)
