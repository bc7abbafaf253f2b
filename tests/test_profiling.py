"""Tests for column profiling."""

from starmill.quality.profiling import profile_columns
from tests.compare import assert_rows
from tests.workload import Workload


def test_profile_columns_computes_statistics_without_sorting(spark):
    df = spark.range(1_000).selectExpr(
        "id", "string(nullif(id % 11, 0)) AS `a.code`", "date(NULL) AS count"
    )
    profile_df = profile_columns({"t": df})
    assert Workload().run(profile_df).sorts == 0
    assert_rows(
        profile_df,
        [
            ("t", "id", 1_000, 0, 1_000, "0", "999", "0", 1),
            ("t", "a.code", 1_000, 91, 10, "1", "9", "1", 91),
            ("t", "count", 1_000, 1_000, 0, None, None, None, 0),
        ],
    )
