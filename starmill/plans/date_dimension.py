"""The date dimension, used by dashboards to roll up order, shipping and due dates by week, month and quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.plans.silver import SALES_DATE_COLUMNS


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per day of each month in which a cleansed order line was ordered, shipped or due.

    Generating whole months includes days without sales, while an outlier date centuries away adds only one month.
    """
    months = sales.select(
        F.explode(F.array(*SALES_DATE_COLUMNS)).alias("day")
    ).selectExpr("trunc(day, 'month') AS start")
    days = months.distinct().selectExpr(
        "explode(sequence(start, last_day(start))) AS day"
    )
    return days.selectExpr(
        "year(day) * 10000 + month(day) * 100 + dayofmonth(day) AS date_key",
        "day AS calendar_date",
        "year(day) AS calendar_year",
        "quarter(day) AS calendar_quarter",
        "trunc(day, 'month') AS month_start",
        "extract(YEAROFWEEK FROM day) AS iso_year",
        "weekofyear(day) AS iso_week",
        "weekday(day) + 1 AS iso_weekday",
        "weekday(day) >= 5 AS is_weekend",
    )
