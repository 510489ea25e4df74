"""Monthly time series. Each series has at most one row per month, so its size is bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col


def filter_trailing_months(
    df: DataFrame, keys: Sequence[str], month_col: str, months: int
) -> DataFrame:
    """Keep the rows in each series' latest month and the preceding ``months - 1`` calendar months.

    Missing months do not extend the window. The latest month is added as ``last_month``.
    """
    if months < 1:
        raise ValueError(f"A trailing period needs at least one month, not {months}.")
    with_last_month = df.withColumn(
        "last_month", F.max(month_col).over(Window.partitionBy(*keys))
    )
    return with_last_month.filter(
        col(month_col) >= add_months("last_month", 1 - months)
    )
