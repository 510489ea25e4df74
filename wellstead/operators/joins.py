"""Many-to-one joins that stay balanced when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how="left"
) -> DataFrame:
    """Join like ``df.join(lookup_df, on, how)``, where ``lookup_df`` has about one row per key.

    No join hint is used: Spark broadcasts ``lookup_df`` if it is small, and otherwise shuffles and
    splits skewed partitions. It skips that split if ``lookup_df`` was just aggregated by the join
    key or if the next step groups by it. Joining on a struct of the keys hides both cases from the
    optimiser, at the cost of one extra shuffle of the smaller side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("inner", "left_semi"):
        # Spark cannot infer that null keys inside the struct never match, and would shuffle them.
        df = df.dropna(subset=keys)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed = lookup_df.dropna(subset=keys).select(
        struct(*keys).alias("_key"), *value_cols
    )
    return df.join(keyed, struct(*keys) == col("_key"), how).drop("_key")


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``."""
    return lookup_join(df, lookup_df, on, "left_semi")


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``, including rows with a null key."""
    return lookup_join(df, lookup_df, on, "left_anti")
