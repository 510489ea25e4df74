"""Helpers for joining to the states table by id, code or name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wellstead.operators.joins import lookup_join


def with_state_code(
    df: DataFrame, states: DataFrame, join_key: str = "state_id"
) -> DataFrame:
    """Replace ``join_key`` with a leading ``state_code``, dropping rows with unknown states.

    Intended for results with a few rows per state, such as one per month.
    """
    other_columns = [name for name in df.columns if name != join_key]
    return df.join(states.select(join_key, "state_code"), join_key).select(
        "state_code", *other_columns
    )


def with_state_id(records: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_id`` by state code, or null if the code is not in the warehouse."""
    return lookup_join(records, states.select("state_code", "state_id"), "state_code")


def join_states_by_name(monthly_df: DataFrame, states: DataFrame) -> DataFrame:
    """Inner join on state name to add ``state_id``. Names are not unique, so rows may fan out."""
    return monthly_df.join(states.select("state_name", "state_id"), "state_name")


def state_filter(states: DataFrame, state_code: str) -> Column:
    """Build a ``state_id`` filter. Unlike a join, a scalar subquery is pushed down to Parquet."""
    state = states.filter(col("state_code") == state_code)
    return col("state_id") == state.select("state_id").scalar()
