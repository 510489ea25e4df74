"""Database constraints for DataFrames. Parquet enforces none, so checks return violating rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wellstead.operators.joins import lookup_join, anti_join
from wellstead.schema import RangeConstraint


def check_unique(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with their ``occurrences``. Keys containing a null are ignored."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(count("*").alias("occurrences"), *extra_aggs).filter(
        "occurrences > 1"
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column's name in ``column_name``."""
    return _explode_violations(
        df, [when(isnull(c), lit(c)) for c in columns], "column_name"
    )


def check_ranges(df: DataFrame, ranges: Sequence[RangeConstraint]) -> DataFrame:
    """Return one row per range violation, with ``constraint_name`` and ``bad_value`` added."""
    violations = [
        when(
            ~col(rule.column).between(rule.low, rule.high),
            struct(
                lit(rule.name).alias("constraint_name"),
                col(rule.column).alias("bad_value"),
            ),
        )
        for rule in ranges
    ]
    return _explode_violations(df, violations, "_breach").select(
        *df.columns, "_breach.*"
    )


def _explode_violations(
    df: DataFrame, violations: Sequence[Column], output_col: str
) -> DataFrame:
    return df.withColumn(output_col, explode(array(*violations))).filter(
        isnotnull(output_col)
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null ``key`` is not in ``parent``."""
    return anti_join(child.filter(isnotnull(key)), parent, key)


def delete_restrict(
    parent: DataFrame, requests: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate delete requests as ON DELETE RESTRICT, blocking those for referenced parent rows.

    Returns one row per requested key, with its ``outcome`` (``not_found``, ``blocked`` or
    ``deleted``) and one column per name in ``children`` that counts the referencing rows.
    """
    requested_keys = requests.select(key).dropna().distinct()
    references = reduce(
        DataFrame.unionByName,
        (
            child.select(key, lit(name).alias("_child"))
            for name, child in children.items()
        ),
    )
    reference_counts = references.groupBy(key).agg(
        *(count_if(col("_child") == name).alias(name) for name in children),
        lit(True).alias("_in_use"),
    )
    outcome = (
        when(isnull("_stored"), "not_found")
        .when(col("_in_use"), "blocked")
        .otherwise("deleted")
    )
    return (
        requested_keys.join(reference_counts, key, "left")
        .join(parent.select(key, lit(True).alias("_stored")), key, "left")
        .select(key, outcome.alias("outcome"), *children)
        .fillna(0, list(children))
    )


def delete_set_null(
    parent: DataFrame, requests: DataFrame, key: str, child: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests as ON DELETE SET NULL, returning the updated parent and child.

    Foreign keys that were already orphaned are left unchanged.
    """
    deleted_keys = parent.join(
        requests.select(key).distinct(), key, "left_semi"
    ).select(key)
    return parent.join(deleted_keys, key, "left_anti"), nullify_references(
        child, deleted_keys, key
    )


def nullify_references(
    child: DataFrame, deleted_keys: DataFrame, key: str
) -> DataFrame:
    """Set the child's ``key`` to null where it is in ``deleted_keys``, which must be distinct."""
    flagged = lookup_join(
        child, deleted_keys.select(key, lit(True).alias("_gone")), key
    )
    return flagged.withColumn(key, when(isnull("_gone"), col(key))).drop("_gone")
