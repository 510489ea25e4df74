"""Approximate registry statistics, using sketches to avoid shuffling raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    zeroifnull,
)

from wellstead.functions.text import is_non_empty

# 2 ** 14 registers give a standard error of 0.8 %.
_HLL_PRECISION = 14
# The error in a count is at most 3.5 * total records / _MAX_TRACKED_NAMES.
_MAX_TRACKED_NAMES = 10_000
_SKETCH_GROUPS = 64


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct well and operator counts with HyperLogLog, per state and overall."""
    metric_columns = {
        "distinct_wells": "source_well_id",
        "distinct_operators": "operator_name",
    }
    state_sketches = records.groupBy("state_code").agg(
        count("*").alias("record_count"),
        *(
            hll_sketch_agg(nullif(column, lit("")), _HLL_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    overall = state_sketches.agg(
        zeroifnull(F.sum("record_count")).alias("record_count"),
        *(hll_union_agg(name).alias(name) for name in metric_columns),
    )
    area_sketches = state_sketches.select(
        lit("state").alias("area_level"), "*"
    ).unionByName(
        overall.withColumn("area_level", lit("all")), allowMissingColumns=True
    )
    return area_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in metric_columns}
    )


def estimate_frequent_operators(
    records: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return operators estimated to appear in at least ``min_share`` of records with an operator.

    Each task builds a top-k sketch of its partition. The sketches are merged in two stages, so no
    single task receives them all.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            f"The sketch resolves shares from 0.001 to 1, not {min_share}."
        )
    with_operator = records.filter(is_non_empty("operator_name"))
    partial_sketches = (
        with_operator.withColumn(
            "sketch_group", pmod(spark_partition_id(), _SKETCH_GROUPS)
        )
        .groupBy("sketch_group")
        .agg(
            count("*").alias("records"),
            expr(
                f"approx_top_k_accumulate(operator_name, {_MAX_TRACKED_NAMES}) AS sketch"
            ),
        )
    )
    # Combining zero sketches fails, so group by a constant to return no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("records").alias("total_records"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES}) AS sketch"),
    )
    top_operators = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) "
        "AS (operator_name, estimated_records)",
        "total_records",
    )
    return top_operators.filter(
        col("estimated_records") >= col("total_records") * min_share
    )
