"""Summary statistics and integrity checks for the warehouse."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from wellstead.operators import constraints
from wellstead.schema import (
    COORDINATE_RANGE_CHECKS,
    FACT,
    FOREIGN_KEYS,
    VOLUME_COLUMNS,
    WAREHOUSE_TABLES,
    WELL,
    Table,
)
from wellstead.sources.warehouse import Warehouse

_ID_COLUMNS = {table.name: table.id for table in WAREHOUSE_TABLES}


def summarize_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Return each output's row count, maximum id (warehouse tables only) and total volumes."""

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS {name_col}",
            "1L AS row_count",
            f"CAST({_ID_COLUMNS.get(name, 'NULL')} AS bigint) AS max_id",
            *(
                f"CAST({c if c in df.columns else 'NULL'} AS double) AS {c}"
                for c in VOLUME_COLUMNS
            ),
        )

    # Add a placeholder row per output so that empty outputs still appear in the result.
    placeholders = spark.range(1, numPartitions=1).select(
        explode(lit(list(outputs))).alias(name_col), lit(0).alias("row_count")
    )
    metrics = reduce(
        DataFrame.union, (select_metrics(name, df) for name, df in outputs.items())
    )
    return (
        metrics.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(name_col)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("max_id").alias("max_id"),
            *(F.sum(volume_col).alias(volume_col) for volume_col in VOLUME_COLUMNS),
        )
    )


def get_tables_by_name(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> dict:
    """Return the warehouse tables as DataFrames keyed by table name."""
    return {table.name: warehouse.read(table) for table in tables}


def count_load_changes(
    before: Warehouse, after: Warehouse, loaded_keys: DataFrame
) -> DataFrame:
    """Count the rows that a load inserted into each table and updated in the fact table."""
    spark = after.spark
    counts_before = summarize_outputs(
        spark, get_tables_by_name(before), "table_name"
    ).selectExpr("table_name", "row_count AS rows_before")
    updated_rows = before.fact.join(loaded_keys, list(FACT.natural_key), "left_semi")
    updated_count = when(
        col("table_name") == FACT.name, updated_rows.agg(count("*")).scalar()
    )
    return (
        summarize_outputs(spark, get_tables_by_name(after), "table_name")
        .join(counts_before, "table_name")
        .withColumn("rows_updated", zeroifnull(updated_count))
        .selectExpr(
            "table_name",
            "rows_before",
            "row_count - rows_before AS rows_inserted",
            "rows_updated",
            "row_count AS rows_after",
            "max_id",
        )
    )


def find_orphan_rows(warehouse: Warehouse) -> DataFrame:
    """Return orphan rows, once for each foreign key that references a missing parent."""
    violations = (
        constraints.check_foreign_key(
            warehouse.read(fk.child), warehouse.read(fk.parent), fk.parent.id
        ).selectExpr(
            f"'{fk.name}' AS constraint_name",
            f"{fk.child.id} AS row_id",
            f"{fk.parent.id} AS missing_id",
        )
        for fk in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, violations)


def summarize_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return the violation count and lowest offending row id for each violated constraint."""

    def format_violations(
        table: Table, df: DataFrame, constraint_name_expr: str, id_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{constraint_name_expr} AS constraint_name",
            f"{id_col} AS row_id",
        )

    violations = []
    for table in WAREHOUSE_TABLES:
        df = warehouse.read(table)
        for key_cols in ((table.id,), table.natural_key):
            duplicates = constraints.check_unique(
                df, key_cols, F.min(table.id).alias("first_id")
            )
            violations.append(
                format_violations(
                    table, duplicates, f"'unique({', '.join(key_cols)})'", "first_id"
                )
            )
        nulls = constraints.check_not_null(df, [table.id, *table.required])
        violations.append(
            format_violations(
                table, nulls, "'not_null(' || column_name || ')'", table.id
            )
        )
    out_of_range = constraints.check_ranges(warehouse.wells, COORDINATE_RANGE_CHECKS)
    violations.append(format_violations(WELL, out_of_range, "constraint_name", WELL.id))
    for fk in FOREIGN_KEYS:
        child = warehouse.read(fk.child)
        parent = warehouse.read(fk.parent)
        orphans = constraints.check_foreign_key(child, parent, fk.parent.id)
        violations.append(
            format_violations(fk.child, orphans, f"'{fk.name}'", fk.child.id)
        )
    return (
        reduce(DataFrame.union, violations)
        .groupBy("table_name", "constraint_name")
        .agg(count("*").alias("breaches"), F.min("row_id").alias("first_row_id"))
    )
