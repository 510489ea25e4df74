"""Repair dangling foreign keys left by unchecked deletions. The caller commits.

Missing parent ids are found first, from the distinct values of each foreign key column. They are
checkpointed so Spark knows their size: when there are few, no join shuffles a whole table.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from wellstead.operators.constraints import check_foreign_key, nullify_references
from wellstead.operators.joins import semi_join, anti_join
from wellstead.runtime import (
    CheckpointFn,
    checkpoint_with_count,
    run_concurrently,
    scratch_tables,
)
from wellstead.schema import COUNTY, FACT, FOREIGN_KEYS, STATE, WELL, ForeignKey, Table
from wellstead.sources.warehouse import Warehouse

# Maps each table that requires a state to the quarantine table for its orphaned rows.
QUARANTINE_TABLES = {
    t: Table(f"quarantined_{t.name}", t.ddl) for t in (COUNTY, WELL, FACT)
}

_NULLABLE_FOREIGN_KEYS = ("county_id", "operator_id", "status_id")


def repair_references(warehouse: Warehouse) -> None:
    """Quarantine rows with an unknown state and set other dangling foreign keys to null.

    A well's county id is also nulled if this repair quarantines the county. Quarantine tables are
    append-only and committed with their source tables, so each row is always in exactly one of the
    two. Tables without violations are not rewritten.
    """
    spark = warehouse.spark
    with scratch_tables(spark) as save:
        checks = (
            partial(_find_missing_parent_ids, warehouse, key, save)
            for key in FOREIGN_KEYS
        )
        missing = {table: {} for table in QUARANTINE_TABLES}
        for key, (ids, count) in zip(FOREIGN_KEYS, run_concurrently(spark, *checks)):
            if count:
                missing[key.child][key.parent.id] = ids
        run_concurrently(
            spark,
            *(partial(_repair_table, warehouse, *entry) for entry in missing.items()),
        )


def _find_missing_parent_ids(
    warehouse: Warehouse, key: ForeignKey, save: CheckpointFn
) -> tuple[DataFrame, int]:
    parent = warehouse.read(key.parent)
    if key.parent in QUARANTINE_TABLES:
        parent = semi_join(parent, warehouse.states, STATE.id)
    referenced_ids = warehouse.read(key.child).select(key.parent.id).distinct()
    return checkpoint_with_count(
        check_foreign_key(referenced_ids, parent, key.parent.id), save
    )


def _repair_table(
    warehouse: Warehouse, table: Table, missing: dict[str, DataFrame]
) -> None:
    """Rewrite a table to remove references to the ``missing`` parent ids, given per column."""
    warehouse.create(QUARANTINE_TABLES[table])
    if not missing:
        return
    # The fact table is partitioned by state, so only the affected partitions are rewritten.
    affected_partitions = (
        warehouse.partitions_of(FACT, missing[STATE.id]) if table is FACT else None
    )
    df = warehouse.read(table, affected_partitions)
    if STATE.id in missing:
        warehouse.append(
            QUARANTINE_TABLES[table], semi_join(df, missing[STATE.id], STATE.id)
        )
        df = anti_join(df, missing[STATE.id], STATE.id)
    for column in sorted(missing.keys() - {STATE.id}):
        df = nullify_references(df, missing[column], column)
    warehouse.replace(table, df, affected_partitions)


def classify_repair_outcomes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Label each county, well and fact row as ``quarantined``, ``cleared`` or ``kept``."""

    def select_outcomes(table: Table, df: DataFrame, outcome: Column) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.id).alias("row_id"),
            outcome.alias("outcome"),
            STATE.id,
            *(
                col(name) if table is WELL else lit(None).cast("bigint").alias(name)
                for name in _NULLABLE_FOREIGN_KEYS
            ),
        )

    foreign_keys = array(*_NULLABLE_FOREIGN_KEYS)
    wells = after.wells.join(
        before.wells.select(WELL.id, foreign_keys.alias("earlier")), WELL.id
    )
    outcome_dfs = [
        select_outcomes(COUNTY, after.counties, lit("kept")),
        select_outcomes(
            WELL,
            wells,
            when(foreign_keys == col("earlier"), "kept").otherwise("cleared"),
        ),
        select_outcomes(FACT, after.fact, lit("kept")),
    ]
    for table, quarantine_table in QUARANTINE_TABLES.items():
        quarantined = after.read(quarantine_table)
        if quarantine_table in before:
            quarantined = quarantined.exceptAll(before.read(quarantine_table))
        outcome_dfs.append(select_outcomes(table, quarantined, lit("quarantined")))
    return reduce(DataFrame.union, outcome_dfs)
