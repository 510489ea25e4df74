"""Table maintenance outside regular loads: deletes, repairs and updates. The caller commits."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from wellstead.operators.constraints import delete_restrict, delete_set_null
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import last_per_key
from wellstead.operators.numbering import assign_surrogate_keys
from wellstead.plans.loads.wells import ineligibility_reason
from wellstead.plans.registry.cleaning import ATTRIBUTE_COLUMNS
from wellstead.plans.wells.directory import build_well_directory
from wellstead.runtime import checkpoint, run_concurrently
from wellstead.schema import STATE, STATUS, WELL, WELL_DIMENSIONS, Table
from wellstead.sources.warehouse import Warehouse


def _overwrite_tables(warehouse: Warehouse, tables: dict[Table, DataFrame]) -> None:
    writes = (partial(warehouse.replace, table, df) for table, df in tables.items())
    run_concurrently(warehouse.spark, *writes)


def delete_states(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested states that are unreferenced, and return the outcome of each request."""
    child_tables = {
        "county_refs": warehouse.counties,
        "well_refs": warehouse.wells,
        "fact_refs": warehouse.fact,
    }
    outcomes = checkpoint(
        delete_restrict(warehouse.states, requests, STATE.id, child_tables)
    )
    deleted = outcomes.filter("outcome = 'deleted'")
    warehouse.replace(STATE, warehouse.states.join(deleted, STATE.id, "left_anti"))
    return outcomes


def delete_dimension_members(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the requested counties, operators and statuses, and null out references from wells."""
    tables = {WELL: warehouse.wells}
    for dimension in WELL_DIMENSIONS:
        tables[dimension], tables[WELL] = delete_set_null(
            warehouse.read(dimension), requests, dimension.id, tables[WELL]
        )
    _overwrite_tables(warehouse, tables)


def deduplicate_statuses(warehouse: Warehouse) -> DataFrame:
    """Keep the oldest row per status description, remap wells to it and return the remapped wells."""
    statuses = warehouse.statuses
    canonical_ids = statuses.groupBy("status_desc").agg(
        F.min("status_id").alias("new_status_id")
    )
    duplicates = lookup_join(statuses, canonical_ids, "status_desc", "inner").filter(
        "status_id != new_status_id"
    )
    duplicates = checkpoint(duplicates)
    wells = lookup_join(warehouse.wells, duplicates, "status_id")
    remapped_wells = wells.withColumn(
        "status_id", coalesce("new_status_id", "status_id")
    )
    unique_statuses = statuses.join(duplicates, "status_id", "left_anti")
    _overwrite_tables(warehouse, {STATUS: unique_statuses, WELL: remapped_wells})
    return wells.filter("new_status_id IS NOT NULL").selectExpr(
        "well_id", "status_id AS old_status_id", "new_status_id", "status_desc"
    )


def get_latest_well_versions(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the latest version of each well across existing wells and eligible incoming records.

    A null ``last_updated`` sorts as oldest. Ties prefer an incoming record over the existing well,
    then the highest ``record_id``. ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    incoming = records.filter(ineligibility_reason().isNull())
    existing = build_well_directory(warehouse).select(
        "source_well_id", *ATTRIBUTE_COLUMNS, "well_id"
    )
    versions = existing.unionByName(
        incoming.select("source_well_id", *ATTRIBUTE_COLUMNS, "record_id"),
        allowMissingColumns=True,
    )
    stored_id = F.max("well_id").alias("stored_id")
    latest = last_per_key(
        versions, ["source_well_id"], ["last_updated", "record_id"], stored_id
    )
    latest = checkpoint(latest.withColumn("well_id", col("stored_id")))
    new_wells = assign_surrogate_keys(
        latest.filter("stored_id IS NULL"), warehouse.wells, "well_id", ["record_id"]
    )
    action = (
        when(isnull("stored_id"), "inserted")
        .when(isnotnull("record_id"), "updated")
        .otherwise("kept")
    )
    merged = latest.filter("stored_id IS NOT NULL").unionByName(new_wells)
    return merged.select(
        "well_id",
        "source_well_id",
        action.alias("action"),
        "record_id",
        *ATTRIBUTE_COLUMNS
    )
