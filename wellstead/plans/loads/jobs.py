"""Entry points that load, export or validate the warehouse.

Jobs that modify tables commit to the warehouse in ``out_dir``, which is initialized from the one
in ``data_dir``. Pass the same directory for both to update a warehouse in place.
"""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellstead.operators.staging import BlockPartitioning, staging
from wellstead.plans.loads import (
    audits,
    fact,
    processed,
    repair,
    reports,
    upkeep,
    wells,
)
from wellstead.plans.loads.etl import EtlInputs, run_etl
from wellstead.plans.loads.setup import commit_load, create_warehouse
from wellstead.plans.rates import volumes
from wellstead.plans.registry.cleaning import clean_records
from wellstead.plans.states import join_states_by_name, with_state_id
from wellstead.plans.wells.counts import COUNTY_VIEW, register_county_view
from wellstead.runtime import checkpoint, run_concurrently, resolve_output_dir
from wellstead.schema import (
    COUNTY,
    DELIVERIES,
    FACT,
    OPERATOR,
    REMOVALS,
    REVISIONS,
    STATE,
    STATUS,
    WELL,
    Table,
)
from wellstead.sources.exports import export_parquet, get_processed_dir, write_rejects
from wellstead.sources.inputs import read_input, read_registry, get_table_path
from wellstead.sources.warehouse import Warehouse, open_writable_warehouse


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a failure recovery test."""


def _read_cleaned_records(data_dir: str, warehouse: Warehouse) -> DataFrame:
    cleaned = clean_records(read_registry(warehouse.spark, data_dir))
    return with_state_id(cleaned, warehouse.states)


def etl_first_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse and all processed files from raw input, and summarize the outputs."""
    root = resolve_output_dir(spark, out_dir)
    inputs = EtlInputs.in_folder(data_dir, states=get_table_path(data_dir, STATE))
    result = run_etl(spark, inputs, root, apply_schema=True, make_geojson=True)
    return audits.summarize_outputs(
        spark, audits.get_tables_by_name(result.warehouse) | result.files, "output_name"
    )


def etl_incremental_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw input into the existing warehouse, and return the change counts per table."""
    before = open_writable_warehouse(spark, data_dir, out_dir)
    result = run_etl(spark, EtlInputs.in_folder(data_dir), before.root)
    loaded_volumes = join_states_by_name(
        result.files[processed.PRODUCTION_SNAPSHOT], before.states
    )
    return audits.count_load_changes(before, result.warehouse, loaded_volumes)


def etl_restart_and_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery: abort, restart and repeat a run, summarizing the committed tables after each."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    inputs = EtlInputs.in_folder(data_dir)
    run_attempt = partial(run_etl, spark, inputs, warehouse.root)

    def simulate_failure(_merged_fact: DataFrame) -> None:
        raise _SimulatedFailure

    summaries = []
    for stage_name, fact_gate in (
        ("stopped", simulate_failure),
        ("restarted", None),
        ("repeated", None),
    ):
        with suppress(_SimulatedFailure):
            run_attempt(fact_gate=fact_gate)
        summary = audits.summarize_outputs(
            spark, audits.get_tables_by_name(warehouse.reopen()), "table_name"
        )
        summaries.append(summary.select(lit(stage_name).alias("stage"), "*"))
    return reduce(DataFrame.union, summaries)


def load_and_run_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Load raw input, publish a report per query in a SQL script, and return the reports unpivoted."""
    statements = reports.read_sql_script(spark, script)
    root = open_writable_warehouse(spark, data_dir, out_dir).root
    warehouse = run_etl(spark, EtlInputs.in_folder(data_dir), root).warehouse
    published = reports.publish_reports(
        warehouse, statements, get_processed_dir(spark, root)
    )
    return reports.unpivot_reports(published)


def create_and_seed_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty warehouse seeded with the existing and US states, and return the states."""
    root = resolve_output_dir(spark, out_dir)
    warehouse = Warehouse(spark, data_dir).branch(root, only=[STATE])
    create_warehouse(warehouse)
    commit_load(warehouse)
    return warehouse.states


def production_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``production_monthly.parquet``: the last delivered volumes of known states."""
    root = resolve_output_dir(spark, out_dir)
    paired_volumes = volumes.extract_valid_delivery_volumes(
        read_input(spark, data_dir, DELIVERIES), root
    )
    latest_volumes = checkpoint(volumes.get_latest_volumes(paired_volumes))
    state_volumes = fact.filter_known_state_volumes(
        latest_volumes, Warehouse(spark, data_dir).states, root
    )
    path = f"{get_processed_dir(spark, root)}/{processed.PRODUCTION_SNAPSHOT}"
    return export_parquet(fact.production_snapshot_rows(state_volumes), path)


def load_production_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the rate files into the production fact table, and return the full table."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    deliveries = read_input(spark, data_dir, DELIVERIES)
    with staging(spark) as stage:
        paired_volumes = volumes.extract_valid_delivery_volumes(
            deliveries, warehouse.root, stage=stage
        )
        fact.load_volumes(warehouse, paired_volumes, stage.save)
    commit_load(warehouse)
    return warehouse.fact


def preview_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fact load, and return the volumes it would add, revise or erase."""
    warehouse = Warehouse(spark, data_dir)
    parsed = volumes.parse_deliveries(read_input(spark, data_dir, DELIVERIES))
    latest_volumes = volumes.get_latest_volumes(
        volumes.pair_oil_and_gas_volumes(parsed)
    )
    batch = join_states_by_name(latest_volumes, warehouse.states)
    return fact.get_pending_changes(warehouse.fact, batch, warehouse.states)


def upsert_production(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the revision feed into the production fact table, and return the full table."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    fact.load_revisions(warehouse, read_input(spark, data_dir, REVISIONS))
    commit_load(warehouse)
    return warehouse.fact


def _extend_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: Table
) -> DataFrame:
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    raw_registry = read_registry(spark, data_dir)
    records = with_state_id(clean_records(raw_registry), warehouse.states)
    run_concurrently(
        spark,
        lambda: wells.extend_dimension(warehouse, dimension, records),
        lambda: wells.report_unknown_states(warehouse, raw_registry),
    )
    commit_load(warehouse)
    return warehouse.read(dimension)


def extend_operator_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new operators from the registry, and return the full dimension."""
    return _extend_dimension(spark, data_dir, out_dir, OPERATOR)


def extend_status_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new well statuses from the registry, and return the full dimension."""
    return _extend_dimension(spark, data_dir, out_dir, STATUS)


def extend_county_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new counties from the registry, scoped by state, and return the full dimension."""
    return _extend_dimension(spark, data_dir, out_dir, COUNTY)


def load_wells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new wells and dimension members from the registry, and return the full well table."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    with staging(spark) as stage:
        wells.load_registry(warehouse, read_registry(spark, data_dir), stage)
    commit_load(warehouse)
    return warehouse.wells


def well_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the well load, and write each record it would reject along with the reason."""
    rejected = wells.preview_rejected_records(
        Warehouse(spark, data_dir), read_registry(spark, data_dir)
    )
    return write_rejects(
        rejected, resolve_output_dir(spark, out_dir), "rejected_records"
    ).drop("raw")


def wells_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend the dimensions and write ``wells.parquet``: the cleaned records with their ids."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    path = f"{get_processed_dir(spark, warehouse.root)}/{processed.WELL_SNAPSHOT}"
    with staging(spark) as stage:
        partitioning = BlockPartitioning(stage, read_registry(spark, data_dir))
        records = partitioning.save(_read_cleaned_records(data_dir, warehouse))
        wells.extend_dimensions(warehouse, records)
        commit_load(warehouse)
        resolved_records = wells.resolve_foreign_keys(warehouse, records, partitioning)
        return export_parquet(wells.well_snapshot_rows(resolved_records), path)


def export_wells_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the well snapshot, export it to ``wells.geojson``, and return one row per point."""
    root = resolve_output_dir(spark, out_dir)
    snapshot = wells_snapshot(spark, data_dir, root)
    features = processed.export_well_map(snapshot, get_processed_dir(spark, root))
    return features.selectExpr(
        "geometry.type AS geometry_type",
        "geometry.coordinates[0] AS x",
        "geometry.coordinates[1] AS y",
        "properties.*",
    )


def wells_by_county_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``wells_by_county.csv``: the records with valid coordinates per county name."""
    records = clean_records(read_registry(spark, data_dir))
    states = Warehouse(spark, data_dir).states
    return processed.export_county_report(
        records, states, get_processed_dir(spark, out_dir)
    )


def legacy_county_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county report with missing text as ``nan``, for comparison with pandas reports."""
    records = clean_records(read_registry(spark, data_dir), missing_text="nan")
    return processed.build_county_report(records, Warehouse(spark, data_dir).states)


def delete_states_restrict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested states unless they are referenced, and return the outcome for each."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    outcomes = upkeep.delete_states(warehouse, read_input(spark, data_dir, REMOVALS))
    commit_load(warehouse)
    return outcomes


def delete_members_set_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested counties, operators and statuses, and return the updated well table."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    upkeep.delete_dimension_members(warehouse, read_input(spark, data_dir, REMOVALS))
    commit_load(warehouse)
    return warehouse.wells


def county_view_follows_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the registry, apply the removals, and return a county view snapshot for each stage."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    register_county_view(warehouse)

    def snapshot_view(stage_name: str) -> DataFrame:
        # The view is resolved eagerly to immutable directories, so later commits do not affect it.
        return spark.table(COUNTY_VIEW).select(lit(stage_name).alias("stage"), "*")

    snapshots = [snapshot_view("stored")]
    for stage_name, job in (
        ("loaded", load_wells),
        ("deleted", delete_members_set_null),
    ):
        job(spark, data_dir, warehouse.root)
        snapshots.append(snapshot_view(stage_name))
    return reduce(DataFrame.union, snapshots)


def repair_warehouse_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows without a state, clear dangling references, and return each row's outcome."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    before = warehouse.reopen()
    repair.repair_references(warehouse)
    commit_load(warehouse)
    return repair.classify_repair_outcomes(before, warehouse)


def merge_repeated_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate statuses by description, and return the wells whose status was remapped."""
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    remapped_wells = upkeep.deduplicate_statuses(warehouse)
    commit_load(warehouse)
    return remapped_wells


def merge_wells_latest_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``merged_wells.parquet``: stored and new wells, each in its latest description."""
    warehouse = Warehouse(spark, data_dir)
    merged = upkeep.get_latest_well_versions(
        warehouse, _read_cleaned_records(data_dir, warehouse)
    )
    return export_parquet(
        merged, f"{get_processed_dir(spark, out_dir)}/merged_wells.parquet"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the state, fact and well tables as a post-load sanity check."""
    tables = audits.get_tables_by_name(Warehouse(spark, data_dir), [STATE, FACT, WELL])
    return audits.summarize_outputs(spark, tables, "table_name").select(
        "table_name", "row_count"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reference a nonexistent state, county, operator or status."""
    return audits.find_orphan_rows(Warehouse(spark, data_dir))


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's unique, not-null, range and foreign key constraints."""
    return audits.summarize_constraint_violations(Warehouse(spark, data_dir))
