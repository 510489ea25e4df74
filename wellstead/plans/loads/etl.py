"""End-to-end ETL from raw rate files and registry records to the warehouse and processed files."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wellstead.operators.staging import Staging, staging
from wellstead.plans.loads import processed
from wellstead.plans.loads.fact import load_volumes, production_snapshot_rows
from wellstead.plans.loads.landing import read_registry_files
from wellstead.plans.loads.setup import commit_load, create_warehouse
from wellstead.plans.loads.wells import load_registry, well_snapshot_rows
from wellstead.plans.rates.volumes import extract_valid_delivery_volumes
from wellstead.runtime import run_concurrently
from wellstead.schema import DELIVERIES, REGISTRY, WAREHOUSE_TABLES
from wellstead.sources.exports import export_parquet, get_processed_dir
from wellstead.sources.inputs import (
    read_parquet_input,
    repartition_small_input,
    get_table_path,
)
from wellstead.sources.rate_files import read_rate_files
from wellstead.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EtlInputs:
    """Input paths and read options for an ETL run.

    Rates come from a Parquet table of ``deliveries`` or from ``oil_csv`` and ``gas_csv`` files;
    ``areas`` restricts them to an allow-list. Wells come from a Parquet ``registry`` or from the
    ``registry_csv`` files of one ``registry_state``. ``states`` is a Parquet table of custom
    states, which are inserted before the US states when the schema is applied.
    """

    deliveries: str | None = None
    oil_csv: str | None = None
    gas_csv: str | None = None
    registry: str | None = None
    registry_csv: str | None = None
    registry_state: str = "NY"
    states: str | None = None
    areas: Collection[str] = ()
    missing_text: str | None = None
    date_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        rate_files = [path for path in (self.oil_csv, self.gas_csv) if path]
        if len(rate_files) != (0 if self.deliveries else 2):
            raise ValueError(
                "Give either a table of deliveries or both oil and gas files."
            )
        if bool(self.registry) == bool(self.registry_csv):
            raise ValueError("Give either a registry table or registry CSV files.")

    @classmethod
    def in_folder(cls, data_dir: str, **options) -> Self:
        """Create inputs that point to the deliveries and registry tables in ``data_dir``."""
        deliveries_path, registry_path = (
            get_table_path(data_dir, table) for table in (DELIVERIES, REGISTRY)
        )
        return cls(deliveries=deliveries_path, registry=registry_path, **options)

    def read_deliveries(self, spark: SparkSession) -> DataFrame:
        if self.deliveries:
            return read_parquet_input(spark, self.deliveries, DELIVERIES)
        return read_rate_files(spark, self.oil_csv, self.gas_csv)

    def read_registry(self, spark: SparkSession) -> DataFrame:
        if self.registry:
            return repartition_small_input(
                read_parquet_input(spark, self.registry, REGISTRY), REGISTRY.id
            )
        return read_registry_files(spark, self.registry_csv, self.registry_state)


@dataclass(frozen=True)
class EtlResult:
    """The committed warehouse and the processed files, read back and keyed by file name."""

    warehouse: Warehouse
    files: dict[str, DataFrame]


def run_etl(
    spark: SparkSession,
    inputs: EtlInputs,
    warehouse_dir: str,
    processed_dir: str | None = None,
    *,
    apply_schema: bool = False,
    make_geojson: bool = False,
    strict: bool = False,
    fact_gate: Callable[[DataFrame], None] | None = None,
) -> EtlResult:
    """Load the inputs into the warehouse in one commit, then refresh the processed files.

    A run that fails before the commit leaves no changes visible to readers, and the processed files
    are never ahead of the warehouse. A full rerun is always safe.

    ``apply_schema`` first creates missing tables and seeds the states. Invalid deliveries and records
    with unknown states are quarantined under ``<warehouse_dir>/rejects``; with ``strict`` they fail
    the run instead. ``fact_gate`` is called with the merged fact table before any well is loaded and
    can abort the run by raising. If it is omitted, the fact table and wells load concurrently.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if apply_schema:
        custom_states = spark.read.parquet(inputs.states) if inputs.states else None
        create_warehouse(warehouse, custom_states)
    elif inputs.states:
        raise ValueError("States are only added when the schema is applied.")
    if missing_tables := [
        table.name for table in WAREHOUSE_TABLES if table not in warehouse
    ]:
        raise LookupError(
            f"{warehouse_dir} lacks {', '.join(missing_tables)}; apply the schema first."
        )
    # Open both inputs up front so that an invalid path fails before either load starts.
    deliveries = inputs.read_deliveries(spark)
    raw_registry = inputs.read_registry(spark)

    def load_fact(stage: Staging) -> DataFrame:
        paired_volumes = extract_valid_delivery_volumes(
            deliveries, warehouse.root, inputs.areas, strict, stage
        )
        return load_volumes(warehouse, paired_volumes, stage.save)

    def load_wells(stage: Staging) -> tuple[DataFrame, DataFrame]:
        records, resolved_records = load_registry(
            warehouse, raw_registry, stage, inputs.missing_text, inputs.date_formats
        )
        if strict and (unmatched_record := records.filter("state_id IS NULL").first()):
            raise ValueError(
                f"The warehouse has no state with the code {unmatched_record.state_code}."
            )
        return records, resolved_records

    export_dir = processed_dir or get_processed_dir(spark, warehouse.root)
    with staging(spark) as stage:
        if fact_gate is None:
            loaded_volumes, registry_result = run_concurrently(
                spark, lambda: load_fact(stage), lambda: load_wells(stage)
            )
        else:
            loaded_volumes = load_fact(stage)
            fact_gate(warehouse.fact)
            registry_result = load_wells(stage)
        commit_load(warehouse)
        return EtlResult(
            warehouse,
            _export_processed_files(
                warehouse, loaded_volumes, *registry_result, export_dir, make_geojson
            ),
        )


def _export_processed_files(
    warehouse: Warehouse,
    loaded_volumes: DataFrame,
    records: DataFrame,
    resolved_records: DataFrame,
    export_dir: str,
    make_geojson: bool,
) -> dict[str, DataFrame]:
    files = {}

    def write_production_snapshot() -> None:
        name = processed.PRODUCTION_SNAPSHOT
        files[name] = export_parquet(
            production_snapshot_rows(loaded_volumes), f"{export_dir}/{name}"
        )

    def write_well_files() -> None:
        name = processed.WELL_SNAPSHOT
        files[name] = export_parquet(
            well_snapshot_rows(resolved_records), f"{export_dir}/{name}"
        )
        if make_geojson:
            files[processed.WELL_MAP] = processed.export_well_map(
                files[name], export_dir
            )

    def write_county_report() -> None:
        report = processed.export_county_report(records, warehouse.states, export_dir)
        files[processed.COUNTY_REPORT] = report

    run_concurrently(
        warehouse.spark,
        write_production_snapshot,
        write_well_files,
        write_county_report,
    )
    return files
