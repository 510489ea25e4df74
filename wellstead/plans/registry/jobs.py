"""Entry points for registry jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellstead.plans.registry import audits, estimates, history, matching
from wellstead.plans.registry.cleaning import clean_records
from wellstead.plans.wells.directory import build_well_directory
from wellstead.schema import REGISTRY
from wellstead.sources.inputs import read_input, read_registry
from wellstead.sources.warehouse import Warehouse


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_registry(spark, data_dir), keep=["record_id", "sent_at"])


def clean_wells(
    spark: SparkSession,
    data_dir: str,
    missing_text: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return all registry records with typed columns and a coordinate validity flag."""
    raw = read_registry(spark, data_dir)
    return clean_records(raw, missing_text=missing_text, date_formats=date_formats)


def duplicate_well_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well numbers that appear more than once in the registry."""
    return audits.find_duplicate_well_numbers(_read_cleaned_records(spark, data_dir))


def check_coordinate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry coordinates that violate the well table's range constraints."""
    return audits.find_coordinate_violations(_read_cleaned_records(spark, data_dir))


def unknown_registry_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source states that must be added to the warehouse before their wells can load."""
    raw = read_input(spark, data_dir, REGISTRY)
    return audits.find_unknown_states(raw, Warehouse(spark, data_dir).states)


def registry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and unparseable values in each registry column."""
    return audits.profile_columns(read_registry(spark, data_dir))


def county_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile well counts between the county report and a fresh warehouse load."""
    states = Warehouse(spark, data_dir).states
    return audits.reconcile_county_counts(
        _read_cleaned_records(spark, data_dir), states
    )


def stale_stored_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored well fields that lag behind the registry because loads are insert-only."""
    directory = build_well_directory(Warehouse(spark, data_dir))
    return audits.find_stale_fields(_read_cleaned_records(spark, data_dir), directory)


def well_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's operator and status history."""
    return history.build_well_versions(_read_cleaned_records(spark, data_dir))


def operator_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count well transfers between operators."""
    return history.count_operator_transfers(_read_cleaned_records(spark, data_dir))


def operator_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each operator's direct and final successor from well transfers."""
    return history.resolve_operator_successors(operator_transfers(spark, data_dir))


def approx_registry_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the registry's distinct well and operator counts, per state and overall."""
    return estimates.estimate_distinct_counts(_read_cleaned_records(spark, data_dir))


def approx_top_operators(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Return the registry's most frequent operators with estimated record counts."""
    return estimates.estimate_frequent_operators(
        _read_cleaned_records(spark, data_dir), min_share
    )


def link_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records without a usable well number to stored wells."""
    directory = build_well_directory(Warehouse(spark, data_dir))
    return matching.link_records(_read_cleaned_records(spark, data_dir), directory)
