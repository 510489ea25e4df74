"""Load registry records into the well table and its dimensions. The caller commits.

All four tables are insert-only, so a load appends new rows and never rewrites existing ones.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from wellstead.functions.geo import has_out_of_range_coordinate
from wellstead.functions.text import is_non_empty
from wellstead.operators.merge import (
    broadcast_if_small,
    checkpoint_with_keys,
    first_per_key,
    fits_broadcast,
    get_rows_to_insert,
)
from wellstead.operators.staging import (
    BlockPartitioning,
    Staging,
    colocated_lookup,
    get_block_columns,
)
from wellstead.plans.registry.audits import find_unknown_states
from wellstead.plans.registry.cleaning import (
    CLEANED_COLUMNS,
    CLEANED_COLUMN_MAP,
    clean_records,
)
from wellstead.plans.states import with_state_id
from wellstead.runtime import run_concurrently
from wellstead.schema import REGISTRY_COLUMNS, STATUS, WELL, WELL_DIMENSIONS, Table
from wellstead.sources.exports import write_rejects
from wellstead.sources.warehouse import Warehouse

SOURCE_ORDER = ["record_id"]


def ineligibility_reason() -> Column:
    """Return the reason a record cannot be loaded, or null if eligible. Needs a ``state_id`` column."""
    return (
        when(isnull("state_id"), "unknown_state")
        .when(~is_non_empty("source_well_id"), "missing_key")
        .when(has_out_of_range_coordinate(), "out_of_range")
    )


def report_unknown_states(warehouse: Warehouse, records: DataFrame) -> None:
    """Write the unknown state codes in ``records`` to the rejects output."""
    write_rejects(
        find_unknown_states(records, warehouse.states),
        warehouse.root,
        "unknown_state_codes",
    )


def extend_dimension(
    warehouse: Warehouse, dimension: Table, records: DataFrame
) -> None:
    """Insert new dimension members from all records with a known state, even ineligible ones."""
    name_column = dimension.natural_key[-1]
    source_records = records.filter(isnotnull("state_id") & is_non_empty(name_column))
    members = source_records.select(*dimension.natural_key, *SOURCE_ORDER)
    new_members = get_rows_to_insert(
        warehouse.read(dimension), members, dimension, SOURCE_ORDER
    )
    warehouse.append(dimension, new_members)


def extend_dimensions(warehouse: Warehouse, records: DataFrame) -> None:
    """Extend the operator, status and county dimensions concurrently."""
    tasks = (
        partial(extend_dimension, warehouse, table, records)
        for table in WELL_DIMENSIONS
    )
    run_concurrently(warehouse.spark, *tasks)


def resolve_foreign_keys(
    warehouse: Warehouse,
    records: DataFrame,
    partitioning: BlockPartitioning | None = None,
) -> DataFrame:
    """Look up the operator, status and county ids. Unmatched names get a null id.

    Pass the ``partitioning`` used to stage the records to avoid shuffling them for the joins.
    """

    def build_lookup(dimension: Table) -> DataFrame:
        members = warehouse.read(dimension).filter(
            is_non_empty(dimension.natural_key[-1])
        )
        if dimension is STATUS:
            # Older warehouses contain duplicate descriptions; the newest row is the active one.
            members = members.groupBy(*STATUS.natural_key).agg(
                F.max(STATUS.id).alias(STATUS.id)
            )
        if partitioning is None or not get_block_columns(records):
            return members
        if fits_broadcast(members):
            return broadcast(members)
        return partitioning.fetch(records, members, dimension.natural_key)

    tasks = (partial(build_lookup, dimension) for dimension in WELL_DIMENSIONS)
    for dimension, members in zip(
        WELL_DIMENSIONS, run_concurrently(warehouse.spark, *tasks)
    ):
        records = colocated_lookup(records, members, dimension.natural_key)
    return records


def well_snapshot_rows(resolved: DataFrame) -> DataFrame:
    """Return the processed snapshot: records with a known state and a source well id.

    Each row includes its resolved foreign keys.
    """
    keyed_records = resolved.filter(
        isnotnull("state_id") & is_non_empty("source_well_id")
    )
    id_columns = ["state_id", *(dimension.id for dimension in WELL_DIMENSIONS)]
    return keyed_records.select(*CLEANED_COLUMNS, *id_columns)


def _with_kept_record_id(inserts: DataFrame) -> DataFrame:
    return inserts.withColumnRenamed("record_id", "kept_record_id")


def rejected_records(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return every record not ``accepted`` as a new well, with its ``reason`` and ``raw`` values."""
    reason = (
        ineligibility_reason()
        .when(isnull("kept_record_id"), "already_stored")
        .when(col("kept_record_id") != col("record_id"), "repeated_key")
    )
    classified = colocated_lookup(records, accepted, WELL.natural_key).withColumn(
        "reason", reason
    )
    return classified.filter("reason IS NOT NULL").selectExpr(
        "record_id",
        "source_well_id",
        "reason",
        "if(reason = 'repeated_key', kept_record_id, NULL) AS kept_record_id",
        "raw",
    )


def _clean_with_raw_cells(
    raw_records: DataFrame,
    states: DataFrame,
    missing_text: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean records and add their state id, preserving the original values in the ``raw`` struct."""
    with_raw_struct = raw_records.withColumn(
        "raw", struct("state_code", *REGISTRY_COLUMNS)
    )
    cleaned = clean_records(
        with_raw_struct, ["record_id", "raw"], missing_text, date_formats
    )
    return with_state_id(cleaned, states)


def _drop_unchanged_cells(records: DataFrame) -> DataFrame:
    """Null out ``raw`` string fields that cleaning left unchanged; wrap changed ones in an array."""

    def wrap_if_changed(field_name: str) -> Column:
        raw_value = col("raw")[field_name]
        cleaned_value = col(CLEANED_COLUMN_MAP[field_name]).cast("string")
        return when(~raw_value.eqNullSafe(cleaned_value), array(raw_value))

    return _transform_raw_cells(records, StringType(), wrap_if_changed)


def _restore_cells(records: DataFrame) -> DataFrame:
    """Restore the original ``raw`` values, reversing ``_drop_unchanged_cells``."""

    def restore_value(field_name: str) -> Column:
        cleaned_value = col(CLEANED_COLUMN_MAP[field_name]).cast("string")
        return coalesce(col("raw")[field_name], array(cleaned_value))[0]

    return _transform_raw_cells(records, ArrayType(StringType()), restore_value)


def _transform_raw_cells(
    records: DataFrame, kind: DataType, transform: Callable[[str], Column]
) -> DataFrame:
    columns = (
        (
            transform(field.name) if field.dataType == kind else col("raw")[field.name]
        ).alias(field.name)
        for field in records.schema["raw"].dataType
    )
    return records.withColumn("raw", struct(*columns))


def preview_rejected_records(warehouse: Warehouse, raw_records: DataFrame) -> DataFrame:
    """Return the records a load would reject, with their raw values, without loading anything."""
    records = _clean_with_raw_cells(raw_records, warehouse.states)
    eligible = records.filter(ineligibility_reason().isNull()).select(
        *WELL.natural_key, *SOURCE_ORDER
    )
    deduplicated = first_per_key(eligible, WELL.natural_key, SOURCE_ORDER)
    inserts = deduplicated.join(warehouse.wells, "source_well_id", "left_anti")
    return rejected_records(records, _with_kept_record_id(inserts))


def load_registry(
    warehouse: Warehouse,
    raw_records: DataFrame,
    stage: Staging,
    missing_text: str | None = None,
    date_formats: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Extend the dimensions, insert new wells and write the remaining records as rejects.

    The first eligible record for each new ``source_well_id`` is inserted. All other records are
    rejected with their raw values. The registry is cleaned once and checkpointed in ``stage``.
    Returns two versions of the records: one with only the state id and one with all four ids.
    """
    key = WELL.natural_key
    partitioning, states = run_concurrently(
        warehouse.spark,
        lambda: BlockPartitioning(stage, raw_records),
        lambda: broadcast_if_small(warehouse.states),
    )
    records = _drop_unchanged_cells(
        _clean_with_raw_cells(raw_records, states, missing_text, date_formats)
    )
    records, incoming_keys = checkpoint_with_keys(
        records, key, partitioning.save, only_small=True
    )

    def select_accepted_records() -> DataFrame:
        # Deduplicate and assign ids on a narrow projection, then colocate with the full records.
        eligible = records.filter(ineligibility_reason().isNull())
        candidates = eligible.select(*key, *SOURCE_ORDER)
        inserts = get_rows_to_insert(
            warehouse.wells, candidates, WELL, SOURCE_ORDER, incoming_keys, stage.save
        )
        return partitioning.fetch(eligible, _with_kept_record_id(inserts), key)

    def extend_and_resolve_dimensions() -> DataFrame:
        extend_dimensions(warehouse, records)
        return resolve_foreign_keys(warehouse, records.drop("raw"), partitioning)

    accepted, resolved, _ = run_concurrently(
        warehouse.spark,
        select_accepted_records,
        extend_and_resolve_dimensions,
        lambda: report_unknown_states(warehouse, records),
    )
    new_wells = colocated_lookup(resolved, accepted, key).filter(
        "record_id = kept_record_id"
    )
    rejected = rejected_records(_restore_cells(records), accepted)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(WELL, new_wells),
        lambda: write_rejects(rejected, warehouse.root, "rejected_records"),
    )
    return records.drop("raw"), resolved
