"""Streaming writers for raw registry records.

Per-well state is kept in warehouse tables rather than Spark's state store: each batch needs the
previous value of the rows it updates, and the tables can be queried directly. A batch reads and
writes only the partitions that contain its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from wellstead.functions.dates import week_start
from wellstead.functions.text import is_non_empty
from wellstead.operators.joins import lookup_join, semi_join, anti_join
from wellstead.operators.merge import (
    filter_by_keys,
    checkpoint_with_keys,
    first_per_key,
    last_per_key,
    filter_superseding_rows,
)
from wellstead.operators.sequences import with_sequence_position
from wellstead.plans.loads.wells import SOURCE_ORDER, ineligibility_reason
from wellstead.plans.registry.cleaning import clean_records
from wellstead.plans.states import with_state_id
from wellstead.runtime import checkpoint, run_concurrently
from wellstead.schema import ACTIVE, WELL, Table
from wellstead.sources.inputs import repartition_small_input
from wellstead.sources.warehouse import Warehouse
from wellstead.streaming.batches import build_batch_writer, ensure_tables

_WELL_KEY = ("source_well_id",)

NEW_WELLS = Table(
    "new_wells",
    "source_well_id string, record_id bigint, well_name string, state_code string, "
    "county_name string, operator_name string, status_desc string, latitude double, "
    "longitude double, spud_date date, last_updated date",
    natural_key=_WELL_KEY,
    partitioned_by=_WELL_KEY,
)
INELIGIBLE_RECORDS = Table(
    "ineligible_records",
    "record_id bigint, source_well_id string, state_code string, reason string",
)
CURRENT_WELLS = Table(
    "current_wells",
    "source_well_id string, record_id bigint, state_code string, county_name string, "
    "status_desc string",
    natural_key=_WELL_KEY,
    partitioned_by=_WELL_KEY,
)
COUNTY_COUNTS = Table(
    "county_counts",
    "state_code string, county_name string, well_count bigint, active_wells bigint",
    natural_key=("state_code", "county_name"),
    partitioned_by=("state_code", "county_name"),
)
STATUS_REPORTS = Table(
    "status_reports",
    "record_id bigint, source_well_id string, sent_at timestamp_ntz, status_desc string",
    natural_key=(*_WELL_KEY, "record_id"),
    partitioned_by=_WELL_KEY,
)
LATEST_REPORTS = Table(
    "last_reports", STATUS_REPORTS.ddl, natural_key=_WELL_KEY, partitioned_by=_WELL_KEY
)
STATUS_CHANGES = Table(
    "status_changes",
    "record_id bigint, source_well_id string, sent_at timestamp_ntz, old_status string, "
    "new_status string",
    natural_key=("record_id",),
    partitioned_by=("record_id",),
)
REGISTRY_QUALITY = Table(
    "registry_quality",
    "state_code string, week_start date, record_count bigint, keyless bigint, no_county bigint, "
    "invalid_coords bigint, no_spud_date bigint",
    natural_key=("state_code", "week_start"),
    partitioned_by=("week_start",),
)


def keep_new_wells(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the earliest eligible record for each new well and log ineligible records.

    A late-arriving record replaces the existing one if it is earlier in source order.
    """
    ensure_tables(warehouse, NEW_WELLS, INELIGIBLE_RECORDS)

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        records = with_state_id(
            clean_records(repartition_small_input(batch_df, "record_id")), txn.states
        )
        records, well_keys = checkpoint_with_keys(
            records.withColumn("reason", ineligibility_reason()), _WELL_KEY
        )
        eligible = records.filter("reason IS NULL").select(*NEW_WELLS.columns)
        earliest = first_per_key(eligible, _WELL_KEY, SOURCE_ORDER)
        loaded_wells, existing = (
            filter_by_keys(txn.read_around(t, well_keys), well_keys)
            for t in (WELL, NEW_WELLS)
        )
        new_wells = earliest.join(loaded_wells, "source_well_id", "left_anti")
        updates = filter_superseding_rows(
            new_wells, existing, _WELL_KEY, SOURCE_ORDER, earliest_wins=True
        )
        run_concurrently(
            txn.spark,
            lambda: txn.put(NEW_WELLS, updates),
            lambda: txn.append(
                INELIGIBLE_RECORDS, records.filter("reason IS NOT NULL")
            ),
        )

    return build_batch_writer(raw, warehouse, NEW_WELLS.name, process_batch)


def keep_county_counts(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain total and active well counts per county, based on each well's latest record.

    Updates are incremental: a changed well decrements its old county and increments its new one.
    """
    ensure_tables(warehouse, CURRENT_WELLS, COUNTY_COUNTS)
    county_key = COUNTY_COUNTS.natural_key

    def to_deltas(wells: DataFrame, sign: int) -> DataFrame:
        return wells.filter(is_non_empty("county_name")).select(
            *county_key,
            lit(sign).alias("well_count"),
            when(col("status_desc") == ACTIVE, sign).otherwise(0).alias("active_wells"),
        )

    def sum_by_county(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("well_count", "active_wells"))
        return df.groupBy(*county_key).agg(*sums)

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        latest, well_keys = checkpoint_with_keys(
            last_per_key(batch_df, _WELL_KEY, SOURCE_ORDER), _WELL_KEY
        )
        existing = filter_by_keys(txn.read_around(CURRENT_WELLS, well_keys), well_keys)
        updates = checkpoint(
            filter_superseding_rows(latest, existing, _WELL_KEY, SOURCE_ORDER)
        )

        def upsert_counts() -> None:
            deltas = sum_by_county(
                to_deltas(updates, 1).union(
                    to_deltas(updates.select("superseded.*"), -1)
                )
            )
            old_counts = filter_by_keys(
                txn.read_around(COUNTY_COUNTS, deltas), deltas.select(*county_key)
            )
            new_counts = checkpoint(sum_by_county(old_counts.unionByName(deltas)))
            txn.put(COUNTY_COUNTS, new_counts.filter("well_count > 0"), keys=new_counts)

        run_concurrently(
            txn.spark, upsert_counts, lambda: txn.put(CURRENT_WELLS, updates)
        )

    keyed_records = (
        clean_records(raw)
        .filter(is_non_empty("source_well_id"))
        .select(*CURRENT_WELLS.columns)
    )
    return build_batch_writer(
        keyed_records, warehouse, COUNTY_COUNTS.name, process_batch
    )


def _get_affected_reports(
    reports: DataFrame, wells: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return new reports and those directly following one, each with the well's previous status."""
    initial_statuses = lookup_join(wells, statuses, "status_id", "inner").selectExpr(
        "source_well_id", "1L AS position", "status_desc AS stored_status"
    )
    sequenced = with_sequence_position(
        reports, _WELL_KEY, SOURCE_ORDER, carry=["status_desc", "is_new"]
    )
    affected = sequenced.filter("is_new OR previous.is_new")
    return lookup_join(
        affected, initial_statuses, ["source_well_id", "position"]
    ).selectExpr(
        "record_id",
        "source_well_id",
        "sent_at",
        "coalesce(previous.status_desc, stored_status) AS old_status",
        "status_desc AS new_status",
        "is_new",
    )


def keep_status_changes(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a log of well status changes.

    In-order records need only the well's latest report and only append to the log. A well's full
    history is read only for a late-arriving record, which may also update or delete the next change.
    """
    ensure_tables(warehouse, STATUS_REPORTS, LATEST_REPORTS, STATUS_CHANGES)

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        incoming, well_keys = checkpoint_with_keys(batch_df, _WELL_KEY)
        latest_stored = filter_by_keys(
            txn.read_around(LATEST_REPORTS, well_keys), well_keys
        )
        earliest_ids = incoming.groupBy(*_WELL_KEY).agg(
            F.min("record_id").alias("earliest")
        )
        late_keys = latest_stored.join(earliest_ids, list(_WELL_KEY)).filter(
            "earliest < record_id"
        )
        late_keys = checkpoint(late_keys.select(*_WELL_KEY))
        history = semi_join(
            txn.read_around(STATUS_REPORTS, late_keys), late_keys, _WELL_KEY
        )
        existing = (
            anti_join(latest_stored, late_keys, _WELL_KEY)
            .unionByName(history)
            .withColumn("is_new", lit(False))
        )
        reports = checkpoint(
            existing.unionByName(incoming.withColumn("is_new", lit(True)))
        )

        def write_status_changes() -> None:
            wells = filter_by_keys(txn.read_around(WELL, well_keys), well_keys)
            affected = checkpoint(_get_affected_reports(reports, wells, txn.statuses))
            changes = affected.filter("old_status != new_status")
            txn.put(
                STATUS_CHANGES,
                changes.filter("NOT is_new"),
                affected.filter("NOT is_new"),
            )
            txn.append(STATUS_CHANGES, changes.filter("is_new"))

        updates = filter_superseding_rows(
            last_per_key(incoming, _WELL_KEY, SOURCE_ORDER),
            latest_stored,
            _WELL_KEY,
            SOURCE_ORDER,
        )
        run_concurrently(
            txn.spark,
            write_status_changes,
            lambda: txn.put(LATEST_REPORTS, updates),
            lambda: txn.append(STATUS_REPORTS, incoming),
        )

    records = clean_records(raw, keep=["record_id", "sent_at"])
    reports = records.filter(
        is_non_empty("source_well_id") & is_non_empty("status_desc")
    )
    reports = reports.select(*STATUS_REPORTS.columns)
    return build_batch_writer(reports, warehouse, STATUS_CHANGES.name, process_batch)


def keep_registry_quality(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count records with missing or invalid required fields, by state and ``sent_at`` week."""
    ensure_tables(warehouse, REGISTRY_QUALITY)
    weekly_counts = (
        clean_records(raw, keep=["sent_at"])
        .groupBy("state_code", week_start("sent_at").alias("week_start"))
        .agg(
            count("*").alias("record_count"),
            count_if(~is_non_empty("source_well_id")).alias("keyless"),
            count_if(~is_non_empty("county_name")).alias("no_county"),
            count_if(~col("coord_valid")).alias("invalid_coords"),
            count_if(isnull("spud_date")).alias("no_spud_date"),
        )
    )

    def process_batch(updated_counts: DataFrame, txn: Warehouse) -> None:
        txn.put(REGISTRY_QUALITY, updated_counts)

    return build_batch_writer(
        weekly_counts, warehouse, REGISTRY_QUALITY.name, process_batch, "update"
    )
