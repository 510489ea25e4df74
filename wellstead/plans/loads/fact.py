"""Upsert monthly volumes into the production fact table. The caller is responsible for committing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from wellstead.operators.merge import broadcast_if_small, upsert
from wellstead.operators.staging import staging
from wellstead.plans.production.revisions import (
    get_latest_revisions,
    find_invalid_revisions,
)
from wellstead.plans.rates.volumes import get_latest_volumes
from wellstead.plans.states import join_states_by_name, with_state_code
from wellstead.runtime import CheckpointFn, run_concurrently
from wellstead.schema import FACT, PRODUCT_VOLUME_COLUMNS, VOLUME_COLUMNS
from wellstead.sources.exports import write_rejects
from wellstead.sources.warehouse import Warehouse

# The publisher of the rate files, as recorded in the fact table's source column.
RATE_FILE_SOURCE = "EIA"

# Assign ids to new rows in the order a row-by-row load would insert them.
INSERT_ORDER = ["first_seen", "state_name", "period_month", "state_id"]


def filter_known_state_volumes(
    latest_volumes: DataFrame, states: DataFrame, out_dir: str
) -> DataFrame:
    """Return the volumes that match a known state, and write unmatched area labels to rejects."""
    label_counts = latest_volumes.groupBy("state_name").agg(count("*").alias("months"))
    write_rejects(
        label_counts.join(states, "state_name", "left_anti"),
        out_dir,
        "unmatched_area_labels",
    )
    return latest_volumes.join(states, "state_name", "left_semi")


def production_snapshot_rows(volumes: DataFrame) -> DataFrame:
    """Select the columns of the monthly production snapshot."""
    return volumes.select("period_month", "state_name", *VOLUME_COLUMNS)


def build_fact_rows(volumes: DataFrame, states: DataFrame) -> DataFrame:
    """Convert volumes to fact rows without ids, using the delivery time as ``load_ts``."""
    audit_cols = {"source": lit(RATE_FILE_SOURCE), "load_ts": col("received_at")}
    return join_states_by_name(volumes, states).withColumns(audit_cols)


def get_pending_changes(
    fact: DataFrame, batch: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each volume that upserting ``batch`` would change: ``added``, ``revised`` or ``erased``.

    An upsert overwrites both volumes, so if an area is in only one file, its other volume is nulled.
    """
    join_keys = list(FACT.natural_key)
    existing, incoming = (
        df.select(*join_keys, struct(*VOLUME_COLUMNS)) for df in (fact, batch)
    )
    product_structs = (
        struct(
            lit(product).alias("product"),
            col(f"old.{volume_col}").alias("stored_volume"),
            col(f"new.{volume_col}").alias("new_volume"),
        )
        for product, volume_col in PRODUCT_VOLUME_COLUMNS.items()
    )
    change_type = (
        when(isnull("stored_volume"), "added")
        .when(isnull("new_volume"), "erased")
        .otherwise("revised")
    )
    changes = (
        incoming.toDF(*join_keys, "new")
        .join(existing.toDF(*join_keys, "old"), join_keys, "left")
        .select(*join_keys, inline(array(*product_structs)))
        .filter("stored_volume IS DISTINCT FROM new_volume")
    )
    return with_state_code(changes.withColumn("change", change_type), states)


def merge_into_fact(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert ``batch`` into the fact table, reading and rewriting only the affected state partitions.

    An unpartitioned fact table is partitioned on its first load.
    """
    affected_partitions = max_id = None
    with staging(warehouse.spark) as stage:
        if warehouse.is_partitioned(FACT):
            batch = stage.save(batch)
            affected_partitions, max_id = warehouse.partitions_of(
                FACT, batch
            ), warehouse.largest_id(FACT)
        existing = warehouse.read(FACT, affected_partitions)
        if existing.inputFiles():
            # Each state has one row per month. Shuffling by state makes these compress far better.
            existing, batch = (
                df.repartition(*FACT.partitioned_by) for df in (existing, batch)
            )
        merged, max_id = upsert(existing, batch, FACT, INSERT_ORDER, max_id, stage.save)
        warehouse.replace(FACT, merged, affected_partitions, max_id)


def load_volumes(
    warehouse: Warehouse, paired_volumes: DataFrame, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Upsert the volumes from valid deliveries, and return those that were loaded."""
    latest_volumes = checkpoint_fn(get_latest_volumes(paired_volumes))
    states = broadcast_if_small(warehouse.states)
    loaded_volumes, _ = run_concurrently(
        warehouse.spark,
        lambda: filter_known_state_volumes(latest_volumes, states, warehouse.root),
        lambda: merge_into_fact(warehouse, build_fact_rows(latest_volumes, states)),
    )
    return loaded_volumes


def load_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert the latest revision per key, rejecting those with an unknown state or missing month."""
    states = warehouse.states
    batch = join_states_by_name(get_latest_revisions(revisions), states)
    invalid_revisions = find_invalid_revisions(revisions, states)
    run_concurrently(
        warehouse.spark,
        lambda: merge_into_fact(warehouse, batch),
        lambda: write_rejects(invalid_revisions, warehouse.root, "skipped_revisions"),
    )
