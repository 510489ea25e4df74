"""Streaming writers for rate deliveries and production revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, to_date, window
from pyspark.sql.streaming import DataStreamWriter

from wellstead.operators.merge import (
    filter_by_keys,
    checkpoint_with_keys,
    filter_superseding_rows,
)
from wellstead.plans.loads.fact import build_fact_rows, merge_into_fact
from wellstead.plans.production.revisions import REVISION_ORDER, get_latest_revisions
from wellstead.plans.production.totals import trailing_totals_by_state
from wellstead.plans.rates import volumes
from wellstead.plans.states import join_states_by_name, with_state_code
from wellstead.runtime import checkpoint, run_concurrently
from wellstead.schema import FACT, VOLUME_COLUMNS, Table
from wellstead.sources.warehouse import Warehouse
from wellstead.streaming.batches import build_batch_writer, ensure_tables

LOADED_DELIVERIES = Table(
    "loaded_deliveries",
    "state_name string, period_month date, received_at timestamp_ntz, delivery_id bigint",
    natural_key=("state_name", "period_month"),
    partitioned_by=("state_name",),
)
REJECTED_DELIVERIES = Table(
    "refused_deliveries",
    "delivery_id bigint, received_at timestamp_ntz, oil_fault string, gas_fault string",
)
REVISED_MONTHS = Table(
    "revised_months",
    "state_id bigint, period_month date, oil_bbl double, gas_mcf double, load_ts timestamp_ntz, "
    "revision_id bigint",
    natural_key=FACT.natural_key,
    partitioned_by=FACT.partitioned_by,
)
TRAILING_TOTALS = Table(
    "trailing_totals",
    "state_code string, last_month date, months_present bigint, total_oil_bbl double, "
    "total_gas_mcf double",
    natural_key=("state_code",),
    partitioned_by=("state_code",),
)
REVISION_ACTIVITY = Table(
    "revision_activity",
    "period_start date, revision_count bigint, without_volumes bigint, oldest_month date, "
    "newest_month date",
    natural_key=("period_start",),
)


def keep_fact(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each batch of deliveries into the fact table and record rejected deliveries.

    ``loaded_deliveries`` tracks the delivery last applied to each area and month, so a
    late-arriving older delivery cannot overwrite newer data.
    """
    ensure_tables(warehouse, LOADED_DELIVERIES, REJECTED_DELIVERIES)

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        parsed = checkpoint(volumes.parse_deliveries(batch_df))
        incoming = volumes.get_latest_volumes(volumes.pair_oil_and_gas_volumes(parsed))
        incoming, batch_keys = checkpoint_with_keys(incoming, volumes.AREA_MONTH_KEY)
        existing = filter_by_keys(
            txn.read_around(LOADED_DELIVERIES, batch_keys), batch_keys
        )
        updates = filter_superseding_rows(
            incoming, existing, volumes.AREA_MONTH_KEY, volumes.DELIVERY_ORDER
        )
        run_concurrently(
            txn.spark,
            lambda: merge_into_fact(txn, build_fact_rows(updates, txn.states)),
            lambda: txn.put(LOADED_DELIVERIES, updates),
            lambda: txn.append(
                REJECTED_DELIVERIES, volumes.get_rejected_deliveries(parsed)
            ),
        )

    return build_batch_writer(deliveries, warehouse, "rate_load", process_batch)


def keep_trailing_totals(
    revisions: DataFrame, warehouse: Warehouse, months: int = 12
) -> DataStreamWriter:
    """Maintain each state's trailing totals from the fact table and the revisions received so far.

    Each batch recomputes only the affected states, and reads and writes only their partitions.
    """
    key_cols = list(REVISED_MONTHS.natural_key)

    def compute_totals(monthly: DataFrame, txn: Warehouse) -> DataFrame:
        return with_state_code(trailing_totals_by_state(monthly, months), txn.states)

    init_txn = warehouse.reopen()
    if TRAILING_TOTALS not in init_txn:
        init_txn.create(REVISED_MONTHS)
        init_txn.replace(TRAILING_TOTALS, compute_totals(init_txn.fact, init_txn))
        init_txn.commit()

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        incoming = join_states_by_name(get_latest_revisions(batch_df), txn.states)
        incoming, state_keys = checkpoint_with_keys(incoming, ["state_id"])
        existing = filter_by_keys(
            txn.read_around(REVISED_MONTHS, state_keys), state_keys
        )
        txn.put(
            REVISED_MONTHS,
            filter_superseding_rows(incoming, existing, key_cols, REVISION_ORDER),
        )
        revised, fact_rows = (
            filter_by_keys(txn.read_around(table, state_keys), state_keys).select(
                *key_cols, *VOLUME_COLUMNS
            )
            for table in (REVISED_MONTHS, FACT)
        )
        monthly = revised.unionByName(fact_rows.join(revised, key_cols, "left_anti"))
        txn.put(TRAILING_TOTALS, compute_totals(monthly, txn))

    return build_batch_writer(revisions, warehouse, TRAILING_TOTALS.name, process_batch)


def keep_revision_activity(
    revisions: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Count distinct revisions over sliding windows of ``days`` days, starting every midnight.

    Spark's state store retains every revision because a duplicate can arrive at any time.
    Deduplication uses an aggregation, which unlike ``dropDuplicates`` combines duplicates before
    the shuffle.
    """
    ensure_tables(warehouse, REVISION_ACTIVITY)
    # In a stream, current_timestamp() is the logged micro-batch start time and is stable on replay.
    timestamped = revisions.withColumn("batch_time", current_timestamp())
    is_blank = coalesce(*VOLUME_COLUMNS).isNull().alias("is_blank")
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    deduplicated = timestamped.groupBy(
        "revision_id", "load_ts", "period_month", is_blank
    ).agg(is_new)

    def process_batch(batch_df: DataFrame, txn: Warehouse) -> None:
        increments = batch_df.filter("is_new").select(
            to_date(window("load_ts", f"{days} days", "1 day")["start"]).alias(
                "period_start"
            ),
            lit(1).alias("revision_count"),
            col("is_blank").cast("int").alias("without_volumes"),
            col("period_month").alias("oldest_month"),
            col("period_month").alias("newest_month"),
        )
        by_period = (
            txn.read(REVISION_ACTIVITY).unionByName(increments).groupBy("period_start")
        )
        activity = by_period.agg(
            F.sum("revision_count").alias("revision_count"),
            F.sum("without_volumes").alias("without_volumes"),
            F.min("oldest_month").alias("oldest_month"),
            F.max("newest_month").alias("newest_month"),
        )
        txn.replace(REVISION_ACTIVITY, activity)

    return build_batch_writer(
        deduplicated, warehouse, REVISION_ACTIVITY.name, process_batch, "update"
    )
