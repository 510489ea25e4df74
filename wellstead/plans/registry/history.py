"""Well history derived from registry records: versions, operator transfers and successors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wellstead.functions.text import is_non_empty
from wellstead.operators.graphs import resolve_successor_chains
from wellstead.operators.merge import last_per_key
from wellstead.operators.sequences import with_sequence_position, runs
from wellstead.runtime import checkpoint

_WELL_KEY = ["source_well_id"]
_SENT_ORDER = ["sent_at", "record_id"]


def build_well_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each well's operator and status."""
    tracked_columns = ["operator_name", "status_desc"]
    keyed = records.filter(is_non_empty("source_well_id")).select(
        *_WELL_KEY, *_SENT_ORDER, *tracked_columns
    )
    return runs(checkpoint(keyed), _WELL_KEY, _SENT_ORDER, tracked_columns).selectExpr(
        "source_well_id",
        "run_no AS version_no",
        *tracked_columns,
        "sent_at AS valid_from",
        "next.sent_at AS valid_to",
        "run_length AS record_count",
    )


def count_operator_transfers(records: DataFrame) -> DataFrame:
    """Count well transfers per (from, to) operator pair, with the first and last transfer times."""
    with_operator = records.filter(
        is_non_empty("source_well_id") & is_non_empty("operator_name")
    )
    with_operator = checkpoint(
        with_operator.select(*_WELL_KEY, *_SENT_ORDER, "operator_name")
    )
    sequenced = with_sequence_position(
        with_operator, _WELL_KEY, _SENT_ORDER, carry=["operator_name"]
    )
    return (
        sequenced.filter("previous.operator_name != operator_name")
        .groupBy(
            col("previous.operator_name").alias("from_operator"),
            col("operator_name").alias("to_operator"),
        )
        .agg(
            count("*").alias("transfer_count"),
            count_distinct("source_well_id").alias("well_count"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )


def resolve_operator_successors(
    transfer_counts: DataFrame, min_transfers: int = 2
) -> DataFrame:
    """Return each operator's direct successor and the final operator in its successor chain.

    A successor received more than half of an operator's outgoing transfers. The final operator is
    null if the chain contains a cycle.
    """
    transfers = transfer_counts.selectExpr(
        "from_operator AS operator_name",
        "transfer_count",
        "to_operator AS successor_name",
    )
    total_outgoing = F.sum("transfer_count").alias("outgoing")
    top_recipients = last_per_key(
        transfers, ["operator_name"], ["transfer_count"], total_outgoing
    )
    received = col("transfer_count")
    edges = top_recipients.filter(
        (received >= min_transfers) & (received * 2 > col("outgoing"))
    )
    edges = checkpoint(edges.select("operator_name", "successor_name"))
    chains = resolve_successor_chains(edges, "operator_name", "successor_name")
    return chains.withColumnRenamed("final", "final_name")
