"""Deduplication, validation and version history for the feed of monthly volume revisions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when, year

from wellstead.functions.dates import timestamp_ntz_literal
from wellstead.operators.constraints import check_not_null
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import last_per_key
from wellstead.operators.sequences import runs
from wellstead.plans.states import with_state_code
from wellstead.runtime import checkpoint
from wellstead.schema import VOLUME_COLUMNS

REVISION_KEY = ["state_name", "period_month"]
REVISION_ORDER = ["load_ts", "revision_id"]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key; ``first_seen`` is its earliest revision's sort key."""
    first_seen = F.min(struct(*REVISION_ORDER)).alias("first_seen")
    keyed_revisions = revisions.dropna(subset=REVISION_KEY)
    return last_per_key(keyed_revisions, REVISION_KEY, REVISION_ORDER, first_seen)


def find_invalid_revisions(revisions: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per revision and required fact column it cannot populate, with the cause."""
    state_lookup = states.groupBy("state_name").agg(F.min("state_id").alias("state_id"))
    violations = check_not_null(
        lookup_join(revisions, state_lookup, "state_name"), ["state_id", "period_month"]
    )
    is_unmatched = expr("column_name = 'state_id' AND state_name IS NOT NULL")
    cause = when(is_unmatched, "unmatched").otherwise("null").alias("cause")
    return violations.groupBy("revision_id", "column_name", cause).agg(
        count("*").alias("copies")
    )


def build_revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per state name and month, with validity ranges and deltas."""
    deduplicated = revisions.dropna(subset=REVISION_KEY).drop("source").distinct()
    versions = runs(
        checkpoint(deduplicated), REVISION_KEY, REVISION_ORDER, VOLUME_COLUMNS
    )
    return versions.selectExpr(
        *REVISION_KEY,
        "run_no AS version_no",
        "revision_id",
        *VOLUME_COLUMNS,
        "load_ts AS valid_from",
        "next.load_ts AS valid_to",
        "oil_bbl - previous.oil_bbl AS oil_change",
        "gas_mcf - previous.gas_mcf AS gas_change",
    )


def compute_annual_restatements(
    fact: DataFrame, revisions: DataFrame, states: DataFrame, cutoff: datetime | str
) -> DataFrame:
    """Compare annual totals known before ``cutoff`` and now. Revisions override fact rows."""

    def build_version_columns(is_revision: bool, revision_id: Column) -> list[Column]:
        version = struct(
            lit(is_revision).alias("is_revision"),
            "load_ts",
            revision_id.cast("bigint").alias("revision_id"),
            struct(*VOLUME_COLUMNS).alias("volumes"),
        )
        is_before_cutoff = col("load_ts") < timestamp_ntz_literal(cutoff)
        return [when(is_before_cutoff, version).alias("earlier"), version.alias("now")]

    latest_version_aggs = [F.max(name).alias(name) for name in ("earlier", "now")]
    revision_versions = (
        revisions.dropna(subset=REVISION_KEY)
        .select(*REVISION_KEY, *build_version_columns(True, col("revision_id")))
        .groupBy(*REVISION_KEY)
        .agg(*latest_version_aggs)
        .join(states.select("state_name", "state_id"), "state_name")
        .drop("state_name")
    )
    fact_versions = fact.select(
        "state_id", "period_month", *build_version_columns(False, lit(0))
    )
    monthly = (
        fact_versions.unionByName(revision_versions)
        .groupBy("state_id", "period_month")
        .agg(*latest_version_aggs)
    )

    total_aggs, has_changed = [], lit(False)
    for volume in VOLUME_COLUMNS:
        as_of = col(f"earlier.volumes.{volume}")
        current = col(f"now.volumes.{volume}")
        total_aggs += [
            F.sum(as_of).alias(f"{volume}_then"),
            F.sum(current).alias(f"{volume}_now"),
        ]
        has_changed |= ~as_of.eqNullSafe(current)
    by_state_year = monthly.groupBy("state_id", year("period_month").alias("year"))
    return with_state_code(
        by_state_year.agg(*total_aggs, count_if(has_changed).alias("months_changed")),
        states,
    )
