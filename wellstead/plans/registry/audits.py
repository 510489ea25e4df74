"""Registry data quality checks: duplicates, violations, parse failures and warehouse drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from wellstead.functions.dates import try_date
from wellstead.functions.geo import has_out_of_range_coordinate
from wellstead.functions.numbers import try_double
from wellstead.functions.text import is_non_empty, normalize_missing, strip_text
from wellstead.operators.constraints import check_ranges
from wellstead.operators.joins import semi_join
from wellstead.operators.merge import first_per_key, last_per_key
from wellstead.plans.registry.cleaning import (
    DATE_COLUMN_MAP,
    ATTRIBUTE_COLUMNS,
    NUMERIC_COLUMN_MAP,
)
from wellstead.runtime import checkpoint
from wellstead.schema import COORDINATE_RANGE_CHECKS, REGISTRY_COLUMNS

COMPARED_FIELDS = ("well_name", "county_name", "operator_name", "status_desc")


def find_duplicate_well_numbers(records: DataFrame) -> DataFrame:
    """Return duplicated well numbers with their record and distinct version counts."""
    version_columns = [name for name in ATTRIBUTE_COLUMNS if name != "state_code"]
    versions = (
        records.filter(is_non_empty("source_well_id"))
        .groupBy("source_well_id", *version_columns)
        .agg(
            count("*").alias("copies"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
    )
    wells = versions.groupBy("source_well_id").agg(
        F.sum("copies").alias("record_count"),
        count("*").alias("version_count"),
        F.min("first_id").alias("first_record_id"),
        F.max("last_id").alias("last_record_id"),
    )
    return wells.filter("record_count > 1")


def find_coordinate_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and out-of-range coordinate."""
    violations = check_ranges(records, COORDINATE_RANGE_CHECKS)
    return violations.select(
        "record_id", "constraint_name", "source_well_id", "bad_value"
    )


def find_unknown_states(records: DataFrame, states: DataFrame) -> DataFrame:
    """Return state codes missing from the warehouse, with counts of the records that can't load."""
    state_counts = records.groupBy("state_code").agg(
        count("*").alias("record_count"), F.min("record_id").alias("first_record_id")
    )
    return state_counts.join(states, "state_code", "left_anti")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count missing, blank, unparseable and valid values per raw column in a single pass."""
    parsers = dict.fromkeys(NUMERIC_COLUMN_MAP, try_double) | dict.fromkeys(
        DATE_COLUMN_MAP, try_date
    )
    parsed = raw.withColumns(
        {
            f"{column}_text": strip_text(normalize_missing(col(column)))
            for column in REGISTRY_COLUMNS
        }
        | {f"{column}_value": parser(col(column)) for column, parser in parsers.items()}
    )

    def build_column_stats(column: str) -> Column:
        non_empty_count = count_if(col(f"{column}_text") != "")
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("cells"),
            count(f"{column}_text").alias("present"),
            non_empty_count.alias("filled"),
            (count(f"{column}_value") if column in parsers else non_empty_count).alias(
                "good_cells"
            ),
            zeroifnull(F.max(length(column))).alias("max_length"),
        )

    stats = parsed.agg(
        array(*map(build_column_stats, REGISTRY_COLUMNS)).alias("tallies")
    )
    return stats.select(inline("tallies")).selectExpr(
        "column_name",
        "cells - present AS missing_cells",
        "present - filled AS blank_cells",
        "filled - good_cells AS junk_cells",
        "good_cells",
        "max_length",
    )


def reconcile_county_counts(records: DataFrame, states: DataFrame) -> DataFrame:
    """Reconcile per-county well counts between the CSV report and a fresh load.

    The report counts every record with valid coordinates; a load deduplicates by well number and
    includes wells without coordinates.
    """
    county_keys = ["state_code", "county_name"]
    keyed = semi_join(records, states, "state_code").filter(
        is_non_empty("source_well_id")
    )
    in_range = keyed.filter(~has_out_of_range_coordinate())
    loadable = checkpoint(
        in_range.select("source_well_id", "record_id", *county_keys, "coord_valid")
    )
    reported = loadable.filter("coord_valid").withColumn("is_load", lit(False))
    loaded = first_per_key(loadable, ["source_well_id"], ["record_id"])
    return (
        reported.unionByName(loaded.withColumn("is_load", lit(True)))
        .filter(is_non_empty("county_name"))
        .groupBy(*county_keys)
        .agg(
            expr("count_if(NOT is_load) AS report_count"),
            expr("count_if(is_load) AS loaded_count"),
            expr(
                "count_if(NOT is_load) - count_if(is_load AND coord_valid) AS repeat_records"
            ),
            expr("count_if(is_load AND NOT coord_valid) AS unlocated_wells"),
        )
    )


def find_stale_fields(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per field where a stored well differs from its latest registry record."""
    keyed = records.select("source_well_id", "record_id", *COMPARED_FIELDS)
    latest = last_per_key(keyed, ["source_well_id"], ["record_id"])
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            directory[name].alias("stored_value"),
            latest[name].alias("latest_value"),
        )
        for name in COMPARED_FIELDS
    )
    return (
        directory.join(latest, "source_well_id")
        .select("well_id", inline(array(*comparisons)), "record_id")
        .filter("stored_value IS DISTINCT FROM latest_value")
    )
