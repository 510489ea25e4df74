"""Portfolio summaries and entity resolution for well operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    min_by,
    zeroifnull,
)

from wellstead.functions.text import company_core
from wellstead.operators.graphs import connected_components, replace_with_component_ids
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import first_per_key
from wellstead.operators.similarity import find_single_edit_edges
from wellstead.schema import ACTIVE, PLUGGED

# Shorter names produce too many false positives at edit distance 1.
MIN_FUZZY_MATCH_LENGTH = 8


def summarize_operator_portfolios(
    wells: DataFrame, operators: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Summarize well counts, statuses, geographic coverage and spud date range per operator.

    Operators without wells are included.
    """
    count_exprs = {
        "well_count": count("*"),
        "active_wells": count_if(col("status_desc") == ACTIVE),
        "plugged_wells": count_if(col("status_desc") == PLUGGED),
        "state_count": count_distinct("state_id"),
        "county_count": count_distinct("county_id"),
    }
    portfolios = (
        lookup_join(wells, statuses, "status_id")
        .groupBy("operator_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("spud_date").alias("first_spud"),
            F.max("spud_date").alias("last_spud"),
        )
    )
    return operators.join(portfolios, "operator_id", "left").fillna(
        0, list(count_exprs)
    )


def group_operator_name_variants(operators: DataFrame, wells: DataFrame) -> DataFrame:
    """Group operator name variants by company and count each group's wells.

    Names match if they are equal after normalizing case, punctuation and legal form, or if the
    normalized names are long enough and one edit apart. Matches are transitive. Each group takes
    the name of the operator with the lowest id.
    """
    core_names = operators.select(
        "operator_id", company_core(col("operator_name")).alias("core")
    )
    unique_names = first_per_key(
        core_names.filter("core != ''"), ["core"], ["operator_id"]
    )
    exact_matches = lookup_join(
        core_names.toDF("b", "core"), unique_names.toDF("core", "a"), "core", "inner"
    )
    fuzzy_candidates = unique_names.filter(length("core") >= MIN_FUZZY_MATCH_LENGTH)
    edges = find_single_edit_edges(fuzzy_candidates, "core", "operator_id").unionByName(
        exact_matches.filter("a != b").select("a", "b")
    )
    members = replace_with_component_ids(
        operators.withColumn("group_id", col("operator_id")),
        "group_id",
        connected_components(edges),
    )
    groups = (
        members.join(wells.groupBy("operator_id").count(), "operator_id", "left")
        .groupBy("group_id")
        .agg(
            min_by("operator_name", "operator_id").alias("group_name"),
            count("*").alias("group_size"),
            zeroifnull(F.sum("count")).alias("group_wells"),
        )
    )
    return lookup_join(members.drop("operator_name"), groups, "group_id")
