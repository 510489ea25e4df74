"""Record linkage for registry records whose well number is missing, malformed or a placeholder.

Blocking gives the same result as scoring the full cross join of records and wells, with far fewer
comparisons. Each field combination that can reach the minimum candidate score is a blocking key.
Among wells with the same blocking key and null pattern, every well scores at least as high as one
that matches on no other field. Two representatives per group are therefore enough: one as the best
match and one to detect ambiguity.
"""

from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wellstead.functions.geo import (
    chord_distance_m,
    to_cartesian,
    has_non_placeholder_coordinates,
    has_valid_coordinates,
)
from wellstead.functions.text import company_core, is_non_empty, to_lower_alphanumeric
from wellstead.operators.grid import hierarchical_cell_keys, find_covering_cells
from wellstead.operators.joins import lookup_join, semi_join
from wellstead.runtime import checkpoint

WELL_NUMBER_DIGITS = 14
POSITION_TOLERANCE_M = 15.0

# (match, mismatch) weights per field. Operator and county are weak evidence, because wells are
# transferred between operators and neighbouring wells share a county.
MATCH_WEIGHTS = {
    "number": (6, -2),
    "position": (5, -3),
    "name": (4, -3),
    "spud_date": (3, -3),
    "operator": (1, 0),
    "county": (1, -1),
}
MIN_SCORE = 6
MIN_SCORE_MARGIN = 2

# A candidate below this score can neither be linked nor make the best match ambiguous.
_MIN_CANDIDATE_SCORE = MIN_SCORE - MIN_SCORE_MARGIN + 1
_DESCRIPTIVE_FIELDS = ("name", "spud_date", "operator", "county")

# Matches well numbers that may have been reformatted or lost leading or trailing zeros.
_PLAUSIBLE_NUMBER_PATTERN = rf"(?i)\A(API)?\W*(\d\W*){{8,{WELL_NUMBER_DIGITS}}}\z"


def link_records(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Link records without a usable well number to stored wells.

    Returns one row per such record, with its ``key_problem`` and ``outcome``. The outcome is
    ``linked``, ``ambiguous`` (another well has a similar score) or ``unmatched``. Linked records
    include the well's ``well_id`` and ``stored_well_number``, the ``score`` and the
    ``agreed_fields``.
    """
    keyless = checkpoint(
        records.withColumn("key_problem", _classify_key_problem())
        .filter("key_problem IS NOT NULL")
        .select(
            "record_id",
            "source_well_id",
            "key_problem",
            _normalize_match_fields("state_code").alias("sent"),
        )
    )
    well_number = col("source_well_id").alias("stored_well_number")
    stored_fields = _normalize_match_fields("county_state_code").alias("stored")
    wells = checkpoint(directory.select("well_id", well_number, stored_fields))

    pairs = _generate_candidate_pairs(
        keyless.select("record_id", "sent.*"), wells.select("well_id", "stored.*")
    ).join(keyless, "record_id")
    candidates = lookup_join(pairs, wells, "well_id", "inner")
    scored_match = struct(*_match_score_columns(), "well_id", "stored_well_number")
    ranked = candidates.groupBy("record_id").agg(
        sort_array(collect_list(scored_match), asc=False).alias("ranked")
    )

    best = get("ranked", 0)
    second_best = get("ranked", 1)
    meets_threshold = best["score"] >= MIN_SCORE
    outcome = (
        when(
            meets_threshold
            & (best["score"] - zeroifnull(second_best["score"]) >= MIN_SCORE_MARGIN),
            "linked",
        )
        .when(meets_threshold, "ambiguous")
        .otherwise("unmatched")
    )
    return (
        keyless.join(ranked, "record_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("link", when(col("outcome") == "linked", best))
        .select(
            "record_id",
            "source_well_id",
            "key_problem",
            "outcome",
            "link.well_id",
            "link.stored_well_number",
            "link.score",
            "link.agreed_fields",
        )
    )


def _classify_key_problem() -> Column:
    well_number = col("source_well_id")
    return (
        when(~is_non_empty("source_well_id"), "missing")
        .when(well_number.rlike(r"\A0+\z"), "placeholder")
        .when(~well_number.rlike(rf"\A\d{{{WELL_NUMBER_DIGITS}}}\z"), "mangled")
    )


def _normalize_match_fields(county_state_column: str) -> Column:
    """Build a struct of normalized match fields, with null for empty or unusable values."""

    def null_if_empty(text: Column) -> Column:
        return nullif(text, lit(""))

    significant_digits = regexp_replace("source_well_id", r"\A[^1-9]+|\D+", "")
    is_plausible_number = col("source_well_id").rlike(_PLAUSIBLE_NUMBER_PATTERN)
    return struct(
        when(is_plausible_number, null_if_empty(significant_digits)).alias("number"),
        when(
            has_valid_coordinates() & has_non_placeholder_coordinates(), to_cartesian()
        ).alias("position"),
        null_if_empty(to_lower_alphanumeric(col("well_name"))).alias("name"),
        "spud_date",
        null_if_empty(company_core(col("operator_name"))).alias("operator"),
        concat(
            county_state_column, lit("\n"), null_if_empty(lower("county_name"))
        ).alias("county"),
    )


def _generate_candidate_pairs(records: DataFrame, wells: DataFrame) -> DataFrame:
    """Return distinct ``(record_id, well_id)`` pairs that include each record's top two matches."""
    covering_cells = find_covering_cells(
        records, wells, "position", POSITION_TOLERANCE_M
    )
    cell_keys = explode(
        array(*hierarchical_cell_keys("position", POSITION_TOLERANCE_M))
    )
    wells = wells.withColumn("unknown", xxhash64(*map(isnull, MATCH_WEIGHTS)))
    candidate_cells = covering_cells.select("place").distinct()
    well_cells = wells.dropna(subset="position").withColumn("place", cell_keys)
    record_keys = _compute_blocking_keys(
        records, lookup_join(records, covering_cells, "position", "inner"), "record_id"
    )
    record_keys = checkpoint(record_keys)
    well_keys = _compute_blocking_keys(
        wells, semi_join(well_cells, candidate_cells, "place"), "well_id", "unknown"
    )
    representatives = (
        semi_join(
            well_keys, record_keys.select("fingerprint").distinct(), "fingerprint"
        )
        .groupBy("fingerprint", "unknown")
        .agg(explode(array(F.min("well_id"), F.max("well_id"))).alias("well_id"))
    )
    field_matches = lookup_join(record_keys, representatives, "fingerprint", "inner")
    number_matches = lookup_join(
        records, wells.select("number", "well_id"), "number", "inner"
    )
    pairs = (
        df.select("record_id", "well_id") for df in (field_matches, number_matches)
    )
    return reduce(DataFrame.union, pairs).distinct()


def _compute_blocking_keys(
    df: DataFrame, df_with_cells: DataFrame, *keep_columns: str
) -> DataFrame:
    """Hash each qualifying combination of non-null fields, with and without the grid cell."""

    def hash_combinations(
        source: DataFrame, base_fields: list[str], base_score: int
    ) -> DataFrame:
        hashes = [
            when(
                reduce(and_, map(isnotnull, key_fields)),
                xxhash64(lit(key_fields), *key_fields),
            )
            for size in range(len(_DESCRIPTIVE_FIELDS) + 1)
            for fields in combinations(_DESCRIPTIVE_FIELDS, size)
            if base_score + sum(MATCH_WEIGHTS[name][0] for name in fields)
            >= _MIN_CANDIDATE_SCORE
            for key_fields in [[*base_fields, *fields]]
        ]
        return source.select(
            *keep_columns, explode(array(*hashes)).alias("fingerprint")
        ).dropna()

    return hash_combinations(df, [], 0).union(
        hash_combinations(df_with_cells, ["place"], MATCH_WEIGHTS["position"][0])
    )


def _match_score_columns() -> tuple[Column, Column]:
    matches = {
        name: col(f"sent.{name}") == col(f"stored.{name}") for name in MATCH_WEIGHTS
    }
    distance_m = chord_distance_m(col("sent.position"), col("stored.position"))
    matches["position"] = distance_m <= POSITION_TOLERANCE_M
    field_scores = (
        when(matches[name], match_weight)
        .when(~matches[name], mismatch_weight)
        .otherwise(0)
        for name, (match_weight, mismatch_weight) in MATCH_WEIGHTS.items()
    )
    agreed_fields = concat_ws(
        ",", *(when(is_match, name) for name, is_match in matches.items())
    )
    return reduce(add, field_scores).alias("score"), agreed_fields.alias(
        "agreed_fields"
    )
