"""Models that impute missing plugged status and county for stored wells.

Both models are tables of aggregates that are joined to the wells, so their size may grow with the
number of operators and counties. Every fifth labelled well is held out for evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from wellstead.functions.geo import has_non_placeholder_coordinates, grid_cell_columns
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import last_per_key
from wellstead.runtime import checkpoint, checkpoint_with_metrics
from wellstead.schema import PLUGGED

HOLDOUT_MODULUS = 5

# Plugging model factors in fitting order, each with its prior weight for smoothing: the number of
# wells at which a level's observed rate has the same weight as its expected rate.
PLUGGING_FACTORS = {"spud_era": 10.0, "operator_id": 12.0, "county_id": 40.0}
_ERA_YEARS = 5

# Counties are predicted by plurality vote in square grid cells. Widths are in finest-cell units.
FINEST_CELLS_PER_DEGREE = 16
VOTING_GRID_WIDTHS = (1, 2, 4, 8, 16, 32, 361 * FINEST_CELLS_PER_DEGREE)


def _assign_split(label_column: str) -> Column:
    return (
        when(isnull(label_column), "unlabelled")
        .when(col("well_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def plugging_probabilities(wells: DataFrame, statuses: DataFrame) -> DataFrame:
    """Predict the probability that each held-out or unlabelled well is plugged.

    The odds start from the base rate. Each factor in turn multiplies them by the odds ratio between
    its level's smoothed training rate and the rate predicted by the preceding factors.
    """
    labelled = lookup_join(wells, statuses, "status_id").select(
        "well_id",
        "operator_id",
        "county_id",
        zeroifnull(floor(year("spud_date") / _ERA_YEARS)).alias("spud_era"),
        (col("status_desc") == PLUGGED).alias("is_plugged"),
    )
    is_training = col("row_role") == "train"
    scored, training_count, plugged_count = checkpoint_with_metrics(
        labelled.withColumn("row_role", _assign_split("is_plugged")),
        count_if(is_training),
        count_if(is_training & col("is_plugged")),
    )
    scored = scored.withColumn(
        "odds", lit((plugged_count + 1) / (training_count - plugged_count + 1))
    )
    probability = expr("odds / (1 + odds)")

    for factor, prior_weight in PLUGGING_FACTORS.items():
        expected_rate = avg(probability)
        smoothed_rate = (count_if("is_plugged") + expected_rate * prior_weight) / (
            count("*") + prior_weight
        )
        odds_ratio = try_divide(
            smoothed_rate * (1 - expected_rate), expected_rate * (1 - smoothed_rate)
        )
        effects = (
            scored.filter(is_training).groupBy(factor).agg(odds_ratio.alias("effect"))
        )
        scored = (
            lookup_join(scored, checkpoint(effects), factor)
            .withColumn("odds", expr("odds * coalesce(effect, 1)"))
            .drop("effect")
        )
    return scored.filter(~is_training).select(
        "well_id", "row_role", "is_plugged", probability.alias("plugged_probability")
    )


def county_predictions(wells: DataFrame, counties: DataFrame) -> DataFrame:
    """Predict the county of each held-out or unlabelled well that has coordinates.

    Uses a plurality vote of same-state training wells in the smallest enclosing grid cell that has
    any. If the state has no training wells, falls back to the training set's most frequent county.
    """
    known_counties = counties.select(
        "county_id", col("county_id").alias("known_county_id")
    )
    gridded = lookup_join(
        wells.filter(has_non_placeholder_coordinates()), known_counties, "county_id"
    ).select(
        "well_id",
        _assign_split("known_county_id").alias("row_role"),
        "known_county_id",
        "state_id",
        *grid_cell_columns(FINEST_CELLS_PER_DEGREE),
    )
    gridded = checkpoint(gridded)
    training = gridded.filter("row_role = 'train'")
    to_predict = gridded.filter("row_role != 'train'")

    cell_keys = ["state_id", "lat_cell", "lon_cell"]
    cell_counts = _explode_voting_grids(
        training.groupBy(*cell_keys, "known_county_id").count()
    )
    votes = cell_counts.groupBy("ward", "known_county_id").agg(
        F.sum("count").alias("count")
    )
    top_counties = last_per_key(votes, ["ward"], ["count"])
    candidates = lookup_join(
        _explode_voting_grids(to_predict.select(*cell_keys).distinct()),
        top_counties,
        "ward",
        "inner",
    )
    cell_predictions = candidates.groupBy(*cell_keys).agg(
        min_by("known_county_id", "ward.width").alias("voted")
    )
    fallback_county = last_per_key(
        training.groupBy("known_county_id").count(), [], ["count"]
    )
    prediction = coalesce("voted", fallback_county.select("known_county_id").scalar())
    return lookup_join(to_predict, cell_predictions, cell_keys).select(
        "well_id",
        "row_role",
        "known_county_id",
        prediction.alias("predicted_county_id"),
    )


def _explode_voting_grids(cells: DataFrame) -> DataFrame:
    """Explode each finest cell into one row per grid width, with its enclosing cell in ``ward``."""
    width = col("width")
    # Offset the origin to the south-west corner so that the widest cell covers the whole map.
    row = floor((col("lat_cell") + 90 * FINEST_CELLS_PER_DEGREE) / width)
    column = floor((col("lon_cell") + 180 * FINEST_CELLS_PER_DEGREE) / width)
    voting_cell = struct("state_id", width, row.alias("row"), column.alias("column"))
    return cells.withColumn("width", explode(lit(list(VOTING_GRID_WIDTHS)))).withColumn(
        "ward", voting_cell
    )
