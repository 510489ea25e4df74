"""Well spacing, clustering and outlier detection by great-circle distance on a spherical Earth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, when

from wellstead.functions import geo
from wellstead.operators.joins import lookup_join
from wellstead.operators.kmeans import kmeans_per_group
from wellstead.operators.linkage import single_linkage_clusters
from wellstead.operators.merge import first_per_key
from wellstead.operators.nearest import nearest_neighbours
from wellstead.operators.sequences import exact_median_per_key

# Common coordinate typos, mapped to SQL expressions for the corrected latitude and longitude.
COORDINATE_TYPO_FIXES = {
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
    "two_signs": ("-latitude", "-longitude"),
    "swapped": ("longitude", "latitude"),
}
_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")


def _to_cartesian_points(wells: DataFrame) -> DataFrame:
    located = wells.filter(geo.has_non_placeholder_coordinates())
    return located.select("well_id", "state_id", geo.to_cartesian().alias("point"))


def _with_distance_to_centre(df: DataFrame) -> DataFrame:
    distance_m = geo.haversine_m("latitude", "longitude", *_CENTRE_COLUMNS)
    return df.withColumn("distance_km", distance_m / 1000)


def compute_well_spacing(wells: DataFrame, within_m: float = 1000.0) -> DataFrame:
    """Return each well's nearest neighbour and its distance, or null if none is within ``within_m``."""
    nearest = nearest_neighbours(
        _to_cartesian_points(wells), "well_id", geo.arc_to_chord_m(within_m)
    )
    return nearest.select(
        "well_id",
        col("nearest_id").alias("nearest_well_id"),
        geo.chord_to_arc_m(col("distance")).alias("distance_m"),
    )


def cluster_well_pads(wells: DataFrame, link_m: float = 50.0) -> DataFrame:
    """Assign wells to pads by single-linkage clustering, linking wells at most ``link_m`` apart."""
    clusters = single_linkage_clusters(
        _to_cartesian_points(wells), "well_id", geo.arc_to_chord_m(link_m)
    )
    return clusters.toDF("well_id", "pad_id", "pad_wells")


def assign_service_areas(wells: DataFrame, areas_per_state: int = 5) -> DataFrame:
    """Run k-means within each state and return each well's service area and that area's centroid."""
    areas = kmeans_per_group(
        _to_cartesian_points(wells), "state_id", "well_id", areas_per_state
    )
    return areas.select(
        "well_id",
        "state_id",
        col("cluster_no").alias("area_no"),
        geo.cartesian_to_latitude(col("centre")).alias("centre_latitude"),
        geo.cartesian_to_longitude(col("centre")).alias("centre_longitude"),
    )


def find_county_outliers(
    wells: DataFrame, limit_km: float = 200.0, min_wells: int = 5
) -> DataFrame:
    """Return wells more than ``limit_km`` from the median position of their county's wells.

    The median is robust to a few sign errors that would skew the mean. Counties with fewer than
    ``min_wells`` wells with coordinates are skipped.
    """
    coordinate_columns = ["latitude", "longitude"]
    located = wells.select("well_id", "county_id", *coordinate_columns).dropna()
    unpivoted = located.unpivot(
        ["well_id", "county_id"], coordinate_columns, "axis", "degrees"
    )
    centres = (
        exact_median_per_key(unpivoted, ["county_id", "axis"], "degrees", "well_id")
        .filter(col("group_size") >= min_wells)
        .groupBy("county_id")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(f"centre_{axis}")
                for axis in coordinate_columns
            )
        )
    )
    with_distance = _with_distance_to_centre(
        lookup_join(located, centres, "county_id", "inner")
    )
    return with_distance.filter(col("distance_km") > limit_km)


def detect_coordinate_typos(outliers: DataFrame, limit_km: float = 200.0) -> DataFrame:
    """Return the typo correction that moves each outlier closest to its county's centre.

    Wells that no correction brings within ``limit_km`` are omitted; their county may be wrong instead.
    """
    corrections = (
        expr(
            f"struct('{typo}' AS slip, {lat_expr} AS latitude, {lon_expr} AS longitude)"
        )
        for typo, (lat_expr, lon_expr) in COORDINATE_TYPO_FIXES.items()
    )
    candidates = outliers.select(
        "well_id", *_CENTRE_COLUMNS, inline(array(*corrections))
    )
    with_distance = _with_distance_to_centre(
        candidates.filter(geo.has_valid_coordinates())
    )
    closest = first_per_key(with_distance, ["well_id"], ["distance_km", "slip"])
    within_limit = closest.filter(col("distance_km") <= limit_km)
    return within_limit.select(
        "well_id", "slip", "latitude", "longitude", "distance_km"
    )
