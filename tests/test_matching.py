"""Tests for linking records without a usable well number to stored wells."""

from collections import Counter
from datetime import date, datetime
from random import Random

import numpy as np
from pyspark.sql.functions import lit

from tests.support import haversine_distance_matrix, write_tables
from wellstead.functions.geo import to_cartesian
from wellstead.operators.grid import find_covering_cells
from wellstead.plans.registry.jobs import clean_wells, link_keyless_records
from wellstead.plans.registry.matching import (
    MATCH_WEIGHTS,
    MIN_SCORE_MARGIN,
    MIN_SCORE,
    POSITION_TOLERANCE_M,
    link_records,
)
from wellstead.plans.wells.directory import build_well_directory
from wellstead.schema import COUNTY, OPERATOR, REGISTRY, STATE, WELL
from wellstead.sources.warehouse import Warehouse

MATCH_ATTRIBUTES = ("name", "spud_date", "operator", "county")


def test_linkage_precision_and_recall_with_masked_well_numbers(spark, sample_dir):
    keyed_df = clean_wells(spark, sample_dir).filter(
        r"source_well_id RLIKE '^(?!0+$)\\d{14}$'"
    )
    ground_truth = dict(keyed_df.select("record_id", "source_well_id").collect())
    directory_df = build_well_directory(Warehouse(spark, sample_dir))
    stored_numbers = {row.source_well_id for row in directory_df.collect()}

    masked_df = keyed_df.withColumn("source_well_id", lit(""))
    links = link_records(masked_df, directory_df).filter("outcome = 'linked'").collect()
    true_positives = sum(
        ground_truth[link.record_id] == link.stored_well_number for link in links
    )
    assert true_positives / len(links) >= 0.995
    assert (
        true_positives
        / sum(number in stored_numbers for number in ground_truth.values())
        >= 0.98
    )


def test_classifies_linked_ambiguous_and_unmatched_records(
    spark, tmp_path, as_if_large
):
    # The wells and their corrupted records are synthetic.
    spud_date = date(1990, 5, 6)
    duplicate_attrs = ("Twin", 1, 1, 1, None, 5.0, 5.0)
    wells = [
        (1, "03100000000001", "Smith #1", 1, 1, 1, None, 42.5, -78.5, spud_date),
        (2, "03100000000002", "Smith #2", 1, 1, 1, None, 42.5003, -78.5, spud_date),
        (3, "03100000000003", "Jones", 1, None, None, None, None, None, spud_date),
        (4, "03100000000004", None, 1, None, None, None, 9.0, 9.0, spud_date),
        *(
            (100 + n, f"{100 + n:014d}", *duplicate_attrs, spud_date)
            for n in range(100)
        ),
    ]
    hyphenated_key = ("31-00000000002",)
    changed_operator = ("0" * 14, "SMITH 1", None, "New Owner", None, "42.5", "-78.5")
    no_coordinates = (None, "smith 2", "ERIE", "Acme LLC")
    shifted_position = (
        " ",
        "Smith 1",
        None,
        None,
        None,
        "42.50007",
        "-78.5",
        "5/6/1990",
    )
    adjacent_well = (
        "NA",
        "Smith 3",
        "Erie",
        "Acme",
        None,
        "42.5006",
        "-78.5",
        "5/6/1990",
    )
    conflicting_matches = ("", "Jones", None, None, None, "9", "9", "5/6/1990")
    duplicate_matches = ("", "Twin", "Erie", "Acme", None, "5", "5", "5/6/1990")
    no_usable_attrs = ("", None, None, None, None, "inf", "0")
    cases = {
        hyphenated_key: ("mangled", "linked", 2),
        changed_operator: ("placeholder", "linked", 1),
        no_coordinates: ("missing", "linked", 2),
        shifted_position: ("missing", "linked", 1),
        adjacent_well: ("missing", "unmatched", None),
        conflicting_matches: ("missing", "ambiguous", None),
        duplicate_matches: ("missing", "ambiguous", None),
        no_usable_attrs: ("missing", "unmatched", None),
        ("see note 107",): ("mangled", "unmatched", None),
    }
    records = [
        (n, datetime(2025, 1, 1), "NY", *values) for n, values in enumerate(cases)
    ]
    other_state_record = (98, datetime(2025, 1, 1), "TX", *no_coordinates)
    valid_key_record = (99, datetime(2025, 1, 1), "NY", "03100000000001")
    tables = {COUNTY: [(1, 1, "Erie")], OPERATOR: [(1, "Acme, Inc.")], WELL: wells}
    tables[STATE] = [(1, "NY", "New York")]
    data_dir = write_tables(
        tmp_path, tables | {REGISTRY: [*records, other_state_record, valid_key_record]}
    )

    *rows, other_state_row = sorted(link_keyless_records(spark, data_dir).collect())
    assert other_state_row.outcome == "unmatched"
    assert [(row.key_problem, row.outcome, row.well_id) for row in rows] == list(
        cases.values()
    )


def brute_force_best_match(record: tuple, wells: list[tuple]) -> tuple:
    """Score a record against every well and return the outcome, well ID and score."""
    scores = []
    for well in wells:
        field_matches = {
            field: record_value == well_value
            for field, record_value, well_value in zip(
                MATCH_ATTRIBUTES, record[3:], well[3:]
            )
            if None not in (record_value, well_value)
        }
        if None not in (record[1], well[1]):
            distance_m = haversine_distance_matrix(
                np.array([record[1:3]]), np.array([well[1:3]])
            )
            field_matches["position"] = distance_m.item() <= POSITION_TOLERANCE_M
        scores.append(
            (
                sum(
                    MATCH_WEIGHTS[field][not is_match]
                    for field, is_match in field_matches.items()
                ),
                well[0],
            )
        )
    (second_score, _), (best_score, well_id) = sorted(scores)[-2:]
    if best_score >= MIN_SCORE and best_score - second_score >= MIN_SCORE_MARGIN:
        return "linked", well_id, best_score
    return "ambiguous" if best_score >= MIN_SCORE else "unmatched", None, None


def run_record_linkage(spark, records: list[tuple], wells: list[tuple]) -> list[tuple]:
    ddl = (
        "{} bigint, latitude double, longitude double, well_name string, spud_date date, "
        "operator_name string, county_name string"
    )
    records_df, wells_df = (
        spark.createDataFrame(rows, ddl.format(id_col)).selectExpr(
            "*",
            "'' AS source_well_id",
            "'NY' AS state_code",
            "'NY' AS county_state_code",
        )
        for rows, id_col in ((records, "record_id"), (wells, "well_id"))
    )
    rows = sorted(link_records(records_df, wells_df).collect())
    return [(row.outcome, row.well_id, row.score) for row in rows]


def test_links_match_brute_force_scoring(spark):
    rng = Random(1)

    def make_random_row(row_id: int, spread_m: float) -> tuple:
        centre = np.array([42 + rng.randrange(40) / 100, -78])
        position = (
            centre + [rng.uniform(-spread_m, spread_m) / 111_000 for _ in centre]
        ).tolist()
        name, operator, county = (
            rng.choice([None, *"abcdef"[:size]]) for size in (6, 2, 2)
        )
        spud_date = rng.choice([None, *(date(1990, 1, day) for day in range(1, 20))])
        return (
            row_id,
            *(position if row_id % 7 else (None, None)),
            name,
            spud_date,
            operator,
            county,
        )

    wells = [make_random_row(well_id, rng.choice([0, 6])) for well_id in range(120)]
    records = [make_random_row(record_id, 14) for record_id in range(300)]
    expected = [brute_force_best_match(record, wells) for record in records]
    assert min(Counter(outcome for outcome, *_ in expected).values()) > 20
    assert run_record_linkage(spark, records, wells) == expected


def test_covering_cell_count_is_bounded_for_dense_cluster(spark):
    cluster_df = spark.range(20_000).selectExpr(
        "42 + id * 1e-9 AS latitude", "-78 + id % 97 * 1e-7 AS longitude"
    )
    points_df = cluster_df.select(to_cartesian().alias("point"))
    assert (
        20_000
        <= find_covering_cells(
            points_df, points_df, "point", POSITION_TOLERANCE_M
        ).count()
        <= 8 * 20_000
    )
