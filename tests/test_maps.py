"""Compare the spatial jobs with brute-force results on sample wells and edge-case layouts."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    brute_force_components,
    haversine_distance_matrix,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)
from wellstead.operators.kmeans import kmeans_per_group
from wellstead.plans.maps import density, jobs
from wellstead.runtime import rows_per_task
from wellstead.schema import WELL
from wellstead.sources.warehouse import Warehouse

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def write_wells(output_dir, positions, get_state_id=lambda well_id: well_id % 3) -> str:
    ids = np.random.default_rng(0).permutation(len(positions)) + 2**53
    wells = [
        (
            well_id,
            str(well_id),
            None,
            get_state_id(well_id),
            None,
            None,
            None,
            *position,
        )
        for well_id, position in zip(ids.tolist(), positions)
    ]
    return write_tables(output_dir, {WELL: wells})


@pytest.fixture(scope="module")
def layouts_dir(tmp_path_factory) -> str:
    """Write multi-scale clusters, long lines, duplicate points, and polar and antimeridian wells."""
    rng = np.random.default_rng(7)

    def make_cluster(latitude, longitude, spread_m, count):
        offsets = rng.uniform(-spread_m, spread_m, (count, 2))
        return (offsets * DEGREES_PER_METRE + (latitude, longitude)).tolist()

    def make_parallel_lines(latitude, longitude, gap_m):
        line = np.linspace(0, 20, 150)[:, None] * (0.6, 0.8)
        offsets = np.concatenate([line, line + np.array((0.8, -0.6)) * gap_m])
        return (offsets * DEGREES_PER_METRE + (latitude, longitude)).tolist()

    positions = [
        *[(10.0, 10.0)] * 200,
        *make_cluster(10.0, 10.0, 0.002, 80),
        *make_cluster(10.0, 10.0, 120, 500),
        *make_cluster(10.0, 10.0, 5000, 200),
        *make_cluster(-30.0, 60.0, 10, 150),
        *make_cluster(-30.0 + 69 * DEGREES_PER_METRE, 60.0, 10, 150),
        *make_parallel_lines(0.0, 20.0, 49.99),
        *make_parallel_lines(0.0, 30.0, 50.01),
        *[(40.0 + 45 * step * DEGREES_PER_METRE, 5.0) for step in range(400)],
        *[(90.0, longitude) for longitude in (-120.0, 0.0, 77.0)],
        *[(-90.0 + 20 * DEGREES_PER_METRE, longitude) for longitude in (-90.0, 90.0)],
        *[
            (0.5, 180.0),
            (0.5, -180.0),
            (0.5, 180 - 30 * DEGREES_PER_METRE),
            (0.5, -180 + 700 * DEGREES_PER_METRE),
        ],
        *[(70.0, 70.0), (70.0 + 999.99 * DEGREES_PER_METRE, 70.0)],
        *[(71.0, 70.0), (71.0 + 1000.01 * DEGREES_PER_METRE, 70.0)],
        *[
            (0.0, 0.0),
            (0.0, 0.0),
            (0.0, 10 * DEGREES_PER_METRE),
            (None, 3.0),
            (3.0, None),
            (None, None),
        ],
    ]
    return write_wells(tmp_path_factory.mktemp("layouts"), positions)


@pytest.fixture(params=["sample", "layouts", "layouts as if large"])
def data_dir(request) -> str:
    if "large" in request.param:
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


def load_well_positions(data_dir) -> tuple[list[int], np.ndarray]:
    _, wells = run_sql(
        data_dir,
        "SELECT well_id, latitude, longitude FROM dim_well "
        "WHERE abs(latitude) + abs(longitude) > 0",
    )
    return [well[0] for well in wells], np.array([well[1:] for well in wells])


def compute_pairwise_distances(data_dir) -> tuple[list[int], np.ndarray]:
    ids, positions = load_well_positions(data_dir)
    distances = haversine_distance_matrix(positions, positions)
    np.fill_diagonal(distances, np.inf)
    return ids, distances


def test_spacing_matches_brute_force_nearest_neighbour(spark, data_dir):
    ids, distances = compute_pairwise_distances(data_dir)
    index_by_id = {well_id: i for i, well_id in enumerate(ids)}
    result = collect_rows(jobs.nearest_well_spacing(spark, data_dir))

    assert sorted(row[0] for row in result) == sorted(ids)
    for well_id, nearest_id, spacing_m in result:
        well_distances = distances[index_by_id[well_id]]
        if well_distances.min() > 1000:
            assert (nearest_id, spacing_m) == (None, None)
        else:
            assert spacing_m == pytest.approx(well_distances.min(), abs=2e-6)
            assert spacing_m == pytest.approx(
                well_distances[index_by_id[nearest_id]], abs=2e-6
            )


def test_pads_match_brute_force_connected_components(spark, data_dir):
    ids, distances = compute_pairwise_distances(data_dir)
    pad_by_well = brute_force_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(distances <= 50))
    )
    pad_sizes = Counter(pad_by_well.values())

    assert sorted(collect_rows(jobs.well_pad_clusters(spark, data_dir))) == sorted(
        (well_id, pad, pad_sizes[pad]) for well_id, pad in pad_by_well.items()
    )


def to_unit_vectors(positions) -> np.ndarray:
    lat, lon = np.radians(positions).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
    )


def test_service_areas_are_compact_and_converged(spark, data_dir):
    ids, positions = load_well_positions(data_dir)
    point_by_well = dict(zip(ids, to_unit_vectors(positions)))
    rows_by_state = defaultdict(list)
    for row in sorted(jobs.well_service_areas(spark, data_dir).collect()):
        rows_by_state[row.state_id].append(row)
    assert sorted(
        row.well_id for rows in rows_by_state.values() for row in rows
    ) == sorted(ids)

    converged_count = within_cluster_sse = total_sse = 0
    for rows in rows_by_state.values():
        points = np.array([point_by_well[row.well_id] for row in rows])
        areas = np.array([row.area_no for row in rows])
        area_numbers = list(range(1, min(5, len(np.unique(points, axis=0))) + 1))
        assert list(dict.fromkeys(areas)) == area_numbers
        centroids = np.array(
            [points[areas == area_no].mean(axis=0) for area_no in area_numbers]
        )
        unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        actual_centroids = to_unit_vectors([row[3:] for row in rows])
        assert np.allclose(actual_centroids, unit_centroids[areas - 1], atol=1e-9)
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), areas - 1]
        converged_count += (assigned_sq_distances <= sq_distances.min(axis=1)).sum()
        within_cluster_sse += assigned_sq_distances.sum()
        total_sse += ((points - points.mean(axis=0)) ** 2).sum()
    assert converged_count >= 0.99 * len(ids)
    assert within_cluster_sse <= total_sse / 2


def test_state_with_few_distinct_locations_gets_one_area_per_location(spark, tmp_path):
    positions = [
        (1.0, 180.0),
        (1.0, -180.0),
        (90.0, 5.0),
        (90.0, 6.0),
        *[(2.0, 2.0)] * 9,
    ]
    areas_df = jobs.well_service_areas(
        spark, write_wells(tmp_path, positions, lambda _: 1)
    )
    assert sorted(Counter(row.area_no for row in areas_df.collect()).values()) == [
        2,
        2,
        9,
    ]


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(500).selectExpr(
        "id", "1 AS g", "(pow(id, 2) AS x, 0d AS y, 0d AS z) point"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans_per_group(points_df, "g", "id", k=3, settled_share=1.0, max_passes=1)


def test_preview_sample_covers_and_weights_every_cell_without_bias(spark, sample_dir):
    _, cells = run_sql(
        sample_dir,
        "SELECT floor(latitude), floor(longitude), list(well_id ORDER BY well_id) FROM dim_well "
        "WHERE latitude + longitude IS NOT NULL GROUP BY ALL",
    )
    samples_by_cell = defaultdict(list)
    for row in jobs.map_preview_sample(spark, sample_dir).collect():
        samples_by_cell[row.lat_cell, row.lon_cell].append(row)

    assert len(samples_by_cell) == len(cells)
    ranks = []
    for lat_cell, lon_cell, wells in cells:
        rows = samples_by_cell[lat_cell, lon_cell]
        assert len(rows) == len({row.well_id for row in rows}) == min(len(wells), 20)
        assert sum(row.weight for row in rows) == pytest.approx(len(wells))
        ranks += [(wells.index(row.well_id) + 0.5) / len(wells) for row in rows]
    assert abs(np.mean(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))


def test_preview_sample_ignores_row_order(spark, sample_dir):
    wells_df = Warehouse(spark, sample_dir).wells
    shuffled_df = wells_df.repartition(7).sortWithinPartitions("well_name")
    assert set(collect_rows(density.sample_wells_per_cell(shuffled_df))) == set(
        collect_rows(density.sample_wells_per_cell(wells_df))
    )


def signed_area(ring) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2


def is_point_in_polygon(rings, x, y) -> bool:
    edges = (edge for ring in rings for edge in zip(ring, ring[1:]))
    return sum(x0 > x and (y0 > y) != (y1 > y) for (x0, y0), (_, y1) in edges) % 2 == 1


def assert_valid_outlines(
    spark, data_dir, cells_per_degree, min_cell_wells, min_field_wells
) -> list:
    """Assert that each polygon is valid and covers exactly one field's cells; return their rings."""
    wells_by_cell = defaultdict(list)
    for well_id, (latitude, longitude) in zip(*load_well_positions(data_dir)):
        cell = math.floor(longitude * cells_per_degree), math.floor(
            latitude * cells_per_degree
        )
        wells_by_cell[cell].append(well_id)
    dense_cells = {
        cell for cell, wells in wells_by_cell.items() if len(wells) >= min_cell_wells
    }
    adjacent_pairs = (
        ((x, y), n)
        for x, y in dense_cells
        for n in ((x + 1, y), (x, y + 1))
        if n in dense_cells
    )
    cells_by_region = defaultdict(list)
    for cell, region in brute_force_components(dense_cells, adjacent_pairs).items():
        cells_by_region[region].append(cell)
    expected_fields = {}
    for cells in cells_by_region.values():
        wells = [well for cell in cells for well in wells_by_cell[cell]]
        if len(wells) >= min_field_wells:
            expected_fields[min(wells), len(wells)] = cells

    result = jobs.field_outlines(
        spark, data_dir, None, cells_per_degree, min_cell_wells, min_field_wells
    ).collect()
    assert sorted(row[:2] for row in result) == sorted(expected_fields) != []
    polygons = [json.loads(row.geometry)["coordinates"] for row in result]
    for row, rings in zip(result, polygons):
        cells = expected_fields[row[:2]]
        assert all(
            r[0] == r[-1] and len(set(map(tuple, r))) == len(r) - 1 for r in rings
        )
        assert signed_area(rings[0]) > 0 and all(
            signed_area(hole) < 0 for hole in rings[1:]
        )
        assert sum(map(signed_area, rings)) == pytest.approx(
            len(cells) / cells_per_degree**2
        )
        assert all(
            is_point_in_polygon(rings, *centre)
            for centre in (np.array(cells) + 0.5) / cells_per_degree
        )
    return polygons


def test_field_outlines_are_valid_on_sample_data(spark, sample_dir):
    assert_valid_outlines(spark, sample_dir, 32, 3, 10)


@pytest.fixture
def lace() -> list:
    """Return well positions centred in one-degree cells that form a region with many holes."""
    return (
        np.argwhere(np.random.default_rng(3).random((24, 24)) < 0.68) - 11.5
    ).tolist()


def test_field_outlines_separate_rings_at_holes_and_pinch_points(spark, tmp_path, lace):
    polygons = assert_valid_outlines(spark, write_wells(tmp_path, lace), 1, 1, 1)
    assert max(map(len, polygons)) > 10


def test_large_field_outline_is_independent_of_task_size(spark, tmp_path, lace):
    data_dir = write_wells(tmp_path, lace)
    expected = collect_rows(jobs.field_outlines(spark, data_dir, None, 1, 1, 1))
    with settings(spark, LARGE_SCALE_CONF):
        assert max(well_count for _, well_count, *_ in expected) > rows_per_task(spark)
        assert_same_rows(
            collect_rows(jobs.field_outlines(spark, data_dir, None, 1, 1, 1)), expected
        )
