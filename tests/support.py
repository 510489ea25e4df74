"""Test helpers for building small tables, querying them in DuckDB and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wellstead.runtime import BROADCAST_KEYS_SETTING, ROWS_PER_TASK_SETTING
from wellstead.schema import (
    DELIVERIES,
    REGISTRY,
    REMOVALS,
    REVISIONS,
    WAREHOUSE_TABLES,
    Table,
)

ALL_TABLES = (*WAREHOUSE_TABLES, REGISTRY, DELIVERIES, REVISIONS, REMOVALS)

# Force the large-data code paths: split groups, multiple shuffle partitions, no broadcast joins.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_SETTING: 40,
    BROADCAST_KEYS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        return [
            (n, _SPARK_TYPES.get(dtype, dtype.lower())) for n, dtype in dtypes
        ], result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    columns = list(zip(*actual, *expected))
    indices_doubles_last = sorted(
        range(len(columns)),
        key=lambda i: any(isinstance(value, float) for value in columns[i]),
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in indices_doubles_last]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file, filling missing trailing columns with nulls."""
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in table.dtypes)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(table.columns, r)) for r in rows], schema), path
    )


def write_tables(
    data_dir: Path,
    rows_by_table: Mapping[Table, Sequence[tuple]],
    leave_out: Table | None = None,
) -> str:
    """Write each table except ``leave_out`` as a Parquet file; unspecified tables are empty."""
    for table in set(ALL_TABLES) - {leave_out}:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def haversine_distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise haversine distances in metres between (lat, lon) rows of ``a`` and ``b``."""
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    half_chord = np.sqrt(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term)
    return 2 * 6_371_000 * np.arcsin(np.minimum(half_chord, 1))


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node
