"""Access to the six warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellstead.runtime import resolve_output_dir
from wellstead.schema import (
    COUNTY,
    FACT,
    OPERATOR,
    STATE,
    STATUS,
    WAREHOUSE_TABLES,
    WELL,
)
from wellstead.sources.inputs import get_table_path
from wellstead.sources.table_set import TableManifest, DataDirectory, TableStore


class Warehouse(TableStore):
    """A warehouse directory backed by a commit log or by plain ``<table>.parquet`` entries."""

    def _load(self) -> tuple[dict[str, TableManifest], dict[str, int]]:
        if self.version:
            return super()._load()
        manifests = {
            table.name: TableManifest(
                table, (DataDirectory(path.removeprefix(f"{self.root}/")),)
            )
            for table in WAREHOUSE_TABLES
            if self._files.exists(path := get_table_path(self.root, table))
        }
        return manifests, {}

    @property
    def states(self) -> DataFrame:
        return self.read(STATE)

    @property
    def counties(self) -> DataFrame:
        return self.read(COUNTY)

    @property
    def operators(self) -> DataFrame:
        return self.read(OPERATOR)

    @property
    def statuses(self) -> DataFrame:
        return self.read(STATUS)

    @property
    def wells(self) -> DataFrame:
        return self.read(WELL)

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT)

    def fact_around(self, state_code: str) -> DataFrame:
        """Read the fact table partition that contains the given state's rows."""
        return self.read_around(
            FACT, self.states.filter(col("state_code") == state_code)
        )


def open_writable_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``out_dir``, initializing it as a shallow clone of ``data_dir``.

    ``data_dir`` is only modified if it is also passed as ``out_dir``. Its streaming tables are not
    cloned, because they are tied to their streams' offsets.
    """
    return Warehouse(spark, data_dir).branch(
        resolve_output_dir(spark, out_dir), WAREHOUSE_TABLES
    )
