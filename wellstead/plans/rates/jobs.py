"""Job entry points for rate file processing."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellstead.plans.production.totals import trailing_totals_by_state
from wellstead.plans.rates import audits, volumes
from wellstead.plans.rates.sheets import NATIONAL_TOTAL
from wellstead.plans.states import with_state_code
from wellstead.runtime import resolve_output_dir
from wellstead.schema import DELIVERIES
from wellstead.sources.inputs import read_input
from wellstead.sources.rate_files import read_product_files
from wellstead.sources.warehouse import Warehouse


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.explode_rate_files(read_input(spark, data_dir, DELIVERIES))


def _read_parsed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.parse_deliveries(read_input(spark, data_dir, DELIVERIES))


def _read_product_volumes(
    spark: SparkSession,
    source: str,
    out_dir: str | None,
    include: Collection[str],
    product: str,
) -> DataFrame:
    if source.lower().endswith(".csv"):
        deliveries = read_product_files(spark, source, product)
    else:
        deliveries = read_input(spark, source, DELIVERIES)
    return volumes.extract_valid_file_volumes(
        deliveries, product, resolve_output_dir(spark, out_dir), include
    )


def oil_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include: Collection[str] = (),
) -> DataFrame:
    """Return monthly oil (bbl) per file and area. ``data_dir`` may also point to ``.csv`` files."""
    return _read_product_volumes(spark, data_dir, out_dir, include, "oil")


def gas_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include: Collection[str] = (),
) -> DataFrame:
    """Return monthly gas (Mcf) per file and area. ``data_dir`` may also point to ``.csv`` files."""
    return _read_product_volumes(spark, data_dir, out_dir, include, "gas")


def production_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include: Collection[str] = (),
) -> DataFrame:
    """Return oil and gas per delivery, area and month, rejecting invalid deliveries in full."""
    deliveries = read_input(spark, data_dir, DELIVERIES)
    paired_volumes = volumes.extract_valid_delivery_volumes(
        deliveries, resolve_output_dir(spark, out_dir), include
    )
    return paired_volumes.drop("received_at")


def selected_state_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_codes: Collection[str] = ("NY", "WV"),
) -> DataFrame:
    """Return monthly volumes for the selected states, ignoring invalid values in other areas."""
    selected_states = Warehouse(spark, data_dir).states.filter(
        col("state_code").isin(*state_codes)
    )
    state_names = [name for (name,) in selected_states.select("state_name").collect()]
    # An empty allowlist allows every area. Add the total (never loaded) in case no code matches.
    return production_monthly(
        spark, data_dir, out_dir, include=[*state_names, NATIONAL_TOTAL]
    )


def files_to_trailing_totals(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Compute each state's trailing totals directly from the rate files."""
    states = Warehouse(spark, data_dir).states
    latest = volumes.get_latest_volumes(
        volumes.pair_oil_and_gas_volumes(_read_parsed_deliveries(spark, data_dir))
    )
    return with_state_code(
        trailing_totals_by_state(latest, months, "state_name"), states, "state_name"
    )


def unpivot_rate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all rate files into one long table of raw cells with line and column numbers."""
    return audits.explode_rate_cells(_files(spark, data_dir))


def rate_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pre-load validation results for every rate file and its delivery."""
    return audits.summarize_file_errors(_read_parsed_deliveries(spark, data_dir))


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (area, month) keys that prevent a one-to-one join of oil and gas."""
    return audits.find_duplicate_keys(volumes.parse_files(_files(spark, data_dir)))


def unmatched_area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area labels that a load would drop because they match no state."""
    paired_volumes = volumes.pair_oil_and_gas_volumes(
        _read_parsed_deliveries(spark, data_dir)
    )
    return audits.find_unmatched_labels(
        paired_volumes, Warehouse(spark, data_dir).states
    )


def reconcile_national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate file lines whose reported total does not match the sum of their areas."""
    return audits.find_total_mismatches(_files(spark, data_dir))
